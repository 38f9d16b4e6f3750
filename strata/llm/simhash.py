"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, eight bytes. Two fingerprints that differ in at
most ``max_bits`` bits agree in at least ``8 - max_bits`` bytes at the same
positions. An inverted index lists fingerprints by some of their bytes with their
positions. Pairs that meet in a list are counted out: how many positional bytes
do they share in all? Those that reach the guaranteed minimum are verified bit by
bit.

Lists of single bytes would hold a 256th of all fingerprints each. So the positions
are dealt into ``max_bits + 2`` groups, and there is a list for each two groups:
the differing bytes lie in ``max_bits`` groups at most, which leaves two whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.llm.frames import shuffle_width, whole_text
from strata.session import cut_lineage
from strata.sources.tables import scan_table

BYTES = 8
HASH_SEED = 42
#: Shingles hashed and counted at a time, which bounds memory for long texts.
AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int = 3) -> int:
    """The fingerprint of a text: bit i is set if it is set in over half the
    hashes of its word shingles, repeats included. Words are separated by ASCII
    white space and compared without ASCII case. A text with fewer words counts
    as one shingle; one without words has fingerprint 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for done in range(0, count, AT_ONCE):
        some = np.fromiter(hashes, np.uint64, min(AT_ONCE, count - done))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, simhash) of every row; a NULL text counts as empty."""

    def compute(batches):
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             names=["doc_id", "simhash"])

    return (docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
            .mapInArrow(compute, "doc_id long, simhash long"))


def shared_bytes(difference: np.ndarray) -> np.ndarray:
    """How many positional bytes pairs share, from the XOR of their fingerprints."""
    return (difference.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)


def listed_positions(max_bits: int) -> list[tuple[int, ...]]:
    """The sets of byte positions that fingerprints are listed by."""
    groups = np.array_split(np.arange(BYTES), max_bits + 2)
    return [tuple(np.concatenate(two).tolist()) for two in combinations(groups, 2)]


def near_pairs(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in the same list that share enough positional
    bytes and differ in at most ``max_bits`` bits.

    ``lists`` numbers each row's list; rows of a list lie together, in the order
    of their distinct fingerprints. Rows are compared with the next few of their
    list; in long lists each row looks up the fingerprints within reach instead.
    """
    sizes = np.bincount(lists)
    free_bits = 8 * (BYTES - min(map(len, listed_positions(max_bits))))
    reach = sum(comb(free_bits, k) for k in range(1, max_bits + 1))
    left, right = [], []
    at = np.flatnonzero((sizes[lists] > 1) & (sizes[lists] <= reach))
    for step in range(1, reach):
        at = at[at + step < len(lists)]
        at = at[lists[at] == lists[at + step]]
        if not len(at):
            break
        difference = prints[at] ^ prints[at + step]
        near = (shared_bytes(difference) >= BYTES - max_bits) & (np.bitwise_count(difference) <= max_bits)
        left.append(at[near])
        right.append(at[near] + step)
    ends = np.cumsum(sizes)
    for one in np.flatnonzero(sizes > reach):
        begin, some = ends[one] - sizes[one], prints[ends[one] - sizes[one]:ends[one]]
        varied = int(np.bitwise_or.reduce(some ^ some[0]))
        free = [b for b in range(64) if varied >> b & 1]
        for bits in (c for k in range(1, max_bits + 1) for c in combinations(free, k)):
            other = some ^ np.uint64(sum(1 << b for b in bits))
            found = np.minimum(np.searchsorted(some, other), len(some) - 1)
            hit = np.flatnonzero((some[found] == other) & (some < other))
            left.append(hit + begin)
            right.append(found[hit] + begin)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def smallest_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows the first row that links lead to."""
    root = np.arange(count)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != (further := root[root])).any():  # only first rows may be linked on, or settled links are lost
            root = further
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between rows of ``prints`` (node long, simhash long, each
    fingerprint once) that join all fingerprints within ``max_bits`` bits: per
    list of the index, each row is linked to the first it is connected to."""
    kept = [sum(0xFF << (8 * i) for i in positions) for positions in listed_positions(max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in kept]
    slots = F.explode(F.array(*[F.struct(F.lit(i).alias("positions"), F.col("simhash").bitwiseAND(F.lit(m)).alias("shared"))
                                for i, m in enumerate(signed)]))
    index = (prints.select("node", "simhash", slots.alias("list")).select("list.positions", "list.shared", "simhash", "node")
             .repartition(shuffle_width(prints.sparkSession), "positions", "shared")
             .sortWithinPartitions("positions", "shared"))

    def whole_lists(batches) -> Iterator[tuple[np.ndarray, ...]]:
        """Columns of the index in parts that end where a list ends."""
        held = None
        for batch in batches:
            part = tuple(c.to_numpy() for c in batch.columns)
            held = part if held is None else tuple(map(np.concatenate, zip(held, part)))
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            if len(last):
                yield tuple(c[:last[-1] + 1] for c in held)
                held = tuple(c[last[-1] + 1:] for c in held)
        if held is not None:
            yield held

    def link(batches):
        for positions, shared, simhashes, node in whole_lists(batches):
            new = (np.diff(positions, prepend=positions[0]) != 0) | (shared != np.concatenate([shared[:1], shared[:-1]]))
            lists, values = np.cumsum(new), simhashes.view(np.uint64)
            order = np.lexsort((values, lists))
            lists, values, node = lists[order], values[order], node[order]
            root = smallest_linked(len(lists), *near_pairs(lists, values, max_bits))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["a", "b"])

    return index.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, simhash, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Equal
    fingerprints are compared once, however many documents have them. A row
    without an id takes the component of its fingerprint, or NULL if no document
    with an id has it. No rows give no rows; other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(prints.where("doc_id IS NOT NULL").groupBy("simhash").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(distinct.select("node", "simhash"), max_bits))
    named = (distinct.join(components, "node", "left")
             .select("simhash", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "simhash", "left").select("doc_id", "simhash", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the ``documents`` table by fingerprints within two bits of each other."""
    found = near_duplicates(scan_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
