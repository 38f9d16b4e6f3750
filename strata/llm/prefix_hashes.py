"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i characters is kept for every i. The difference of
two such prefixes is the hash of the span between them, so any two spans are
compared in constant time and the longest common extension of two positions is
found by binary search. A document's fingerprint samples its spans of a few fixed
widths, which tells how much of the text two documents share. Spans must be
short against the text, or an edit leaves none of them whole.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import shuffle_width, whole_text
from strata.sources.tables import scan_table

#: A Mersenne prime, so that remainders need no division.
PRIME = np.uint64((1 << 31) - 1)
#: Two bases make two independent hashes; spans are equal if both are.
BASES = (911_382_323, 972_663_749)
#: Widths of spans, each with the least length of texts that have it sampled and the length from which they do not.
#: The first that fits a text suits it best. Longer texts have the narrow spans too, up to 16 times the length these
#: suit, to be compared with short ones; texts further apart in length have next to nothing in common.
SPANS = ((24, 144, math.inf), (8, 48, 16 * 144), (3, 18, 16 * 48), (2, 0, 16 * 18), (24, 24, 144))
SAMPLE = 64
#: Odd multiplier that spreads span hashes before the smallest are taken.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def reduced(x: np.ndarray) -> np.ndarray:
    """x modulo the prime, for values below 2^62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


class Powers:
    """Powers of a base and of its inverse, extended as longer texts come."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, int(PRIME))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, count: int) -> list[np.ndarray]:
        while len(self.tables[0]) < count:
            n = len(self.tables[0])
            self.tables = [np.concatenate([t, reduced(t * np.uint64(pow(b, n, int(PRIME))))])
                           for t, b in zip(self.tables, self.bases)]
        return self.tables


POWERS = [Powers(b) for b in BASES]


class PrefixHashes:
    """Prefix hashes of one text; positions count code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.prefixes = []
        for powers in POWERS:
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(reduced(codes * powers.upto(self.length)[0][:self.length]), out=sums[1:])
            self.prefixes.append(reduced(sums))

    def spans(self, width: int, which: int = 0) -> np.ndarray:
        """One hash of every span of ``width`` characters, wherever it stands."""
        sums, count = self.prefixes[which], self.length - width + 1
        return reduced(reduced(sums[width:] + PRIME - sums[:count]) * POWERS[which].upto(count)[1][:count])

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Both hashes of a span."""
        return tuple((int(h[stop]) - int(h[start])) * pow(p.bases[1], start, int(PRIME)) % int(PRIME)
                     for h, p in zip(self.prefixes, POWERS))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sample(self, width: int) -> np.ndarray:
        """The smallest values, after spreading, of the hashes of all spans of a
        width, each numbered among its equals so that repeats count; a text shorter
        than a span counts as one."""
        if not self.length:
            return np.zeros(0, np.uint32)
        spread = np.sort(((self.spans(min(width, self.length)) * SPREAD) >> np.uint64(32)).astype(np.uint32))
        same = spread[1:] == spread[:-1]
        again = np.flatnonzero(same) + 1
        if not len(again):
            return spread[:SAMPLE]
        firsts = np.concatenate([[0], np.flatnonzero(~same) + 1])
        repeat = (again - firsts[np.searchsorted(firsts, again) - 1]).astype(np.uint64)
        mixed = (spread[again] + (repeat << np.uint64(32))) * SPREAD
        mixed = ((mixed ^ (mixed >> np.uint64(29))) * SPREAD >> np.uint64(32)).astype(np.uint32)
        return np.unique(np.concatenate([spread[firsts[:SAMPLE]], np.sort(mixed)[:SAMPLE]]))[:SAMPLE]

    def fingerprint(self) -> str:
        """Length and hash of the whole text, then the samples of its spans by
        ``span_widths``, in hexadecimal."""
        whole = "".join(f"{h:08x}" for h in self.span(0, self.length))
        return "-".join([f"{self.length:x}", whole, *(self.sample(w).astype(">u4").tobytes().hex() for w in span_widths(self.length))])


def span_widths(length: int) -> list[int]:
    """The widths of spans sampled from a text of ``length`` characters, the one that suits it best first."""
    return [width for width, least, below in SPANS if least <= length < below]


def likeness(one: str, other: str) -> float:
    """The estimated share of text that two documents have in common, from their
    fingerprints: 1 for equal texts, 0 if no span is shared. Spans are compared
    in the width that suits the shorter text best of those both have."""
    if one == other:
        return 1.0
    short, long = sorted(((int(size, 16), samples) for size, _, *samples in (f.split("-") for f in (one, other))),
                         key=lambda f: f[0])
    short, long = (dict(zip(span_widths(size), samples)) for size, samples in (short, long))
    width = next((w for w in short if w in long), None)
    if width is None or not short[width] or not long[width]:
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(f[width]), ">u4") for f in (short, long))
    union = np.union1d(a, b)[:SAMPLE]
    same = np.isin(union, a) & np.isin(union, b)
    overlap = float(same.mean())
    return 2 * overlap / (1 + overlap)


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` in ascending order of ``doc_id``, split into ranges, with
    ``ahead`` false; each range ends with a copy of the document that follows it,
    with ``ahead`` true. The last range is followed by the first document.

    Texts are shuffled once. The ranges' borders are quantiles of the ids.
    """
    spark = docs.sparkSession
    ranges = shuffle_width(spark)
    borders = sorted(set(docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 0.2 / ranges)))
    split = Bucketizer(splits=[-float("inf"), *(borders or [0.0]), float("inf")], inputCol="place", outputCol="range",
                       handleInvalid="keep")
    placed = (split.transform(docs.withColumn("place", F.col("doc_id").cast("double")))
              .withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range")).cast("int") + 1).drop("place"))
    firsts = sorted((r.range, r.first) for r in placed.select("range", "doc_id").groupBy("range")
                    .agg(F.min("doc_id").alias("first")).collect())
    follows = [(firsts[i - 1][0], first) for i, (_, first) in enumerate(firsts)]
    following = spark.createDataFrame(follows, "before int, first long")
    copies = (docs.join(F.broadcast(following), F.col("doc_id").eqNullSafe(F.col("first")))
              .select(*docs.columns, F.col("before").alias("range"), F.lit(True).alias("ahead")))
    return (placed.withColumn("ahead", F.lit(False)).unionByName(copies)
            .repartitionById(ranges + 2, "range").sortWithinPartitions("range", "ahead", "doc_id", F.xxhash64("text")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, in which the last
    quarter of the characters is replaced by the beginning of the next document.

    Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, the
    likeness of the fingerprint to that of the edited text and of the next
    document, and ``shared_start``, the number of characters with which this and
    the next document both begin. Documents follow each other by ``doc_id``,
    after the last comes the first; rows without an id come first and rows that
    repeat an id are ordered by the hash of their text. A NULL text is empty. No
    rows give no rows.
    """
    fields = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, shared_start long")
    names = [f.split(" ")[0] for f in fields.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]

    def compare(batches):
        held, rows, size = None, [], 0
        for batch in batches:
            for name, text, place, ahead in zip(*(batch.column(c) for c in ("doc_id", "text", "range", "ahead"))):
                text, place, ahead = text.as_py(), place.as_py(), ahead.as_py()
                if held is None and ahead:
                    continue
                hashes = PrefixHashes(text)
                now = (name.as_py(), text, hashes, hashes.fingerprint())
                if held is not None:
                    doc_id, own, own_hashes, print_ = held
                    cut = len(own) // 4
                    edited = own[:len(own) - cut] + text[:cut]
                    edited_print = PrefixHashes(edited).fingerprint()
                    rows.append((doc_id, len(own), edited, print_, edited_print, likeness(print_, edited_print),
                                 likeness(print_, now[3]), own_hashes.common_extension(0, hashes, 0)))
                    size += len(edited)
                held = None if ahead else now
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return with_next_document(docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))).mapInArrow(compare, fields)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the ``documents`` table and compare each text with an edited copy and with the next."""
    found = fingerprint_documents(scan_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next", "shared_start")
