"""Token ids stored in as few bits as the vocabulary needs.

A file holds the ids of many documents, one after the other, in blocks of a
fixed number of ids. Every block starts at a byte that the file's table of
offsets names, so any span of ids is read by unpacking just its blocks, with
numpy and without a loop over ids. Layout::

    blocks      ids, most significant bit first; the last block may be short
    footer      offsets of the blocks (u64), ids of the documents (i64), whether
                each id is known (u8), ends of the documents in ids (u64)
    trailer     bits, ids per block, blocks, documents, ids, footer offset (u64 each), magic
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.files import create_file, open_random
from strata.llm.frames import one_file_per_task, shuffle_width, whole_text
from strata.llm.tokens import BYTE_LEVEL_UNITS, UnitEncoder, tokenizer_file
from strata.session import scratch_path
from strata.sources.tables import scan_table

MAGIC = b"BITPACK1"
TRAILER = struct.Struct("<6Q8s")
#: A multiple of eight, so that whole blocks fill whole bytes at any width.
BLOCK_IDS = 8192


def bits_for(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids at ``bits`` bits each, zero bits up to the end of the last byte."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {int(ids.max())} does not fit in {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(each[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype(np.uint32)
    each = np.zeros((count, 32), np.uint8)
    each[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(-1, bits)
    return np.packbits(each).view(">u4").astype(np.uint32)


def write_ids(documents: Iterable[tuple[int | None, np.ndarray]], folder: str, bits: int) -> tuple[str, int, int]:
    """Write documents (id, token ids) to one new file in the order given;
    returns its URI, document count and id count."""
    uri, out = create_file(folder, ".ids")
    offsets, names, ends = [], [], []
    waiting, held, at, total = [], 0, 0, 0
    with out:
        def put(ids: np.ndarray) -> None:
            nonlocal at
            offsets.append(at)
            block = pack(ids, bits)
            out.write(block)
            at += len(block)

        for name, ids in documents:
            total += len(ids)
            names.append(name)
            ends.append(total)
            waiting.append(ids)
            held += len(ids)
            if held >= BLOCK_IDS:
                joined = np.concatenate(waiting)
                whole = held - held % BLOCK_IDS
                for i in range(0, whole, BLOCK_IDS):
                    put(joined[i:i + BLOCK_IDS])
                waiting, held = [joined[whole:]], held - whole
        if held:
            put(np.concatenate(waiting))
        out.write(np.array(offsets, "<u8").tobytes())
        out.write(np.array([n or 0 for n in names], "<i8").tobytes())
        out.write(np.array([n is not None for n in names], "u1").tobytes())
        out.write(np.array(ends, "<u8").tobytes())
        out.write(TRAILER.pack(bits, BLOCK_IDS, len(offsets), len(names), total, at, MAGIC))
    return uri, len(names), total


class PackedIds:
    """Random access to a file of packed ids."""

    def __init__(self, uri: str):
        self.file = open_random(uri)
        self.file.seek(self.file.size() - TRAILER.size)
        self.bits, self.block, blocks, docs, self.total, self.footer, magic = TRAILER.unpack(self.file.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a file of packed ids")
        self.file.seek(self.footer)
        self.offsets = np.frombuffer(self.file.read(8 * blocks), "<u8")
        self.names = np.frombuffer(self.file.read(8 * docs), "<i8")
        self.known = np.frombuffer(self.file.read(docs), "u1")
        self.ends = np.frombuffer(self.file.read(8 * docs), "<u8")

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        start, stop = max(0, start), min(stop, self.total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (stop - 1) // self.block
        begin = int(self.offsets[first])
        end = int(self.offsets[last + 1]) if last + 1 < len(self.offsets) else self.footer
        self.file.seek(begin)
        count = min((last + 1) * self.block, self.total) - first * self.block
        ids = unpack(self.file.read(end - begin), self.bits, count)
        return ids[start - first * self.block:stop - first * self.block]

    def documents(self, ids_at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, first position and token ids, in order."""
        held, base, start = np.zeros(0, np.uint32), 0, 0
        for name, known, end in zip(self.names.tolist(), self.known.tolist(), self.ends.tolist()):
            if end > base + len(held):
                held, base = self.read(start, max(end, start + ids_at_once)), start
            yield name if known else None, start, held[start - base:end - base]
            start = end


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int, units: str = BYTE_LEVEL_UNITS,
                 partitions: int | None = None) -> list[tuple[str, int]]:
    """Encode every document, append ``end_id`` and write all ids in ascending
    ``doc_id`` order; lists the files in that order, each with the number of
    ids before it.

    The documents are split into ranges of ids, one file per range. A NULL text
    gives just the end id; rows without an id come first, and rows that repeat
    an id lie side by side, ordered by their texts' hash. No rows give no files.
    """
    rows = docs.select("doc_id", whole_text("text").alias("text"))
    ranged = (rows.repartitionByRange(partitions or shuffle_width(docs.sparkSession), "doc_id")
              .sortWithinPartitions("doc_id", F.xxhash64("text")))

    def write(batches):
        encoder = UnitEncoder.shared(tokenizer, units)
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        end, first = np.array([end_id], "<u4"), []

        def encoded():
            for batch in batches:
                for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    first.append(name) if not first else None
                    yield name, np.concatenate([encoder.encode(text.as_py()), end])

        found = encoded()
        start = next(found, None)
        if start is not None:
            uri, _, total = write_ids((d for part in ([start], found) for d in part), folder, bits)
            yield pa.RecordBatch.from_pydict({"first": pa.array(first, pa.int64()), "uri": [uri], "ids": pa.array([total], pa.int64())})

    files = ranged.mapInArrow(write, "first long, uri string, ids long").collect()
    before, listed = 0, []
    for f in sorted(files, key=lambda f: (f.first is not None, f.first)):
        listed.append((f.uri, before))
        before += f.ids
    return listed


def read_corpus(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """One row per stored document: its id, the number of ids before it in the
    whole corpus, its own number of ids and their CRC-32 as 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches):
        for batch in batches:
            for uri, before in zip(batch.column("uri").to_pylist(), batch.column("before").to_pylist()):
                rows = [(name, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for name, start, ids in PackedIds(uri).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_file_per_task(spark, files, "uri string, before long").mapInArrow(read, schema)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as packed token ids and describe what the files hold."""
    files = write_corpus(scan_table(spark, tables_dir, "documents"), scratch_path(spark, "ids"),
                         tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_corpus(spark, files)
