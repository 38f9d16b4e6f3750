"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into full sequences as far as they go; what is left of each
is packed by first-fit decreasing. Random groups of documents are packed
independently, so the work is spread over tasks, and a tournament tree over
the free room of a group's sequences finds the first that fits in a few steps.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import whole_text
from strata.llm.tokens import WORD_UNITS, UnitEncoder, tokenizer_file
from strata.sources.tables import scan_table

#: Sequences are numbered within their group, below this.
GROUP_SHIFT = 32
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class RoomTree:
    """A tournament tree: each inner node knows the most room below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.best = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with that much room; returns the bin
        and the room it had."""
        best, node = self.best, 1
        while node < self.leaves:
            node *= 2
            if best[node] < size:
                node += 1
        found, had = node - self.leaves, best[node]
        best[node] = had - size
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
        return found, had


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, none of them larger than ``room``."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    tree = RoomTree(len(sizes), room)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i], had = tree.place(int(sizes[i]))
        offsets[i] = room - had
    return bins, offsets


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, units: str = WORD_UNITS) -> DataFrame:
    """Encode documents, append ``end_id`` and cut them every ``length`` ids:
    one row per piece with its place in the document, length and checksum."""

    def cut(batches):
        encoder, end = UnitEncoder.shared(tokenizer, units), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                data = encoder.encode(text.as_py()).tobytes() + end
                total = len(data) // 4
                rows += [(name, i, min(length, total - i), zlib.crc32(data[4 * i:4 * (i + length)]), total)
                         for i in range(0, total, length)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=[f.split(" ")[0] for f in PIECES.split(", ")])

    return docs.select("doc_id", whole_text("text").alias("text")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, group_documents: int = 2048,
                   seed: int = 11) -> DataFrame:
    """Give every piece of every document a sequence and an offset in it.

    Groups hold about ``group_documents`` documents, dealt at random by row, so
    repeated or missing ids do not crowd a group. A NULL text is packed as its
    end id alone. No rows give no sequences. Only lengths and checksums are
    shuffled, never texts or ids.
    """
    groups = max(1, -(-docs.count() // group_documents))
    pieces = (tokenized_pieces(docs, tokenizer, end_id, length)
              .withColumn("group", F.floor(F.rand(seed) * groups).cast("long")))

    def pack(part: pa.Table) -> pa.Table:
        part = part.sort_by([(c, "ascending") for c in ("doc_id", "start", "length", "ids_crc32")])
        bins, offsets = first_fit_decreasing(part["length"].to_numpy(), length)
        sequences = (part["group"].to_numpy() << GROUP_SHIFT) + bins
        return (part.drop_columns("group").append_column("sequence_id", pa.array(sequences))
                .append_column("offset", pa.array(offsets)))

    return pieces.groupBy("group").applyInArrow(pack, f"{PIECES}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of at most 2048 tokens."""
    return pack_documents(scan_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
