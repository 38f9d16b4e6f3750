"""SentencePiece encoding by backtracking.

A merge-type model joins the neighbours that form its best piece until none
do. The same pieces are found without merging the whole text: from the left,
take the longest piece that fits, provided that merging it together with the
piece before it would leave the two apart; if no piece fits, step back and try a
shorter one. Positions from which nothing led on are remembered as bits of a
number, so none is tried twice.
"""

from __future__ import annotations

import re
from itertools import compress
from operator import not_

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import whole_text
from strata.llm.tokens import LONGEST_KEPT, Memory, tokenizer_file
from strata.sources.tables import scan_table

#: The mark that SentencePiece writes for a space.
SPACE_MARK = "▁"


class PieceEncoder:
    """Encodes and decodes with a merge-type (BPE) SentencePiece model.

    Characters outside the vocabulary become byte pieces. Models with
    user-defined pieces are not supported. The latest ``remembered`` words, or up
    to twice as many, are kept, and as many pairs of pieces.
    """

    _made: dict[str, PieceEncoder] = {}

    def __init__(self, path: str, remembered: int = 700_000):
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=path)
        self.remembered = remembered
        self.ids, self.scores, self.bytes = {}, {}, {}
        for i in range(m.get_piece_size()):
            if m.is_byte(i):
                self.bytes[int(m.id_to_piece(i)[3:-1], 16)] = i
            elif not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i)):
                self.ids[m.id_to_piece(i)] = i
                self.scores[m.id_to_piece(i)] = m.get_score(i)
        self.search = ahocorasick.Automaton()
        for piece in self.ids:
            self.search.add_word(piece, piece)
        self.search.make_automaton()
        apart = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in self.ids)
        self.words = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+" if apart else r"(?s:.+)").findall
        self.memory = Memory(remembered)
        self.apart: dict[tuple[str, str], bool] = {}

    @classmethod
    def shared(cls, path: str) -> PieceEncoder:
        """The encoder of this process for a model, made at its first use."""
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by joining the best neighbours, leftmost first."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            joined = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in joined if s is not None), default=None)
            if best is None:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives the same two pieces."""
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) > self.remembered:
                self.apart.clear()
            found = self.apart[left, right] = self.merge(left + right) == [left, right]
        return found

    def pieces(self, word: str) -> list[str]:
        """The pieces of a text; a character outside the vocabulary is its own piece."""
        starting: list[list[str]] = [[] for _ in word]
        for end, piece in self.search.iter(word):
            starting[end + 1 - len(piece)].append(piece)
        for at, found in enumerate(starting):
            if word[at] not in self.ids:
                found.insert(0, word[at])
        taken: list[str] = []
        choices = [len(starting[0])]
        at, dead_ends = 0, 0
        while at < len(word):
            while choices[-1]:
                choices[-1] -= 1
                piece = starting[at][choices[-1]]
                end = at + len(piece)
                if not dead_ends >> end & 1 and (self.stay_apart(taken[-1], piece) if taken else self.merge(piece) == [piece]):
                    taken.append(piece)
                    at = end
                    choices.append(len(starting[at]) if at < len(word) else 0)
                    break
            else:
                dead_ends |= 1 << at
                choices.pop()
                at -= len(taken.pop())
        return taken

    def piece_ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.bytes[b] for b in piece.encode()]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, normalised by the model's own rules."""
        words, memory = self.words(self.model.normalize(text)), self.memory
        found = list(map(memory.young.get, words))
        if None in found:
            new = {}
            for word in set(compress(words, map(not_, found))):
                new[word] = memory.recall(word) or np.array([n for p in self.pieces(word) for n in self.piece_ids(p)], "<i4").tobytes()
            found = [ids or new[word] for word, ids in zip(words, found)]
            memory.keep({w: ids for w, ids in new.items() if len(w) <= LONGEST_KEPT})
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs``: the ids of its whole
    text, without begin or end, and the text they decode to. A NULL text counts
    as empty and has no ids."""

    def encode(batches):
        encoder = PieceEncoder.shared(model)
        for batch in batches:
            names, texts = batch.column("doc_id"), batch.column("text")
            for i in range(0, len(texts), 1000):
                ids = [encoder.encode(t.as_py()) for t in texts.slice(i, 1000)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [names.slice(i, 1000), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array(map(encoder.decode, ids), pa.string())], names=["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded string"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the ``documents`` table and describe ids and decoded texts by digests."""
    found = encode_documents(scan_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
