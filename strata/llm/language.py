"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its subwords, the runs of two to four
characters within its words and their borders, hashed into a table. A linear
softmax over that mean names the language. Both are trained together by
stochastic gradient descent. The probability is calibrated, and predictions
less sure than a calibrated limit can be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import id_remainder, labelled_sample, whole_text
from strata.sources.tables import scan_table

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
BUCKET_BITS = 16
#: Characters looked at together, which bounds memory for long texts.
AT_ONCE = 1 << 18
#: One multiplier per place in a subword, and one to spread the sum.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)

_letters: list[np.ndarray] = []


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters."""
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _letters[0][codes]


def subwords(text: str) -> np.ndarray:
    """Hashes of the subwords of a text; those without a letter or with a word
    border in their middle are left out."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter = is_letter(codes)
    codes = np.where(letter, codes, np.uint32(32))
    found = []
    for width in WIDTHS:
        count = len(codes) - width + 1
        if count < 1:
            break
        mixed, inside = np.full(count, width, np.uint32), np.ones(count, bool)
        for i in range(width):
            mixed = (mixed ^ codes[i:i + count]) * MULTIPLIERS[i]
            if 0 < i < width - 1:
                inside &= letter[i:i + count]
        inside &= letter[:count] | letter[width - 1:] if width == 2 else True
        found.append((mixed ^ (mixed >> np.uint32(15)))[inside] * MULTIPLIERS[0] >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class LanguageModel:
    """Softmax scores per subword (embedding times output layer), with calibration."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    limit: float

    def logits(self, text: str) -> np.ndarray | None:
        """Scores of all languages, or None for a text without letters."""
        total, count = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), AT_ONCE):
            ids = subwords(text[start:start + AT_ONCE])
            total += self.table[ids].sum(axis=0, dtype=np.float64)
            count += len(ids)
        return total / count + self.bias if count else None

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        scores = self.logits(text)
        if scores is None:
            return UNKNOWN, 0.0
        p = probabilities(self.sharpness * scores)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def probabilities(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def excerpts(text: str, rng: np.random.Generator) -> list[str]:
    """The whole text and a few random stretches of it, so that short texts are learned too."""
    words = text.split()
    cut = [text]
    for size in (2, 6, 20):
        start = int(rng.integers(0, max(1, len(words) - size)))
        cut.append(" ".join(words[start:start + size]))
    return cut


def train_language_model(sample: list[tuple[str, str]], dimensions: int = 16, epochs: int = 6, rate: float = 0.5,
                         batch: int = 32, most_subwords: int = 2000, rejected: float = 0.01,
                         seed: int = 5) -> LanguageModel | None:
    """Fit embeddings and softmax to (text, language) pairs by gradient descent.

    Every tenth text is kept aside to calibrate: the sharpness that makes its
    probabilities most likely, and the limit that rejects the ``rejected`` least
    sure share of right predictions. Of one training text at most
    ``most_subwords`` random subwords are used per step.
    """
    languages = sorted({lang for _, lang in sample})
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    number = {lang: i for i, lang in enumerate(languages)}
    examples = [(subwords(part), number[lang], i % 10 == 9 and len(sample) >= 50)
                for i, (text, lang) in enumerate(sample) for part in excerpts(text, rng)]
    examples = [e for e in examples if len(e[0])]
    training, aside = [e for e in examples if not e[2]], [e for e in examples if e[2]]
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps = epochs * -(-len(training) // batch)
    done = 0
    for _ in range(epochs):
        order = rng.permutation(len(training))
        for at in range(0, len(order), batch):
            chosen = [training[i] for i in order[at:at + batch]]
            bags = [ids if len(ids) <= most_subwords else rng.choice(ids, most_subwords) for ids, _, _ in chosen]
            sizes = np.array([len(b) for b in bags])
            ids = np.concatenate(bags)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            mean = np.add.reduceat(embedding[ids], starts, axis=0) / sizes[:, None]
            wrong = probabilities(mean @ output + bias)
            wrong[np.arange(len(chosen)), [y for _, y, _ in chosen]] -= 1
            now = rate * (1 - done / steps)
            back = (wrong @ output.T) / sizes[:, None]
            output -= now * mean.T @ wrong / len(chosen)
            bias -= now * wrong.mean(axis=0)
            np.subtract.at(embedding, ids, now * np.repeat(back, sizes, axis=0).astype(np.float32))
            done += 1
    model = LanguageModel(languages, embedding @ output, bias, 1.0, 0.0)
    if aside:
        scores = np.stack([model.table[ids].mean(axis=0) + bias for ids, _, _ in aside])
        truth = np.array([y for _, y, _ in aside])
        fits = {s: float(np.log(probabilities(s * scores)[np.arange(len(truth)), truth] + 1e-12).mean())
                for s in 2.0 ** np.arange(-3, 4, 0.5)}
        model.sharpness = float(max(fits, key=fits.get))
        p = probabilities(model.sharpness * scores)
        right = p.max(axis=1)[p.argmax(axis=1) == truth]
        model.limit = float(np.quantile(right, rejected)) if len(right) else 0.0
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, language, score, accepted) of every row of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if there is no model. ``accepted`` is false where the score is below
    the model's limit.
    """
    limit = model.limit if model else 0.0

    def predict(batches):
        for batch in batches:
            found = [model.predict(t.as_py()) if model else (UNKNOWN, 0.0) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] != UNKNOWN and f[1] >= limit for f in found], pa.bool_())],
                names=["doc_id", "language", "score", "accepted"])

    return (docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
            .mapInArrow(predict, "doc_id long, language string, score double, accepted boolean"))


def document_languages(spark: SparkSession, tables_dir: str, per_language: int = 1000, max_chars: int = 50_000) -> DataFrame:
    """Predict the language of every row of ``documents``.

    The model is fitted on at most ``per_language`` documents of each language,
    none longer than ``max_chars``; a fifth of the ids is held out.
    """
    docs = scan_table(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    sample = labelled_sample(docs, docs.where(~held_out), "lang", per_language, max_chars)
    found = identify_languages(docs, train_language_model(sample))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")
