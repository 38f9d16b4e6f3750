"""Text quality by regularised quadratic discriminant analysis.

Each document is described by a few statistics of its whole text, transformed
so that they spread evenly. Good and poor documents are each modelled as a
normal distribution with its own covariance, shrunk towards a diagonal one. The
score is the difference of the two log densities, taken from Mahalanobis
distances with Cholesky factors computed once, and calibrated to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import among_smallest, id_remainder, whole_text
from strata.session import cut_lineage
from strata.sources.tables import scan_table

STATISTICS = ["length", "words", "word_length", "capitals", "digits", "symbols", "punctuation", "variety", "repeats",
              "longest_word"]
#: Classes of UTF-8 bytes: small letters and parts of non-ASCII characters, capitals, digits, sentence marks, blanks, other symbols.
SMALL, CAPITAL, DIGIT, MARK, BLANK, SYMBOL = range(6)
BYTE_CLASS = np.full(256, SYMBOL, np.uint8)
BYTE_CLASS[list(b"abcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = SMALL
BYTE_CLASS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = CAPITAL
BYTE_CLASS[list(b"0123456789")] = DIGIT
BYTE_CLASS[list(b".,;:'\"()-?")] = MARK
BYTE_CLASS[list(b" \t\n\r\x0b\x0c")] = BLANK


def log_odds(part: float, whole: float) -> float:
    """A share on an open scale, with one case added to either side."""
    return math.log((part + 1) / (whole - part + 1))


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``."""
    data = text.encode()
    classes = np.bincount(BYTE_CLASS, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=6).tolist()
    words = text.split()
    count, solid = len(words), len(data) - classes[BLANK]
    return [math.log1p(len(data)), math.log1p(count), math.log1p(solid / max(1, count)),
            log_odds(classes[CAPITAL], solid), log_odds(classes[DIGIT], solid), log_odds(classes[SYMBOL], solid),
            log_odds(classes[MARK], solid), math.log1p(len(set(words))) / math.log(count + 2),
            log_odds(sum(map(eq, words, words[1:])), count), math.log1p(max(map(len, words), default=0))]


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every row; a NULL text counts as empty."""

    def compute(batches):
        for batch in batches:
            found = [text_statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))],
                                             names=["doc_id", "statistics"])

    return (docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
            .mapInArrow(compute, "doc_id long, statistics array<double>"))


@dataclass
class Discriminant:
    """Two normal distributions and the calibration of their log-density difference."""

    means: np.ndarray
    factors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of the good class minus that of the poor one, compressed
        so that far outliers of both keep their order without overflow."""
        density = [-0.5 * (np.linalg.solve(f, (x - m).T) ** 2).sum(axis=0) - np.log(np.diag(f)).sum()
                   for m, f in zip(self.means, self.factors)]
        return np.arcsinh(density[1] - density[0])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.offset, -500, 500)))


def class_moments(described: DataFrame, label: Column) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label value the count, mean and covariance of the statistics, over
    all rows whose label is known, summed where the rows are."""
    x = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = (described.where(label.isNotNull()).groupBy(label.alias("label"))
            .agg(F.count("*").alias("n"), F.array(*[F.avg(v) for v in x]).alias("mean"),
                 F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("covariance")).collect())
    found = {}
    for r in sums:
        c = np.zeros((len(x), len(x)))
        for (i, j), v in zip(pairs, r.covariance):
            c[i, j] = c[j, i] = v
        found[int(r.label)] = (r.n, np.array(r.mean), c)
    return found


def logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, lightly damped."""
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + 1e-2 * w
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
        w -= np.clip(step, -1, 1)
    return float(w[0]), float(w[1])


def fit_discriminant(described: DataFrame, shrinkage: float = 0.2, calibration_rows: int = 10_000) -> Discriminant | None:
    """Fit on the rows of ``described`` whose ``label`` is 0 or 1.

    Means and covariances cover all of them; each covariance is mixed with its
    own diagonal by ``shrinkage``. The calibration uses about
    ``calibration_rows`` rows, those with the smallest hash of their id.
    Returns None unless both labels occur.
    """
    moments = class_moments(described, F.col("label"))
    if not {0, 1} <= set(moments):
        return None
    factors = []
    for k in (0, 1):
        c = moments[k][2]
        spread = np.diag(np.diag(c) + 1e-2)
        factors.append(np.linalg.cholesky((1 - shrinkage) * c + shrinkage * spread + 1e-6 * np.eye(len(c))))
    model = Discriminant(np.stack([moments[0][1], moments[1][1]]), np.stack(factors))
    few = among_smallest(F.xxhash64("doc_id"), calibration_rows, sum(n for n, _, _ in moments.values()))
    some = described.where(F.col("label").isNotNull() & few).select("statistics", "label").collect()
    model.slope, model.offset = logistic_fit(model.difference(np.array([r.statistics for r in some])),
                                             np.array([float(r.label) for r in some]))
    return model


def learn_quality(described: DataFrame, labels: DataFrame, learn: Column | None = None) -> Discriminant | None:
    """Fit to the described documents that ``labels`` (doc_id, quality 0 or 1)
    name. ``learn`` restricts the labels used; of several labels of an id the
    smallest counts. Returns None if either label value is missing."""
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    known = known if learn is None else known.where(learn)
    return fit_discriminant(described.join(known, "doc_id"))


def scores(model: Discriminant | None, statistics: list[list[float]]) -> np.ndarray:
    """The score of each text from its statistics; without a model the neutral 0.5."""
    x = np.array(statistics, float).reshape(-1, len(STATISTICS))
    return model.score(x) if model else np.full(len(x), 0.5)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: the probability that its text
    is of good quality, learned from ``labels`` (doc_id, quality 0 or 1).

    ``learn`` restricts the documents that labels are taken from. Of several
    labels of an id the smallest counts. A NULL text counts as empty. If either
    label value is missing, every score is the neutral 0.5.
    """
    described = cut_lineage(describe(docs))
    model = learn_quality(described, labels, learn)

    def score(batches):
        for batch in batches:
            found = scores(model, batch.column("statistics").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return described.mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_quality`` gives
    at least ``least``. Each row is judged by its own text, whatever its id."""
    model = learn_quality(cut_lineage(describe(docs)), labels)

    def keep(batches):
        for batch in batches:
            found = scores(model, [text_statistics(t.as_py() or "") for t in batch.column("text")])
            yield batch.filter(pa.array(found >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ``documents`` table; labels of a third of the ids are held out."""
    held_out = id_remainder("doc_id", 3) == 1
    scored = score_quality(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
