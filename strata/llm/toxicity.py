"""Toxic text by a support vector machine with a subsequence string kernel.

The kernel counts the subsequences of four characters that two strings share
and weighs each by how far it is stretched, so an insult is still recognised
with characters inserted or letters spaced out. The machine judges sentences. Each
is described by how much of every landmark, a fragment that marks toxic texts, its
best matching word holds (Nyström's method). A text is toxic if any of its sentences
is, so their probabilities are combined.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import id_remainder, labelled_sample, whole_text
from strata.sources.tables import scan_table

#: Characters in a subsequence, and what remains of its weight per character that it is stretched by.
ORDER, DECAY = 4, 0.5
#: The longest stretch of a subsequence, and the longest string looked at whole.
STRETCH, WINDOW = 9, 24
#: Words of single characters in a row are also read as one word.
SPACED_OUT = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
#: A word that holds a smaller share of a landmark is taken to hold nothing of it.
LEAST_SHARE = 0.5


@lru_cache(maxsize=None)
def subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions, one row per character, and weights of all subsequences within
    a string of this length."""
    found = [(first, *rest) for first in range(length)
             for rest in combinations(range(first + 1, min(length, first + STRETCH)), ORDER - 1)]
    at = np.array(found, int).reshape(-1, ORDER).T
    return at, (DECAY ** (at[-1] - at[0] - (ORDER - 1))).astype(np.float32)


def spans(text: str) -> list[str]:
    """The strings of a text that may hold an insult: its words, and runs of
    spaced-out characters joined. Words longer than a window are read in
    overlapping windows."""
    text = text.lower()
    words = text.split() + ["".join(m[0].split()) for m in SPACED_OUT.finditer(text)]
    if max(map(len, words), default=0) <= WINDOW:
        return words
    return [w[i:i + WINDOW] for w in words for i in range(0, max(1, len(w) - WINDOW // 2), WINDOW // 2)]


def letters(word: str) -> str:
    """A word without the marks in it."""
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


class Landmarks:
    """Fragments of words, and how much of each other words hold."""

    def __init__(self, fragments: list[str]):
        letters_used = sorted(set("".join(fragments)) | {" "})
        self.size = len(letters_used) + 1  # characters of no landmark are number 0
        self.translate = dict(zip(map(ord, letters_used), range(1, self.size)))
        profiles = list(map(self.profile, fragments))
        self.numbers = np.unique(np.concatenate([n for n, _ in profiles]))
        self.shares = np.zeros((len(self.numbers), len(fragments)), np.float32)
        for m, (numbers, weight) in enumerate(profiles):
            self.shares[np.searchsorted(self.numbers, numbers), m] = weight
        self.most = np.zeros(self.size ** ORDER, np.float32)
        self.most[self.numbers] = self.shares.max(axis=1)

    def subsequences(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the subsequences of equally long words, and their weights.
        A word is read with a space on either side. Subsequences with a character
        of no landmark are number 0."""
        codes = np.array([[self.translate.get(ord(c), 0) for c in f" {w} "] for w in words], np.int64)
        at, weight = subsequences(codes.shape[1])
        numbers, known = np.zeros((len(words), len(weight)), np.int64), True
        for one in at:
            numbers = numbers * self.size + codes[:, one]
            known = known & (codes[:, one] > 0)
        return numbers * known, weight

    def profile(self, fragment: str) -> tuple[np.ndarray, np.ndarray]:
        """The subsequences of a landmark and their weights, scaled so that the
        landmark's kernel with itself is 1."""
        inner = fragment.strip()
        numbers, weight = self.subsequences([inner])
        at, _ = subsequences(len(inner) + 2)
        outside = (at[0] == 0) & (fragment[0] != " ") | (at[-1] == len(inner) + 1) & (fragment[-1] != " ")
        numbers, place = np.unique(np.where(outside, 0, numbers[0]), return_inverse=True)
        found = np.bincount(place, weight) * (numbers > 0)
        return numbers[numbers > 0], (found / (found @ found))[numbers > 0]

    def held(self, words: list[str], at_once: int = 500) -> dict[int, np.ndarray]:
        """The share of every landmark that a word holds, at most 1, by the word's
        place in the list. Words that hold too little of all of them are left out.
        Only letters and digits count, so marks put between letters change nothing."""
        words = list(map(letters, words))
        lengths, found = np.fromiter(map(len, words), np.int64, len(words)), {}
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for part in np.array_split(same, -(-len(same) // at_once)):
                numbers, weight = self.subsequences([words[i] for i in part])
                likely = np.flatnonzero(self.most[numbers] @ weight >= LEAST_SHARE)
                for i, own in zip(part[likely], numbers[likely]):
                    at = np.flatnonzero(self.most[own])
                    share = weight[at] @ self.shares[np.searchsorted(self.numbers, own[at])]
                    if share.max() >= LEAST_SHARE:
                        found[int(i)] = np.where(share < LEAST_SHARE, 0, np.minimum(share, 1))
        return found


@dataclass
class ToxicityModel:
    """The weight of every landmark, and the curve from a sentence's strength to its probability."""

    landmarks: Landmarks
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    remembered: int = 400_000
    known: dict[str, np.ndarray | None] = field(default_factory=dict)

    def sentences(self, texts: list[str]) -> list[list[dict[str, np.ndarray]]]:
        """For each text its sentences with signs of toxicity, each as the spans
        that hold something of a landmark, with the shares they hold."""
        parts = [set(spans(t)) for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        new = list(set().union(*(p.difference(self.known) for p in parts)))
        held = self.landmarks.held(new)
        self.known.update((w, held.get(i)) for i, w in enumerate(new))
        found = []
        for text, part in zip(texts, parts):
            signs = {w: share for w in part if (share := self.known[w]) is not None}
            inside = [{w: signs[w] for w in spans(s) if w in signs} for s in SENTENCE_END.split(text)] if signs else []
            found.append([s for s in inside if s])
        return found

    def judged(self, texts: list[str]) -> list[tuple[float, str | None]]:
        """For each text the probability that it is toxic, which is that any of its
        sentences is, and the span that speaks for it most. Without any sign of
        toxicity they are 0 and None."""
        found = []
        for inside in self.sentences(texts):
            signs = {w: share for s in inside for w, share in s.items()}
            span = max(sorted(signs), key=lambda w: float(signs[w] @ self.weights), default=None)
            strength = np.array([described(s) @ self.weights for s in inside])
            found.append((float(1 - np.exp(-toxic_odds(strength, self.slope, self.offset).sum())), span))
        return found


def toxic_odds(strength: np.ndarray, slope: float, offset: float) -> np.ndarray:
    """Minus the logarithm of the probability that a sentence of this strength is clean."""
    return np.logaddexp(0, slope * (strength - offset))


def described(sentence: dict[str, np.ndarray]) -> np.ndarray:
    """The largest share of each landmark that a span of the sentence holds."""
    return np.max(list(sentence.values()), axis=0)


def fragment_counts(words: dict[str, int], width: int, within: set[str] | None = None) -> Counter[str]:
    """How often fragments of this width occur in words that occur so often
    themselves; only fragments whose shorter parts are ``within`` a set count."""
    found: Counter[str] = Counter()
    for word, times in words.items():
        bordered = f" {word} "
        for f in {bordered[i:i + width] for i in range(len(bordered) - width + 1)}:
            if within is None or f[:-1] in within and f[1:] in within:
                found[f] += times
    return found


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]], most: int, lift: float = 10.0,
                     widths: range = range(4, 10)) -> list[str]:
    """Fragments that mark toxic texts, given as the words of each text.

    The toxic texts are split in two, and a fragment has to be ``lift`` times as
    frequent as in clean texts in either half, so none is chosen for what happens to
    repeat in a few texts. Each is taken for the words that the ones before it
    leave unexplained.
    """
    in_clean = Counter(w for words in clean for w in words)
    own, seen = [], set()
    for words in toxic:
        rare = words - in_clean.keys()
        if len(rare) < 10 or 3 * len(rare & seen) <= len(rare):  # else it shares passages with an earlier text
            own.append(words)
        seen |= rare
    halves = [Counter(w for words in own[h::2] for w in words) for h in (0, 1)]
    least, marks, within = max(2, len(own) // 100), set(), None
    for width in widths:
        first, second, usual = (fragment_counts(words, width, within) for words in (*halves, in_clean))
        within = {f for f, n in first.items() if n >= least and second[f] >= least}
        marks |= {f for f in within if 2 * min(first[f], second[f]) / len(own) >= lift * (usual[f] + 1) / len(clean)}
    marking: dict[str, set[tuple[int, str]]] = {f: set() for f in marks}
    for number, words in enumerate(own):
        for word in words:
            for width in widths:
                for f in fragment_counts({word: 1}, width).keys() & marks:
                    marking[f].add((number, word))
    chosen: list[str] = []
    while marking and len(chosen) < most:
        best = max(marking, key=lambda f: (len(marking[f]) * len(f), f))
        gained = marking[best]
        chosen.append(best)
        marking = {f: left for f, h in marking.items() if len(left := h - gained) >= max(4, len(own) // 20)}
    return chosen


def insert(word: str, rng: np.random.Generator) -> str:
    """The word with a random letter between two of its first characters."""
    at = int(rng.integers(1, max(2, min(len(word), 5))))
    return word[:at] + chr(int(rng.integers(ord("a"), ord("z") + 1))) + word[at:]


def linear_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 100.0, steps: int = 50) -> np.ndarray:
    """Weights and, last, the bias of a support vector machine with squared
    hinge loss, by Newton's method. Rows count by their ``weight``."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        a, weighted = x[inside], x[inside].T * weight[inside]
        new = np.linalg.solve(np.eye(len(w)) + 2 * cost * weighted @ a, 2 * cost * weighted @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def calibrate(inside: list[np.ndarray], truth: np.ndarray) -> tuple[float, float]:
    """The slope and offset with which the strengths of the texts' sentences
    explain best which texts are toxic."""
    some = [(s, y) for s, y in zip(inside, truth) if len(s)]
    strength, toxic = np.concatenate([s for s, _ in some]), np.array([y for _, y in some])
    starts = np.cumsum([0] + [len(s) for s, _ in some[:-1]])

    def loss(curve: tuple[float, float]) -> float:
        odds = np.add.reduceat(toxic_odds(strength, *curve), starts)
        return float(np.where(toxic, -np.log(-np.expm1(-odds) + 1e-3), odds).sum())

    return min(((slope, offset) for slope in np.geomspace(0.5, 64, 22) for offset in np.linspace(-1, 3, 41)), key=loss)


def train_toxicity_model(sample: list[tuple[str, int]], landmarks: int = 32, share: float = 0.1) -> ToxicityModel | None:
    """Fit to (text, 0 or 1) pairs.

    Training is on sentences, which take the label of their text; of toxic texts
    only those that hold most of a landmark count, together ``share`` as much as one
    clean sentence, so that words of clean texts weigh little. Each is learned a second time with a letter inserted into every span.
    Returns None if either label or any marking fragment is missing.
    """
    truth = np.array([y for _, y in sample], bool)
    if truth.all() or not truth.any():
        return None
    words = [set(map(letters, spans(text))) for text, _ in sample]
    chosen = choose_landmarks([w for w, y in zip(words, truth) if y], [w for w, y in zip(words, truth) if not y], landmarks)
    if not chosen:
        return None
    model = ToxicityModel(Landmarks(chosen), np.zeros(len(chosen)))
    found = [s for i in range(0, len(sample), 200) for s in model.sentences([text for text, _ in sample[i:i + 200]])]
    rng = np.random.default_rng(3)
    rows, labels, weights = [np.zeros(len(chosen))], [-1.0], [1.0]  # a sentence without any sign is clean
    for inside, toxic in zip(found, truth):
        if toxic:
            inside = [s for s in inside if described(s).max() >= 0.8]
            altered = [model.landmarks.held([insert(letters(w), rng) for w in s]) for s in inside]
            inside = inside + [s for s in altered if s]
        rows += map(described, inside)
        labels += [1.0 if toxic else -1.0] * len(inside)
        weights += [share / max(1, len(inside)) if toxic else 1.0] * len(inside)
    size, axes = np.linalg.eigh(model.landmarks.shares.T @ model.landmarks.shares)
    axes = axes[:, size > 1e-3 * size[-1]] / np.sqrt(size[size > 1e-3 * size[-1]])
    model.weights = axes @ linear_svm(np.array(rows) @ axes, np.array(labels), np.array(weights))[:-1]
    model.slope, model.offset = calibrate([np.array([described(s) @ model.weights for s in inside]) for inside in found], truth)
    model.known.clear()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, texts_at_once: int = 200) -> DataFrame:
    """(doc_id, score, span) of every row of ``docs``: the probability that its
    text is toxic, and the span that speaks for it most.

    The whole text is read, and each row is scored by its text alone: rows that repeat
    an id or have none are scored like others, and further columns are ignored. NULL,
    empty texts and those without any sign of toxicity score 0 and have no span, as all
    texts do without a model. An empty table gives no rows.
    """

    def score(batches):
        for batch in batches:
            texts, found = batch.column("text"), []
            for i in range(0, len(texts), texts_at_once):
                some = texts.slice(i, texts_at_once).to_pylist()
                found += model.judged(some) if model else [(0.0, None)] * len(some)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.string())],
                names=["doc_id", "score", "span"])

    return (docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
            .mapInArrow(score, "doc_id long, score double, span string"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, per_class: int = 2000,
                   max_chars: int = 20_000) -> ToxicityModel | None:
    """Fit a model on at most ``per_class`` documents of each label, none longer
    than ``max_chars`` characters; ``learn`` restricts the labels used."""
    known = labels if learn is None else labels.where(learn)
    return train_toxicity_model(labelled_sample(docs, known.where("toxic IN (0, 1)"), "toxic", per_class, max_chars))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the ``documents`` table; labels of a quarter of the ids are held out."""
    docs, labels = scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    return score_toxicity(docs, learn_toxicity(docs, labels, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "span")
