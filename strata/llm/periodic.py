"""Periodic runs of words within documents.

A run repeats its first words over and over, at least twice. Words that are
``lag`` apart lie on one diagonal of the table that compares a text with itself.
The words are read once: an earlier occurrence of a word starts a diagonal, each
further match makes it longer, and when it ends after enough matches, its run is
reported at once. Only diagonals that match at the moment are kept.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import whole_text

RUNS = "array<struct<start: long, length: long, period: long>>"


def coded(words: list[bytes], context: int) -> tuple[list[int], np.ndarray]:
    """A number for each distinct word, and for each place where ``context``
    words begin, a number that is the same for the same words."""
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    parts = codes
    for done in range(1, context):
        following = codes[done:]
        parts = np.unique(parts[:len(following)] * len(known) + following, return_inverse=True)[1].astype(np.int64)
    return codes.tolist(), parts[:max(0, len(words) - context + 1)]


def periodic_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period.

    A run is a stretch of words with smallest period ``period`` that no
    neighbouring word extends, of at least ``least`` words and two periods.
    """
    count, context = len(words), max(1, least // 2)
    if count < least:
        return []
    # A run has at least this many matches in a row, so that many words must occur earlier for a diagonal to start.
    codes, parts = coded(words, context)
    repeated = np.bincount(parts)[parts] > 1
    stops = np.flatnonzero(repeated).tolist()
    last = np.zeros(len(parts), np.int64)
    last[parts] = np.arange(len(parts))
    last, parts = last.tolist(), parts.tolist()
    seen: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    active: dict[int, int] = {}  # lag: matches so far
    runs, at, following = [], 0, 0

    def left_of(place: int) -> int:
        return codes[place - 1] if place else -1

    while at < count:
        for lag in [g for g in active if codes[at] != codes[at - g]]:
            matches = active.pop(lag)
            if matches >= max(lag, least - lag):
                runs.append((at - matches - lag, matches + lag, lag))
        for lag in active:
            active[lag] += 1
        if following < len(stops) and stops[following] == at:
            following += 1
            before, occurrences = left_of(at), seen[parts[at]]
            if at < context or last[parts[at - context]] > at - context:
                lags = (at - place for left, places in occurrences.items() if left != before  # or it began earlier
                        for place in places[bisect_left(places, 2 * at - count):])  # room for two periods
            else:  # the words before this one do not come again, so a period has to be shorter than they are
                lags = (g for g in range(1, min(at + 1, context)) if parts[at - g] == parts[at] and left_of(at - g) != before)
            for lag in lags:
                if codes[at + lag - 1] == codes[at - 1] and codes[at + lag // 2] == codes[at - lag + lag // 2] and not any(
                        lag % g == 0 and at - m - g <= at - lag for g, m in active.items()):
                    active[lag] = 1
            occurrences[before].append(at)
        at = at + 1 if active else stops[following] if following < len(stops) else count
    return sorted(runs + [(count - m - g, m + g, g) for g, m in active.items() if m >= max(g, least - g)])


def repeats(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``count`` words lie in a run after its first period."""
    change = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change)[:count] > 0


def find_periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) of every row of ``docs``: the runs of its words
    by start and period, and the words that repeat no earlier period of a run,
    joined by single spaces.

    Words are separated by ASCII white space and numbered from 0. A NULL text
    counts as empty and has no runs. Rows that repeat or lack an id are treated
    like any other, other columns are ignored, and no rows give no rows.
    """

    def search(batches):
        for batch in batches:
            found, collapsed = [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                runs = periodic_runs(words, least)
                if runs:
                    words = [words[i] for i in np.flatnonzero(~repeats(len(words), runs))]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(b" ".join(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind), pa.array(collapsed, pa.binary())],
                                             names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long"), whole_text("text").cast("binary").alias("text"))
    return (rows.mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed binary")
            .select("doc_id", "runs", F.col("collapsed").cast("string").alias("collapsed")))


def run_digests(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per row of ``docs`` the number of runs, the longest one (of equally long
    runs the first, then that with the smallest period; NULL without runs), and
    digests of all runs and of the text without repeated periods."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return (find_periodic_runs(docs, least).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
                    (-F.col("best.period")).alias("period"),
                    F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
