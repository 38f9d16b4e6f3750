"""Periodic runs against a search of all lags."""

import numpy as np

from strata.llm.periodic import find_periodic_runs, periodic_runs, run_digests


def runs_of_all_lags(words, least):
    found = []
    for lag in range(1, len(words) // 2 + 1):
        same = [i >= lag and words[i] == words[i - lag] for i in range(len(words))] + [False]
        begin = None
        for i, match in enumerate(same):
            if match and begin is None:
                begin = i - lag
            elif not match and begin is not None:
                stretch = words[begin:i]
                shorter = any(stretch[p:] == stretch[:-p] for p in range(1, lag))
                if len(stretch) >= max(least, 2 * lag) and not shorter:
                    found.append((begin, len(stretch), lag))
                begin = None
    return sorted(found)


def test_runs_are_those_of_all_lags():
    rng = np.random.default_rng(7)
    for turn in range(1500):
        words = [bytes([97 + w]) for w in rng.integers(0, rng.integers(1, 4), rng.integers(0, 50))]
        if turn % 2 and words:
            period, begin = rng.integers(1, 12), rng.integers(0, len(words))
            for i in range(begin + period, len(words)):
                words[i] = words[i - period]
        least = [12, 12, 4, 2][turn % 4]
        assert periodic_runs(words, least) == runs_of_all_lags(words, least)


def test_long_repetitive_texts():
    assert periodic_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    lines = [w for i in range(3000) for w in (b"%d" % i, *b"one common line of seven words here".split())]
    assert periodic_runs(lines) == []


def test_odd_rows(spark):
    song = "la " * 6 + "di da " * 5 + "la\t" * 2 + "end"
    rows = [(1, song, 0), (1, song, 0), (None, "x " * 12, 0), (2, None, 0), (3, "", 0), (4, "x " * 11, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = find_periodic_runs(docs).collect()
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted([
        ("1", [], " ".join(song.split())), ("1", [], " ".join(song.split())), ("None", [(0, 12, 1)], "x"),
        ("2", [], ""), ("3", [], ""), ("4", [], " ".join(["x"] * 11))])
    best = {r.doc_id: r for r in run_digests(docs).collect()}
    assert (best[None].n_runs, best[None].start, best[None].length, best[None].period, best[None].exponent_milli) == (1, 0, 12, 1, 12_000)
    assert best[2].n_runs == 0 and best[2].start is best[2].exponent_milli is None
    assert best[2].runs_sha256 == best[3].collapsed_sha256
    assert find_periodic_runs(docs.limit(0)).count() == 0
