"""Mined negatives against a comparison of every anchor with every row."""

import math

import numpy as np
from pyspark.sql import functions as F

from strata.llm.hard_negatives import CoverTree, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def compared_with_all(rows, every, positives=5, negatives=10):
    stored = {}
    for i, label, vector, _ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        stored[i] = min(row, stored.get(i, row))
    found = []
    for a in (i for i in stored if i % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(stored[a][1], v)), i) for i, (_, v) in stored.items()
                        if len(v) == len(stored[a][1]) and i != a)
        for positive, p in [(-s, i) for s, i in scored if stored[i][0] == stored[a][0]][:positives]:
            window = [(-s, i) for s, i in scored if stored[i][0] != stored[a][0] and 30 * positive <= -100 * s <= 90 * positive]
            found += [(a, p, r, i, positive, s) for r, (s, i) in enumerate(window[:negatives], 1)]
    return sorted(found)


def test_negatives_are_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(9, 6))
    rows = [(i, int(c % 4), (centres[c] * (1 + i % 3) + 0.1 * rng.normal(size=6) * (i % 2)).tolist(), "clash")
            for i, c in enumerate(rng.integers(0, 9, 1500))]
    rows += [(2000, 1, [1.0, 2.0], ""), (2001, 1, [2.0, 2.0], ""), (2002, 2, [1.0, 0.5], ""), (2010, 1, [], ""), (2011, 1, [], ""),
             (2012, 2, [], ""), (2020, 1, None, ""), (2030, None, [1.0] * 6, ""), (2040, 1, [math.nan] * 6, ""),
             (2050, 1, [math.inf] * 6, ""), (2060, 1, [None] * 6, ""), (None, 1, [1.0] * 6, ""), rows[0], (20, 9, [0.0] * 6, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == compared_with_all(rows, 20)


def test_scores_of_large_numbers_are_exact(spark):
    rows = [(i, i % 2, [float(2 ** 21 + i), float(2 ** 21 - i), 0.5], "") for i in range(40)]
    rows += [(40 + i, i % 2, [float(2 ** 21 - i) * 0.7, float(2 ** 21 + 3 * i) * 0.7, 0.5], "") for i in range(40)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == compared_with_all(rows, 20) != []


def test_no_rows_give_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_nodes_cover_their_vectors():
    vectors = np.floor(np.random.default_rng(1).normal(size=(4000, 3)) * 50)
    tree = CoverTree.build(np.arange(4000), vectors)
    lifted = np.column_stack([tree.vectors, np.sqrt(np.maximum(tree.norm ** 2 - (tree.vectors ** 2).sum(axis=1), 0))])
    assert len(tree.nodes) > 50 and sorted(tree.ids) == list(range(4000))
    for (begin, end, first, children), radius in zip(tree.nodes.tolist(), tree.radii):
        assert np.linalg.norm(lifted[begin:end] - lifted[begin], axis=1).max() <= radius + 1e-6
        if children:
            assert tree.nodes[first, 0] == begin and tree.nodes[first + children - 1, 1] == end
