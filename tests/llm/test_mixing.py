"""The mix of sources against targets worked out in plain Python."""

import numpy as np

from strata.llm.mixing import mix_sources


def plain_targets(sizes, weights, share, most):
    """Source name to target; ``sizes`` maps names, None included, to words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        free = sum(weight[s] for s in order if s not in full)
        rest = total - sum(most * sizes[s] for s in full)
        over = {s for s in order if s not in full and rest * weight[s] / free >= most * sizes[s]} if free else set()
        if not over:
            return {s: most * sizes[s] if s in full else rest * weight[s] / free for s in order}
        full |= over


def test_targets_are_met_without_taking_a_document_too_often(spark):
    rng = np.random.default_rng(3)
    names = [None, "", "b", "a", "ä", "B", "a"]
    rows = [(int(i), " \t".join(["w"] * int(n)), names[i % 7] if i % 2 else "hot", "clash", i)
            for i, n in enumerate(rng.integers(0, 40, 700))]
    rows += [(5, None, "a", "", 1), (None, "one\x0btwo", "a", "", 1), (9, "long " * 5000, "b", "", 1), (10, "", "empty", "", 1)]
    rows += [(77, "the same row", "a", "", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, number int")
    found = mix_sources(docs, (3, 1, 2), share=1.5).collect()
    assert len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5), (3, 1, 2), share=1.5).collect()))
    sizes, by_target = {}, {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        key = (r.source_size, round(r.target, 6))
        by_target[key] = by_target.get(key, 0) + r.taken
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    assert set(by_target) == {(sizes[s], round(float(t), 6)) for s, t in want.items()}
    assert abs(sum(r.taken for r in found) - 1.5 * sum(sizes.values())) < len(sizes) * 3
    assert all(abs(taken - target) <= 3 for (_, target), taken in by_target.items())


def test_sources_without_weight_give_nothing_and_no_rows_stay_none(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "d e", "y")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert {r.doc_id: r.taken for r in mix_sources(docs, weights, share=0.4).collect()} == {1: 2, 2: 0}
    assert mix_sources(docs.limit(0), (1, 2)).count() == 0
