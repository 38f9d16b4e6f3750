"""Dashboard migration planning against a plain-Python version."""

import pytest

from strata.operators.joins import remap_ids, resolve_references, sync_plan
from strata.plans.dashboards import dashboard_migration_sync, dashboard_migration_sync_df

SRC, TGT = "111111111111", "222222222222"


def _ds(name):
    return f"arn:aws:quicksight:ap:{SRC}:dataset/{name}"


def _dsn(name):
    return f"arn:aws:quicksight:ap:{SRC}:datasource/{name}"


# Made-up environment: analyses in several states, a repeated and an unknown
# data set reference, a data source missing from the crosswalk.
ANALYSES = [
    ("sales overview", "Sales", "CREATION_SUCCESSFUL", [_ds("orders"), _ds("missing"), _ds("people"), _ds("orders")]),
    ("ops", "Ops", "UPDATE_SUCCESSFUL", [_ds("events")]),
    ("old", "Old", "DELETE_SUCCESSFUL", [_ds("orders")]),
    ("draft", "Draft", "CREATION_IN_PROGRESS", [_ds("orders")]),
    ("empty", "Empty", "UPDATE_SUCCESSFUL", []),
    ("nulls", "Nulls", None, [_ds("orders")]),
]
DATASETS = [
    (_ds("orders"), "orders", "Orders", _dsn("warehouse-dev")),
    (_ds("people"), "people", "People", _dsn("hr-dev")),
    (_ds("events"), "events", "Events", _dsn("logs-dev")),
]
CROSSWALK = [("warehouse-dev", "warehouse-prod"), ("hr-dev", "hr-prod")]
TARGET = [("people",), ("stale",)]


def py_plan(analyses=ANALYSES, datasets=DATASETS, crosswalk=CROSSWALK, targets=TARGET, src_owner=SRC, dst_owner=TGT):
    ds = {d[0]: d for d in datasets}
    walk = dict(crosswalk)
    target = {t[0] for t in targets}
    out = []
    for aid, name, status, refs in analyses:
        if status is None or "_SUCCESSFUL" not in status or "DELETE" in status:
            continue
        seen, n = [], 0
        for r in refs or []:
            if r in ds and r not in seen:
                seen.append(r)
        for n, r in enumerate(seen, 1):
            _, did, dname, src = ds[r]
            moved = (src or "").replace(src_owner, dst_owner)
            head, tail = moved[: moved.find("/") + 1], moved[moved.find("/") + 1:]
            dst = head + walk[tail] if tail in walk else None
            out.append((aid, name, n, did, dname, src, dst,
                        dst is not None, "update" if did in target else "create"))
    return sorted(out, key=str)


def test_plan_matches_python(spark):
    a = spark.createDataFrame(ANALYSES, "analysis_id string, name string, status string, dataset_arns array<string>")
    d = spark.createDataFrame(DATASETS, "dataset_arn string, dataset_id string, dataset_name string, "
                                        "data_source_arn string")
    c = spark.createDataFrame(CROSSWALK, "src string, dst string")
    t = spark.createDataFrame(TARGET, "dataset_id string")
    got = sorted(map(tuple, dashboard_migration_sync_df(a, d, c, t, SRC, TGT).collect()), key=str)
    assert got == py_plan()


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_plan_of_the_stored_inventory(spark, request, tables):
    base = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{base}/dashboard_asset.parquet").collect()
    test = [r for r in rows if r.environment == "test"]
    want = py_plan(
        [(r.asset_id, r.name, r.status, r.dataset_arns) for r in test if r.kind == "ANALYSIS"],
        [(r.asset_arn, r.asset_id, r.name, r.data_source_arn) for r in test if r.kind == "DATASET"],
        [(r.asset_id, r.target_id) for r in test if r.kind == "DATASOURCE" and r.target_id],
        [(r.asset_id,) for r in rows if r.environment == "dev" and r.kind == "DATASET"],
        *[next(r.asset_arn.split(":")[3] for r in rows if r.environment == e) for e in ("test", "dev")])
    assert sorted(map(tuple, dashboard_migration_sync(spark, base).collect()), key=str) == want
    assert any("/" in r[5].split("/", 1)[1] and r[7] for r in want if r[5])  # an id that holds a slash was mapped


def test_operators_edge_rows(spark):
    df = spark.createDataFrame([(1, ["b", "a", "b", None, "z"]), (2, None)], "id int, refs array<string>")
    dim = spark.createDataFrame([("a", 10), ("b", 20), ("b", 20)], "k string, v int")
    got = sorted(tuple(r) for r in resolve_references(df, "id", "refs", dim, "k").select("id", "ref_no", "k", "v")
                 .collect())
    assert got == [(1, 1, "b", 20), (1, 2, "a", 10)]

    ids = spark.createDataFrame([("acct1:thing/x",), ("acct1:thing/y",), ("noslash",), (None,)], "arn string")
    walk = spark.createDataFrame([("x", "x2"), ("x", "x1")], "src string, dst string")
    got = sorted(((r["arn"] or ""), r["new"], r["new_mapped"])
                 for r in remap_ids(ids, "arn", walk, "acct1", "acct2", out="new").collect())
    assert got == [("", None, False), ("acct1:thing/x", "acct2:thing/x1", True), ("acct1:thing/y", None, False),
                   ("noslash", None, False)]

    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], "k int, v string")
    tgt = spark.createDataFrame([(2,), (2,), (3,)], "k int")
    got = sorted(tuple(r) for r in sync_plan(src, tgt, "k").collect())
    assert got == [(1, "a", "create"), (2, "b", "update"), (2, "b2", "update")]
