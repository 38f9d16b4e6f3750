"""Copies of tables for hand-over."""

from collections import Counter

from strata.sources.sinks import export_compacted, gathered


def test_single_file_is_written_from_stored_columns(spark, tmp_path):
    # Made-up rows, some repeated and some with a NULL.
    df = spark.range(0, 600, 1, 6).selectExpr("id div 2 AS id", "IF(id % 7 = 0, NULL, 'ADM') AS status")
    one = gathered(df, 1)
    assert one.rdd.getNumPartitions() == 1
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()
    for name, rows in (("full", df), ("empty", df.where("id < 0"))):
        copy = export_compacted(rows, str(tmp_path / name))
        assert len(list((tmp_path / name).glob("part-*.parquet"))) == 1
        assert Counter(copy.collect()) == Counter(rows.collect())
    assert export_compacted(df, str(tmp_path / "three"), files=3).count() == 600
    assert len(list((tmp_path / "three").glob("part-*.parquet"))) == 3
