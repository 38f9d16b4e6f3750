"""Stream jobs over tables stored as folders of part files, and exports into
folders that already hold rows."""

import datetime as dt

import pytest

from strata.operators.splits import exact_head_split
from strata.plans import cohort, events
from strata.sources.sinks import write_landing_json

STREAMED = {"song_catalog": None, "song_changes": "received_at", "landing_files": "modified_at",
            "conversations": "turn", "object_events": "received_at", "report_project": None, "events": "ts"}


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The streamed tables in three part files each, the newest rows first."""
    root = tmp_path_factory.mktemp("folders")
    for name, stamp in STREAMED.items():
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows = table.orderBy(table[stamp].desc()) if stamp else table
        rows.coalesce(1).write.option("maxRecordsPerFile", -(-table.count() // 3)).parquet(f"{root}/{name}.parquet")
    return str(root)


def test_landing_returns_only_the_written_dates(spark, tmp_path):
    def export(day):
        rows = spark.createDataFrame([(day, dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc))],
                                     "id int, ts timestamp")
        return [(r["id"], r["day"]) for r in write_landing_json(rows, str(tmp_path / "out"), "ts").collect()]

    assert export(6) == [(6, "06")]
    assert export(7) == [(7, "07")]
    assert spark.read.json(str(tmp_path / "out")).count() == 2


def test_split_places_rows_without_a_key(spark):
    rows = spark.createDataFrame([(None,)] + [(f"k{i}",) for i in range(9)], "k string")
    got = [r["split"] for r in exact_head_split(rows, "k").collect()]
    assert (got.count("train"), got.count("validation")) == (8, 2)


def test_engagement_extract(spark, sf0001):
    got = cohort.engagement_extract(spark, sf0001)
    assert got.columns == cohort.ENGAGEMENT_COLUMNS and len(got.columns) == 35
    students = cohort.cohort_compliance_flags(spark, sf0001).count()
    assert got.count() == got.select("student_id").distinct().count() == students > 0
