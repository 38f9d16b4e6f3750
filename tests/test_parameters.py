"""Parameter sets, snapshots and the order of messages."""

import io
from contextlib import redirect_stdout

from strata.plans import chat, cohort, records
from strata.sources.commits import read_snapshot


def plan_of(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_parameters_reach_the_scan(spark, sf0001):
    for plan in (plan_of(records.parameterized_enrolment_query(spark, sf0001)),
                 plan_of(cohort.commencing_cohort_frame(cohort.StudentRecords(spark, sf0001)))):
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "EqualTo(year,2024)" in line]
        assert any("EqualTo(period,1)" in line and "EqualTo(status,ADM)" in line for line in pushed)


def test_cohort_takes_its_parameters_from_a_table_and_replaces_its_snapshot(spark, sf001, tmp_path):
    path, schema = str(tmp_path), "param_name string, param_value string"
    names = cohort.CohortParams().parameter_set()
    first = cohort.commencing_cohort(spark, sf001, snapshot_dir=path)
    held = first.count()
    earlier = cohort.commencing_cohort(spark, sf001, snapshot_dir=path, parameters=spark.createDataFrame(
        list((names | {"cohort_year": "2023"}).items()), schema))
    assert {r.year for r in earlier.collect()} == {2023} and first.count() == held > 0
    assert sorted(map(tuple, read_snapshot(spark, path).collect()), key=str) == sorted(map(tuple, earlier.collect()), key=str)
    unknown = spark.createDataFrame([(k, v) for k, v in names.items() if k != "cohort_period"], schema)
    assert cohort.commencing_cohort(spark, sf001, snapshot_dir=path, parameters=unknown).count() == 0
    assert read_snapshot(spark, path).count() == 0


def test_a_null_text_is_older_than_an_empty_one(spark):
    # Made-up messages of one turn.
    rows = spark.createDataFrame([(1, 1, "user", "b"), (1, 1, "user", ""), (1, 1, "user", None)], "conv_id long, turn long, role string, text string")
    for budget, want in ((30, [None, "", "b"]), (20, ["", "b"])):
        kept = chat.trim_history(chat.distinct_messages(rows), budget=budget).orderBy("position").collect()
        assert [r.text for r in kept] == want
