"""Training-set, event and embedding jobs against plain-Python versions."""

import datetime as dt
import hashlib
import json
from collections import defaultdict

import numpy as np
import pytest
from strata.plans import cohort, events, training


def selected(spark, base, mode, job="lesion-seg"):
    """Distinct (source, label, annotation) of the labelled manifest records that a mode selects."""
    found = set()
    for f in spark.read.parquet(f"{base}/landing_files.parquet").where("format = 'jsonl'").collect():
        for line in filter(str.strip, f.content.split("\n")):
            record = json.loads(line)
            annotation = (record.get(f"{job}-ref-metadata") or {}).get("human-annotated")
            if record.get(f"{job}-ref") is not None and mode in ("both", annotation):
                found.add((record.get("source-ref"), record[f"{job}-ref"], annotation))
    return found


def planned(records, prefix="dataset"):
    """(source, split, image source, image key, label source, mask key) of each record."""
    order = sorted(records, key=lambda r: (hashlib.md5(f"0:{r[0]}".encode()).hexdigest(), r[0]))
    for n, (source, label, _) in enumerate(order):
        split = "train" if n < round(0.8 * len(order)) else "validation"
        image, mask = source.split("//", 1)[-1], label.split("//", 1)[-1]
        name = image.rsplit("/", 1)[-1]
        yield source, split, image, f"{prefix}/{split}/{name}", mask, f"{prefix}/{split}_annotation/{name.split('.')[0]}.png"


@pytest.mark.parametrize("mode", training.MODES)
@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_selection_and_layout(spark, request, tables, mode):
    base = request.getfixturevalue(tables)
    records = selected(spark, base, mode)
    assert sorted(map(tuple, training.labelled_manifest_records(spark, base, mode=mode).collect()), key=str) == sorted(records, key=str) != []
    plan = sorted(planned(records))
    found = sorted(map(tuple, training.training_layout_plan(spark, base, mode=mode).collect()))
    # Records of one image are in no order of their own, so their labels may change places at the border of the split.
    assert [r[:4] for r in found] == [r[:4] for r in plan] and sorted(r[4] for r in found) == sorted(r[4] for r in plan)
    sources = defaultdict(list)
    for source, _, _, image_key, _, mask_key in plan:
        sources[image_key].append(source)
        sources[mask_key].append(source)
    want = {k: (len(set(s)), sorted(set(s))) for k, s in sources.items() if len(s) > 1}
    assert {r.dest_key: (r.n_sources, r.sources) for r in training.destination_collisions(spark, base, mode=mode).collect()} == want


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_events_are_nested_in_order(spark, request, tables):
    base = request.getfixturevalue(tables)
    days = defaultdict(list)
    for r in spark.read.parquet(f"{base}/events.parquet").collect():
        if r.ts is not None:
            days[r.user_id, r.ts.date()].append((r.ts, r.event_id, r.event_type, r.value))
    found = {(r.user_id, r.day): (r.n_events, json.loads(r.events_json)) for r in events.nest_user_events(spark, base).collect()}
    assert found.keys() == days.keys()
    for key, rows in days.items():
        count, nested = found[key]
        assert count == len(rows) and [e["event_id"] for e in nested] == [i for _, i, *_ in sorted(rows, key=lambda r: r[:2])]
        assert sorted((e["event_id"], e["event_type"], e["value"]) for e in nested) == sorted(r[1:] for r in rows)


def test_engagement_table_agrees_with_its_features(spark, sf001):
    """Every column but the fixed ones comes from a feature job, which is compared with SQL elsewhere, or from the student's first cohort row."""
    params = cohort.CohortParams()
    table = {r.student_id: r.asDict() for r in
             cohort.engagement_frame(cohort.StudentRecords(spark, sf001), params, dt.datetime(2024, 4, 15)).collect()}
    checked = {"student_id", "campus", "class_reg_complete_dt", "teaching_org", "ts_insert"}
    first = {}
    for r in cohort.commencing_cohort(spark, sf001).collect():
        key = (r.course_commencement_date or dt.date(9999, 12, 31), r.enrolment_id)
        first[r.student_id] = min(first.get(r.student_id, (key, r)), (key, r), key=lambda f: f[0])
    assert table.keys() == first.keys()
    for student, (_, r) in first.items():
        own = {"availability_year": str(r.year), "study_period": r.period, "attendance_mode": r.attendance, "owning_org": r.owning_org,
               "course_commencement_dt": r.course_commencement_date and str(r.course_commencement_date), "disability_fg": r.disability_flag}
        checked |= own.keys()
        assert {c: table[student][c] for c in own} == own
    for job in (cohort.cohort_milestones, cohort.cohort_compliance_flags, cohort.cohort_contact_flags, cohort.cohort_finance_flags):
        for r in job(spark, sf001).collect():
            shared = r.asDict().keys() & table[r.student_id].keys()
            checked |= shared
            assert all(str(table[r.student_id][c]) == str(r[c]) for c in shared), r
    assert checked == set(cohort.ENGAGEMENT_COLUMNS)
    assert {(r["campus"], r["class_reg_complete_dt"], r["teaching_org"], r["ts_insert"]) for r in table.values()} == {
        ("Main", None, None, "2024-04-15 00:00:00")}
