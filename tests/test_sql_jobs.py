"""Record, cohort, event and conversation jobs against DuckDB SQL that
states the same result, at two scales and on the odd tables (NULLs,
repeated rows and repeated keys)."""

import pytest

from oracle import assert_same, duck
from strata.plans import chat, cohort, events, records

SQL_CASES = [
    ("commencing_cohort", cohort.commencing_cohort, cohort.COMMENCING_COHORT_SQL),
    ("cohort_milestones", cohort.cohort_milestones, cohort.COHORT_MILESTONES_SQL),
    ("cohort_compliance_flags", cohort.cohort_compliance_flags, cohort.COHORT_COMPLIANCE_FLAGS_SQL),
    ("cohort_contact_flags", cohort.cohort_contact_flags, cohort.COHORT_CONTACT_FLAGS_SQL),
    ("cohort_finance_flags", cohort.cohort_finance_flags, cohort.COHORT_FINANCE_FLAGS_SQL),
    ("cohort_audit_counts", cohort.cohort_audit_counts, cohort.COHORT_AUDIT_COUNTS_SQL),
    ("refresh_engagement_stage", cohort.refresh_engagement_stage, cohort.REFRESH_ENGAGEMENT_STAGE_SQL),
    ("enrolment_status_as_of", records.enrolment_status_as_of, records.ENROLMENT_STATUS_AS_OF_SQL),
    ("current_person", records.current_person, records.CURRENT_PERSON_SQL),
    ("pseudonymize_students", records.pseudonymize_students, records.PSEUDONYMIZE_STUDENTS_SQL),
    ("active_holds_at", records.active_holds_at, records.ACTIVE_HOLDS_AT_SQL),
    ("conditions_overlapping_period", records.conditions_overlapping_period, records.CONDITIONS_OVERLAPPING_PERIOD_SQL),
    ("enrolment_period_bounds", records.enrolment_period_bounds, records.ENROLMENT_PERIOD_BOUNDS_SQL),
    ("current_package_owner", records.current_package_owner, records.CURRENT_PACKAGE_OWNER_SQL),
    ("orphan_status_events", records.orphan_status_events, records.ORPHAN_STATUS_EVENTS_SQL),
    ("student_enrolment_span", records.student_enrolment_span, records.STUDENT_ENROLMENT_SPAN_SQL),
    ("export_history_landing_json", records.export_history_landing_json, records.EXPORT_HISTORY_LANDING_JSON_SQL),
    ("compact_table_export", records.compact_table_export, records.COMPACT_TABLE_EXPORT_SQL),
    ("parameterized_enrolment_query", records.parameterized_enrolment_query, records.PARAMETERIZED_ENROLMENT_QUERY_SQL),
    ("late_recorded_status_events", records.late_recorded_status_events, records.LATE_RECORDED_STATUS_EVENTS_SQL),
    ("course_unit_outcomes", records.course_unit_outcomes, records.COURSE_UNIT_OUTCOMES_SQL),
    ("merge_person_changes", records.merge_person_changes, records.MERGE_PERSON_CHANGES_SQL),
    ("event_metric_rollup", events.event_metric_rollup, events.EVENT_METRIC_ROLLUP_SQL),
    ("error_threshold_alarms", events.error_threshold_alarms, events.ERROR_THRESHOLD_ALARMS_SQL),
    ("stream_metric_alarms", events.stream_metric_alarms, events.STREAM_METRIC_ALARMS_SQL),
    ("monthly_budget_breach", events.monthly_budget_breach, events.MONTHLY_BUDGET_BREACH_SQL),
    ("activity_extract", events.activity_extract, events.ACTIVITY_EXTRACT_SQL),
    ("export_events_landing_json", events.export_events_landing_json, events.EXPORT_EVENTS_LANDING_JSON_SQL),
    ("assemble_transcripts", chat.assemble_transcripts, chat.ASSEMBLE_TRANSCRIPTS_SQL),
    ("trim_chat_history", chat.trim_chat_history, chat.TRIM_CHAT_HISTORY_SQL),
    ("summary_buffer_split", chat.summary_buffer_split, chat.SUMMARY_BUFFER_SPLIT_SQL),
    ("render_prompts", chat.render_prompts, chat.RENDER_PROMPTS_SQL),
    ("session_history_stream", chat.session_history_stream, chat.SESSION_HISTORY_STREAM_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


ODD_CASES = SQL_CASES


@pytest.mark.parametrize("name,fn,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)
