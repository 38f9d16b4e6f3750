"""Jobs over the student-record tables: current versions, status as of a
date, validity-interval filters, calendar bounds, roll-ups, exports and
keyed merges.

Every job reads whole tables. Repeated rows are removed by key with
``dropDuplicates`` (a hash aggregate with map-side partial aggregation), and
"latest row per key" uses ``max_by`` aggregates rather than ranking windows,
so a student or enrolment with very many rows is reduced on every mapper
before the shuffle instead of being sorted inside one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import pseudonymize, yes_no
from strata.operators.filters import OPEN_END, active_at, filter_by_params, overlaps_period
from strata.operators.joins import calendar_bounds, current_org_name, latest_per_key
from strata.operators.tables import KeyedTable
from strata.session import scratch_path, use_utc
from strata.sources.sinks import export_compacted, write_landing_json
from strata.sources.tables import scan_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, base_dir, name)


def status_as_of(history: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """The event in force per enrolment on ``as_of`` (a date or a column that
    gives each enrolment its own): latest effective date, then latest recording,
    then greatest history id."""
    ev = history.filter(F.col("effective_date").isNotNull() & (F.col("effective_date") <= F.lit(as_of)))
    return (ev.groupBy("enrolment_id")
            .agg(F.max_by(F.struct("status", "effective_date"),
                          F.struct("effective_date", "recorded_at", "history_id")).alias("e"))
            .select("enrolment_id", "e.status", "e.effective_date"))


def enrolment_status_as_of(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 4, 15)) -> DataFrame:
    """Status in force for each enrolment on ``as_of``, late-recorded events included."""
    return status_as_of(_t(spark, base_dir, "status_history"), as_of)


def current_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's master record with the greatest update stamp, unchanged."""
    person = _t(spark, base_dir, "person")
    return latest_per_key(person, ["student_id"], ["updated_at"]).select(*person.columns)


PSEUDONYM_COLUMNS = {"student_id": "student_key", "email": "email_hash",
                     "tax_number": "tax_number_hash", "usi": "usi_hash"}


def pseudonymize_students(spark: SparkSession, base_dir: str, salt: str = "") -> DataFrame:
    """SHA-256 digests of the identifying fields of the current student records."""
    return pseudonymize(current_person(spark, base_dir), PSEUDONYM_COLUMNS, salt)


def active_holds_at(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 4, 15),
                    hold_kinds: Sequence[str] = ("FEE",)) -> DataFrame:
    """Hold sanctions in force on ``as_of``."""
    cond = _t(spark, base_dir, "student_condition")
    holds = cond.filter((F.col("category") == "SANCTION") & F.col("kind").isin(list(hold_kinds)))
    return (active_at(holds, "start_date", "end_date", as_of)
            .select("condition_id", "student_id", "kind", "start_date", "end_date")
            .dropDuplicates(["condition_id"]))


def conditions_overlapping_period(spark: SparkSession, base_dir: str, lo: dt.date = dt.date(2024, 2, 26),
                                  hi: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Sanctions overlapping ``[lo, hi]``, open-ended ones included."""
    cond = _t(spark, base_dir, "student_condition").filter(F.col("category") == "SANCTION")
    return (overlaps_period(cond, "start_date", "end_date", lo, hi)
            .select("condition_id", "student_id", "kind").dropDuplicates(["condition_id"]))


def enrolment_period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teaching-period start and end for every enrolment whose period has
    both calendar rows. The calendar is bounded by years x locations x
    periods, so its reduced form is broadcast."""
    enr = _t(spark, base_dir, "enrolment").dropDuplicates(["enrolment_id"])
    bounds = calendar_bounds(_t(spark, base_dir, "calendar"))
    return (enr.join(F.broadcast(bounds), ["year", "location", "period"], "inner")
            .select("enrolment_id", "period_start", "period_end"))


def current_package_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owning organisation and its current name for each package version in use."""
    used = _t(spark, base_dir, "enrolment").select("package_id", "version").distinct()
    pkg = (_t(spark, base_dir, "package").dropDuplicates(["package_id", "version"])
           .select("package_id", "version", "owning_org",
                   current_org_name(F.col("org_name"), F.col("org_expiry_date"), OPEN_END).alias("org_name")))
    return used.join(pkg, ["package_id", "version"], "left")


def orphan_status_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status events whose enrolment does not exist."""
    hist = _t(spark, base_dir, "status_history").dropDuplicates(["history_id"])
    enr = _t(spark, base_dir, "enrolment").select("enrolment_id").distinct()
    return hist.join(enr, "enrolment_id", "left_anti").select("history_id", "enrolment_id", "status")


def student_enrolment_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last enrolment start and course and unit counts per student."""
    enr = _t(spark, base_dir, "enrolment").dropDuplicates(["enrolment_id"])
    is_course = F.col("parent_id") == F.col("enrolment_id")
    return enr.groupBy("student_id").agg(
        F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"),
        F.count_distinct(F.when(is_course, F.col("enrolment_id"))).alias("n_courses"),
        F.count_distinct(F.when(~is_course, F.col("enrolment_id"))).alias("n_units"))


def export_history_landing_json(spark: SparkSession, base_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Status history as JSON Lines under the Perth-local date of recording."""
    hist = _t(spark, base_dir, "status_history")
    dest = landing_dir or scratch_path(spark, "history_landing")
    out = write_landing_json(hist, dest, ts_col="recorded_at", zone="Australia/Perth",
                             local_col="local_recorded_at", drop_ts=True)
    return out.select("history_id", "enrolment_id", "student_id", "status", "effective_date",
                      "local_recorded_at", "year", "month", "day")


def compact_table_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status history copied to exactly one Parquet file."""
    dest = out_dir or scratch_path(spark, "history_compact")
    return export_compacted(_t(spark, base_dir, "status_history"), dest, files=1)


ENROLMENT_BINDINGS = {"year": ("report_year", "int"), "period": ("report_period", "string"),
                      "status": ("report_status", "string")}


def parameterized_enrolment_query(spark: SparkSession, base_dir: str,
                                  params: Mapping[str, str] | DataFrame | None = None,
                                  bindings: Mapping[str, tuple[str, str]] = ENROLMENT_BINDINGS) -> DataFrame:
    """Course enrolments selected by values held in a name-value parameter set."""
    if params is None:
        params = {"report_year": "2024", "report_period": "1", "report_status": "ADM"}
    courses = _t(spark, base_dir, "enrolment").filter(F.col("parent_id") == F.col("enrolment_id"))
    return (filter_by_params(courses, params, bindings).dropDuplicates(["enrolment_id"])
            .select("enrolment_id", "student_id", "package_id", "version", "location", "start_date"))


def late_recorded_status_events(spark: SparkSession, base_dir: str, grace_days: int = 7) -> DataFrame:
    """Events recorded more than ``grace_days`` after they take effect."""
    hist = _t(spark, base_dir, "status_history").dropDuplicates(["history_id"])
    rec_date = F.to_date(F.col("recorded_at"))
    late = F.coalesce(rec_date > F.date_add("effective_date", grace_days), F.lit(False))
    return hist.select("history_id", "enrolment_id", "status", "effective_date",
                       rec_date.alias("recorded_date"), yes_no(late).alias("late_fg"))


def course_unit_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, passes, failures and last status event rolled up per course."""
    enr = _t(spark, base_dir, "enrolment").dropDuplicates(["enrolment_id"])
    courses = enr.filter(F.col("parent_id") == F.col("enrolment_id")).select(
        F.col("enrolment_id").alias("course_id"), "student_id")
    units = (enr.filter(F.col("parent_id") != F.col("enrolment_id"))
             .groupBy(F.col("parent_id").alias("course_id"))
             .agg(F.count(F.lit(1)).alias("n_units"),
                  F.count_if(F.col("status") == "PASS").alias("n_passed"),
                  F.count_if(F.col("status") == "FAIL").alias("n_failed")))
    # Last event per enrolment first (partial aggregation), then up to the course.
    last_ev = (_t(spark, base_dir, "status_history").filter(F.col("effective_date").isNotNull())
               .groupBy("enrolment_id").agg(F.max("effective_date").alias("d")))
    members = enr.select("enrolment_id", F.col("parent_id").alias("course_id"))
    last = (last_ev.join(members, "enrolment_id", "inner").groupBy("course_id")
            .agg(F.max("d").alias("last_event_date")))
    out = courses.join(units, "course_id", "left").join(last, "course_id", "left")
    return out.select("course_id", "student_id",
                      F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
                      F.coalesce("n_passed", F.lit(0)).cast("bigint").alias("n_passed"),
                      F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
                      "last_event_date")


def merge_person_changes(spark: SparkSession, base_dir: str,
                         cutoff: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
                         enrolled_from_year: int = 2023, table_dir: str | None = None) -> DataFrame:
    """Upsert student master versions recorded from ``cutoff`` into the stored
    student table (seeded with the versions before it), then delete students
    with no enrolment from ``enrolled_from_year``. Changes are applied in place
    by key bucket; counts go to ``<table_dir>/_counts``."""
    person = _t(spark, base_dir, "person")
    cols = person.columns
    cut = F.lit(cutoff)
    before = latest_per_key(person.filter(F.col("updated_at") < cut), ["student_id"], ["updated_at"]).select(*cols)
    after = latest_per_key(person.filter(F.col("updated_at") >= cut), ["student_id"], ["updated_at"]).select(*cols)
    root = table_dir or scratch_path(spark, "student_table")
    table = KeyedTable.create(before, f"{root}/data", "student_id")
    merged = table.upsert(after)
    live = _t(spark, base_dir, "enrolment").filter(F.col("year") >= enrolled_from_year).select("student_id")
    dropped = table.delete_where_not_in(live)
    counts = {"inserted": merged["inserted"], "updated": merged["updated"], "deleted": dropped["deleted"]}
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{root}/_counts")
    return table.read().select(*cols)


# SQL that states each job's result over the same tables (DuckDB dialect);
# the tests compare the jobs with these.

ENROLMENT_STATUS_AS_OF_SQL = """
SELECT enrolment_id, arg_max(status, (effective_date, recorded_at, history_id)) AS status,
       max(effective_date) AS effective_date
FROM (SELECT DISTINCT * FROM status_history)
WHERE effective_date IS NOT NULL AND effective_date <= DATE '2024-04-15'
GROUP BY enrolment_id
"""

CURRENT_PERSON_SQL = """
SELECT DISTINCT * FROM person
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY student_id)
"""

PSEUDONYMIZE_STUDENTS_SQL = """
SELECT sha256(student_id) AS student_key, sha256(email) AS email_hash,
       sha256(tax_number) AS tax_number_hash, sha256(usi) AS usi_hash
FROM (SELECT DISTINCT * FROM person
      QUALIFY updated_at = max(updated_at) OVER (PARTITION BY student_id))
"""

ACTIVE_HOLDS_AT_SQL = """
SELECT DISTINCT condition_id, student_id, kind, start_date, end_date FROM student_condition
WHERE category = 'SANCTION' AND kind IN ('FEE') AND start_date <= DATE '2024-04-15'
  AND (end_date > DATE '2024-04-15' OR end_date = DATE '1900-01-01')
"""

CONDITIONS_OVERLAPPING_PERIOD_SQL = """
SELECT DISTINCT condition_id, student_id, kind FROM student_condition
WHERE category = 'SANCTION' AND start_date <= DATE '2024-06-30'
  AND (end_date > DATE '2024-02-26' OR end_date = DATE '1900-01-01')
"""

ENROLMENT_PERIOD_BOUNDS_SQL = """
WITH cal AS (SELECT DISTINCT * FROM calendar),
ss AS (SELECT year, location, period, min(start_date) AS period_start FROM cal WHERE kind = 'SS' GROUP BY ALL),
rp AS (SELECT year, location, period, max(end_date) AS period_end FROM cal WHERE kind = 'RP' GROUP BY ALL)
SELECT e.enrolment_id, ss.period_start, rp.period_end
FROM (SELECT DISTINCT enrolment_id, year, location, period FROM enrolment) e
JOIN ss ON ss.year = e.year AND ss.location = e.location AND ss.period = e.period
JOIN rp ON rp.year = e.year AND rp.location = e.location AND rp.period = e.period
"""

CURRENT_PACKAGE_OWNER_SQL = """
SELECT u.package_id, u.version, p.owning_org,
       CASE WHEN p.org_expiry_date = DATE '1900-01-01' THEN p.org_name END AS org_name
FROM (SELECT DISTINCT package_id, version FROM enrolment) u
LEFT JOIN (SELECT DISTINCT * FROM package) p ON p.package_id = u.package_id AND p.version = u.version
"""

ORPHAN_STATUS_EVENTS_SQL = """
SELECT DISTINCT history_id, enrolment_id, status FROM status_history h
WHERE NOT EXISTS (SELECT 1 FROM enrolment e WHERE e.enrolment_id = h.enrolment_id)
"""

STUDENT_ENROLMENT_SPAN_SQL = """
SELECT student_id, min(start_date) AS first_start, max(start_date) AS last_start,
       count(DISTINCT CASE WHEN parent_id = enrolment_id THEN enrolment_id END) AS n_courses,
       count(DISTINCT CASE WHEN parent_id <> enrolment_id THEN enrolment_id END) AS n_units
FROM (SELECT DISTINCT * FROM enrolment) GROUP BY student_id
"""

EXPORT_HISTORY_LANDING_JSON_SQL = """
SELECT history_id, enrolment_id, student_id, status, effective_date,
       timezone('Australia/Perth', recorded_at) AS local_recorded_at,
       strftime(timezone('Australia/Perth', recorded_at), '%Y') AS year,
       strftime(timezone('Australia/Perth', recorded_at), '%m') AS month,
       strftime(timezone('Australia/Perth', recorded_at), '%d') AS day
FROM status_history
"""

COMPACT_TABLE_EXPORT_SQL = "SELECT * FROM status_history"

PARAMETERIZED_ENROLMENT_QUERY_SQL = """
SELECT DISTINCT enrolment_id, student_id, package_id, version, location, start_date FROM enrolment
WHERE parent_id = enrolment_id AND year = 2024 AND period = '1' AND status = 'ADM'
"""

LATE_RECORDED_STATUS_EVENTS_SQL = """
SELECT DISTINCT history_id, enrolment_id, status, effective_date,
       CAST(recorded_at AS DATE) AS recorded_date,
       CASE WHEN CAST(recorded_at AS DATE) > effective_date + INTERVAL 7 DAY THEN 'Yes' ELSE 'No' END AS late_fg
FROM status_history
"""

COURSE_UNIT_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT * FROM enrolment),
c AS (SELECT enrolment_id AS course_id, student_id FROM e WHERE parent_id = enrolment_id),
u AS (SELECT parent_id AS course_id, count(*) AS n_units,
             count(*) FILTER (WHERE status = 'PASS') AS n_passed,
             count(*) FILTER (WHERE status = 'FAIL') AS n_failed
      FROM e WHERE parent_id <> enrolment_id GROUP BY parent_id),
l AS (SELECT m.parent_id AS course_id, max(h.effective_date) AS last_event_date
      FROM status_history h JOIN e m ON m.enrolment_id = h.enrolment_id GROUP BY m.parent_id)
SELECT c.course_id, c.student_id, coalesce(u.n_units, 0) AS n_units, coalesce(u.n_passed, 0) AS n_passed,
       coalesce(u.n_failed, 0) AS n_failed, l.last_event_date
FROM c LEFT JOIN u USING (course_id) LEFT JOIN l USING (course_id)
"""

MERGE_PERSON_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT * FROM person),
t AS (SELECT * FROM p WHERE updated_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
      QUALIFY updated_at = max(updated_at) OVER (PARTITION BY student_id)),
s AS (SELECT * FROM p WHERE updated_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
      QUALIFY updated_at = max(updated_at) OVER (PARTITION BY student_id)),
m AS (SELECT * FROM s UNION ALL SELECT * FROM t WHERE student_id NOT IN (SELECT student_id FROM s))
SELECT * FROM m WHERE student_id IN (SELECT student_id FROM enrolment WHERE year >= 2023)
"""
