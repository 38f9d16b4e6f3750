"""Jobs over the history of students' records and enrolments: stored versions,
partitioned exports, the way from an offer to a pass, and census reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.records import status_as_of
from strata.session import scratch_path, use_utc
from strata.sources.sinks import write_partitioned
from strata.sources.tables import scan_table

RUN_COL = "export_run"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, base_dir, name)


def export_by_year(history: DataFrame, path: str, ts_col: str = "recorded_at") -> DataFrame:
    """Append ``history`` to the Parquet table in ``path``, one folder per UTC
    year of ``ts_col``, and return the rows of this run, read back.

    The files also say which run wrote them (``export_run``), so a run finds its
    own rows without reading those of earlier ones."""
    run = uuid.uuid4().hex
    rows = history.withColumns({"year": F.year(ts_col), RUN_COL: F.lit(run)})
    write_partitioned(rows, path, ["year"])
    back = history.sparkSession.read.schema(rows.schema).parquet(path).where(F.col(RUN_COL) == run)
    return back.select(*history.columns, "year")


def export_partitioned_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The status history as Parquet by year of recording, as stored."""
    return export_by_year(_t(spark, base_dir, "status_history"), out_dir or scratch_path(spark, "history_by_year"))


def versions(df: DataFrame, key: str, stamp: str) -> DataFrame:
    """Every version of each ``key`` with the period it was in force: ``key``,
    version_no, valid_from, valid_to (NULL while current), the names of the
    columns that ``changed``, and all other columns.

    Rows that repeat key and stamp count once, and so do rows that change
    nothing but the stamp. NULLs are equal to each other."""
    rest = [c for c in df.columns if c not in (key, stamp)]
    in_order = Window.partitionBy(key).orderBy(stamp)
    before = F.lag(F.struct(*rest)).over(in_order)
    rows = df.dropDuplicates([key, stamp]).withColumns({"before": before, "first": F.row_number().over(in_order) == 1})
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in rest]))
    kept = rows.withColumn("changed", F.when(F.col("first"), F.array().cast("array<string>")).otherwise(changed)) \
        .where(F.col("first") | (F.size("changed") > 0))
    return kept.select(key, F.row_number().over(in_order).alias("version_no"), F.col(stamp).alias("valid_from"),
                       F.lead(stamp).over(in_order).alias("valid_to"), "changed", *rest)


def student_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each student's master record and when it was in force."""
    return versions(_t(spark, base_dir, "person"), "student_id", "updated_at")


def admission_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses offered, accepted, enrolled in and passed per year, period and
    category, and the median days from offer to acceptance.

    The status history is reduced to one row per enrolment before the join, and
    enrolments to one row per course, so each course counts once in each step."""
    status, date = F.col("status"), F.col("effective_date")
    events = (_t(spark, base_dir, "status_history").where(status.isin("OFF", "ADM", "ENR", "PASS")).groupBy("enrolment_id")
              .agg(*[F.max(status == s).alias(n) for s, n in (("OFF", "offered"), ("ADM", "accepted"), ("ENR", "enrolled"), ("PASS", "passed"))],
                   F.min(F.when(status == "OFF", date)).alias("offer"), F.min(F.when(status == "ADM", date)).alias("acceptance")))
    enrolment = _t(spark, base_dir, "enrolment").dropDuplicates(["enrolment_id"])
    own = ["year", "period", "package_id", "version", "offered", "accepted", "passed", "offer", "acceptance"]
    course = F.max(F.when(F.col("parent_id") == F.col("enrolment_id"), F.struct(*own))).alias("course")
    courses = (enrolment.join(events, "enrolment_id", "left").groupBy("parent_id")
               .agg(course, F.max("enrolled").alias("enrolled")).where("course IS NOT NULL").select("course.*", "enrolled"))
    category = _t(spark, base_dir, "package").groupBy("package_id", "version").agg(F.min("category").alias("category"))
    return (courses.join(category, ["package_id", "version"], "left").groupBy("year", "period", "category")
            .agg(F.count("*").alias("courses"), *[F.count_if(n).alias(n) for n in ("offered", "accepted", "enrolled", "passed")],
                 F.median(F.date_diff("acceptance", "offer")).alias("median_days_to_accept")))


def census_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students, units and study load enrolled on the census date of each
    teaching period, per owning organisation and liability."""
    keys = ["year", "location", "period"]
    census = (_t(spark, base_dir, "calendar").where("kind = 'CEN'").groupBy(*keys).agg(F.min("start_date").alias("census")))
    units = (_t(spark, base_dir, "enrolment").where("parent_id <> enrolment_id").dropDuplicates(["enrolment_id"])
             .join(F.broadcast(census), keys))
    dated = _t(spark, base_dir, "status_history").join(units.select("enrolment_id", "census"), "enrolment_id")
    enrolled = status_as_of(dated, F.col("census")).where("status = 'ENR'").select("enrolment_id")
    owner = _t(spark, base_dir, "package").groupBy("package_id", "version").agg(F.min("owning_org").alias("owning_org"))
    return (units.join(enrolled, "enrolment_id", "left_semi").join(owner, ["package_id", "version"], "left")
            .groupBy("year", "period", "owning_org", "liability")
            .agg(F.count_distinct("student_id").alias("students"), F.count("*").alias("units"), F.sum("load").alias("load")))


# Reference SQL (DuckDB) stating the same results, used by the tests.

ADMISSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT ON (enrolment_id) * FROM enrolment),
c AS (SELECT e.*, (SELECT min(category) FROM package p WHERE p.package_id = e.package_id AND p.version = e.version) AS category
      FROM e WHERE parent_id = enrolment_id),
s AS (SELECT enrolment_id, status, min(effective_date) AS d FROM status_history GROUP BY ALL)
SELECT c.year, c.period, c.category, count(*),
       count(*) FILTER (o.status IS NOT NULL), count(*) FILTER (a.status IS NOT NULL),
       count(*) FILTER (c.enrolment_id IN (SELECT e.parent_id FROM e JOIN s USING (enrolment_id) WHERE s.status = 'ENR')),
       count(*) FILTER (p.status IS NOT NULL), median(a.d - o.d)
FROM c LEFT JOIN s o ON o.enrolment_id = c.enrolment_id AND o.status = 'OFF'
LEFT JOIN s a ON a.enrolment_id = c.enrolment_id AND a.status = 'ADM'
LEFT JOIN s p ON p.enrolment_id = c.enrolment_id AND p.status = 'PASS'
GROUP BY ALL
"""

CENSUS_LOAD_SQL = """
WITH u AS (SELECT DISTINCT ON (enrolment_id) * FROM enrolment WHERE parent_id <> enrolment_id),
d AS (SELECT u.*, (SELECT min(start_date) FROM calendar c WHERE c.kind = 'CEN' AND c.year = u.year
                   AND c.location = u.location AND c.period = u.period) AS census FROM u),
f AS (SELECT d.enrolment_id, arg_max(h.status, (h.effective_date, h.recorded_at, h.history_id)) AS status
      FROM d JOIN status_history h ON h.enrolment_id = d.enrolment_id AND h.effective_date <= d.census GROUP BY ALL)
SELECT d.year, d.period, (SELECT min(owning_org) FROM package p WHERE p.package_id = d.package_id AND p.version = d.version) AS org,
       d.liability, count(DISTINCT d.student_id), count(*), sum(d.load)
FROM d JOIN f USING (enrolment_id) WHERE f.status = 'ENR' GROUP BY ALL
"""

EXPORT_PARTITIONED_HISTORY_SQL = "SELECT *, CAST(year(recorded_at) AS INTEGER) FROM status_history"
