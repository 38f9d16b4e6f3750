"""Commencing-student cohort and its engagement features.

The cohort is the set of admitted undergraduate course enrolments that
commence in one teaching period at the main location, with no earlier pass
or fail. Each feature job reduces one source table to at most one row per
cohort student before joining, so no join multiplies rows and the whole
extract is a single lazy plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import flag_late, flag_provided, sha256_hex, yes_no
from strata.operators.aggregates import audit_counts, span_by_key
from strata.operators.filters import OPEN_END, active_at, filter_by_params, is_open
from strata.operators.joins import calendar_bounds, current_org_name, latest_per_key
from strata.session import cut_lineage, scratch_path, use_utc
from strata.sources.commits import replace_snapshot
from strata.sources.tables import scan_table

# Low socio-economic postcodes used by default: '6000'..'6099' and '0800'..'0899'.
DEFAULT_POSTCODES = tuple(f"{n:04d}" for n in range(6000, 6100)) + tuple(f"{n:04d}" for n in range(800, 900))


@dataclass(frozen=True)
class CohortParams:
    year: int = 2024
    period: str = "1"
    location: str = "1"
    level: str = "UG"
    as_of: dt.date = dt.date(2024, 4, 15)
    hold_kinds: Sequence[str] = ("FEE",)
    acceptance_anchor: dt.date = dt.date(2022, 7, 25)
    postcodes: Sequence[str] = field(default=DEFAULT_POSTCODES)
    campus: str = "Main"

    def parameter_set(self) -> dict[str, str]:
        """The values that select the cohort, by name."""
        return {"cohort_year": str(self.year), "cohort_period": self.period, "cohort_location": self.location,
                "cohort_level": self.level, "cohort_status": "ADM"}


class StudentRecords:
    """The student-record tables of one folder, each read lazily once.

    Rows may be repeated. Jobs drop repeats after their filters, so that the
    filters reach the scan, or only ask for minima, maxima and existence."""

    def __init__(self, spark: SparkSession, base_dir: str):
        use_utc(spark)
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def _t(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def enrolment(self) -> DataFrame:
        return self._t("enrolment")

    @property
    def package(self) -> DataFrame:
        return self._t("package")

    @property
    def calendar(self) -> DataFrame:
        return self._t("calendar")

    @property
    def person(self) -> DataFrame:
        return self._t("person")

    @property
    def contact(self) -> DataFrame:
        return self._t("contact")

    @property
    def status_history(self) -> DataFrame:
        return self._t("status_history")

    @property
    def student_condition(self) -> DataFrame:
        return self._t("student_condition")


def current_person_rows(person: DataFrame) -> DataFrame:
    """Each student's master record with the latest update stamp."""
    return latest_per_key(person, ["student_id"], ["updated_at"]).select(*person.columns)


def commencing_cohort_frame(rec: StudentRecords, p: CohortParams = CohortParams(),
                            parameters: DataFrame | None = None) -> DataFrame:
    """Cohort rows: one per qualifying course enrolment (17 columns). The values
    that select them come from the table ``parameters`` (param_name, param_value)
    if it is given, else from ``p``."""
    chosen = p.parameter_set() if parameters is None else parameters
    enr = rec.enrolment
    courses = filter_by_params(enr.filter(F.col("parent_id") == F.col("enrolment_id")), chosen, {
        "year": ("cohort_year", "int"), "period": ("cohort_period", "string"), "location": ("cohort_location", "string"),
        "status": ("cohort_status", "string")}).dropDuplicates(["enrolment_id"])

    pkg = filter_by_params(rec.package, chosen, {"level": ("cohort_level", "string")}).dropDuplicates(["package_id", "version"]).select(
        "package_id", "version", "code", "owning_org",
        current_org_name(F.col("org_name"), F.col("org_expiry_date"), OPEN_END).alias("org_name"))
    bounds = calendar_bounds(rec.calendar)
    cohort = (courses.join(pkg, ["package_id", "version"], "inner")
              .join(F.broadcast(bounds), ["year", "location", "period"], "inner"))

    # A pass or fail under the course (itself or a unit) at the same location
    # in a period that started strictly earlier excludes the course.
    ss = (rec.calendar.filter(F.col("kind") == "SS").groupBy("year", "location", "period")
          .agg(F.min("start_date").alias("prior_start")))
    prior = (enr.filter(F.col("status").isin("PASS", "FAIL"))
             .join(F.broadcast(ss), ["year", "location", "period"], "inner")
             .select(F.col("parent_id").alias("p_parent"), F.col("location").alias("p_location"), "prior_start"))
    cohort = cohort.join(
        prior,
        (cohort.enrolment_id == prior.p_parent) & (cohort.location == prior.p_location)
        & (prior.prior_start < cohort.period_start),
        "left_anti")

    who = current_person_rows(rec.person).filter(F.col("disability_flag").isNotNull()).select(
        "student_id", "indigenous_code", "disability_flag")
    cohort = cohort.join(who, "student_id", "inner")
    return cohort.select(
        "student_id", "enrolment_id", "code", "version", "attempt", "year", "period",
        F.col("start_date").alias("course_commencement_date"), "owning_org", "org_name",
        "indigenous_code", "disability_flag", "liability", "attendance", "load",
        "period_start", "period_end")


def commencing_cohort(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams(),
                      parameters: DataFrame | None = None, snapshot_dir: str | None = None) -> DataFrame:
    """Select the commencing cohort and store it in ``snapshot_dir`` as a
    snapshot sorted by student, which takes the place of the previous one."""
    cohort = commencing_cohort_frame(StudentRecords(spark, base_dir), params, parameters)
    in_order = cohort.repartitionByRange("student_id").sortWithinPartitions("student_id")
    return replace_snapshot(in_order, snapshot_dir or scratch_path(spark, "commencing_cohort"))


# ---------------------------------------------------------------- features

def _span(cohort: DataFrame) -> DataFrame:
    return span_by_key(cohort, "student_id", "period_start", "period_end", "start_dt", "end_dt")


def milestones_frame(rec: StudentRecords, cohort: DataFrame, p: CohortParams) -> DataFrame:
    hist = rec.status_history.filter(F.col("effective_date").isNotNull())
    courses = cohort.select("student_id", "enrolment_id").distinct()
    offer = (hist.filter(F.col("status") == "OFF").select("enrolment_id", "effective_date")
             .join(courses, "enrolment_id", "inner")
             .groupBy("student_id").agg(F.min("effective_date").alias("first_offer_dt")))
    accept = (hist.filter(F.col("status") == "ADM").filter(F.col("student_id").isNotNull())
              .join(courses.select("student_id").distinct(), "student_id", "left_semi")
              .groupBy("student_id").agg(F.min("effective_date").alias("offer_acceptance_dt")))
    children = (rec.enrolment.select("enrolment_id", F.col("parent_id"))
                .join(courses.withColumnRenamed("enrolment_id", "parent_id"), "parent_id", "inner"))
    enrol = (hist.filter(F.col("status") == "ENR").select("enrolment_id", "effective_date")
             .join(children.select("enrolment_id", "student_id"), "enrolment_id", "inner")
             .groupBy("student_id").agg(F.min("effective_date").alias("first_enrolment_dt")))
    out = (_span(cohort).join(offer, "student_id", "left").join(accept, "student_id", "left")
           .join(enrol, "student_id", "left"))
    return out.select(
        "student_id", "start_dt", "end_dt", "first_offer_dt", "offer_acceptance_dt", "first_enrolment_dt",
        yes_no(flag_late("first_enrolment_dt", "start_dt", 7)).alias("late_enrolment_fg"),
        yes_no(flag_late("first_offer_dt", "start_dt", 0)).alias("late_offer_provided_fg"),
        yes_no(flag_late("offer_acceptance_dt", p.acceptance_anchor, 7)).alias("late_offer_acceptance_fg"))


def compliance_frame(rec: StudentRecords, cohort: DataFrame, p: CohortParams) -> DataFrame:
    span = _span(cohort)
    students = span.select("student_id")
    per = (rec.person.join(students, "student_id", "left_semi").groupBy("student_id").agg(
        F.max(flag_provided("tax_number", 1)).alias("tax"),
        F.max(F.coalesce(F.length("usi") > 0, F.lit(False))).alias("usi"),
        F.max(F.coalesce(F.col("guardian_education").isin("PG", "BACH", "OTH"), F.lit(False))).alias("not_first")))
    cond = rec.student_condition.join(students, "student_id", "left_semi")
    sanctions = cond.filter(F.col("category") == "SANCTION")
    cert = (sanctions.filter(F.col("kind") == "CP").join(span, "student_id", "inner")
            .filter((F.col("start_date") <= F.col("end_dt"))
                    & ((F.col("end_date") > F.col("start_dt")) | is_open("end_date")))
            .select("student_id").distinct().withColumn("cert", F.lit(True)))
    holds = (active_at(sanctions.filter(F.col("kind").isin(list(p.hold_kinds))), "start_date", "end_date", p.as_of)
             .select("student_id").distinct().withColumn("hold", F.lit(True)))
    score = (cond.filter((F.col("category") == "SCORE") & F.col("kind").isin("SIP", "SIB"))
             .select("student_id").distinct().withColumn("bonus", F.lit(True)))
    spa = (cond.filter((F.col("category") == "AGREEMENT") & (F.col("kind") == "SPA")
                       & (F.col("status") == "$AC") & is_open("end_date"))
           .select("student_id").distinct().withColumn("spa", F.lit(True)))
    out = (students.join(per, "student_id", "left").join(cert, "student_id", "left")
           .join(holds, "student_id", "left").join(score, "student_id", "left").join(spa, "student_id", "left"))
    tax = F.coalesce(F.col("tax"), F.lit(False))
    return out.select(
        "student_id",
        yes_no(tax).alias("tax_file_number_fg"),
        yes_no(F.col("cert") & ~tax).alias("tax_file_cert_fg"),
        yes_no(F.col("usi")).alias("unique_student_identifier_fg"),
        yes_no(F.col("bonus")).alias("step_up_bonus_atar_fg"),
        yes_no(~F.coalesce(F.col("not_first"), F.lit(False))).alias("first_in_family_fg"),
        yes_no(F.col("hold")).alias("sanctions_with_hold_fg"),
        yes_no(F.col("spa")).alias("student_progression_agreement_fg"))


def contact_frame(rec: StudentRecords, cohort: DataFrame, p: CohortParams) -> DataFrame:
    students = cohort.select("student_id").distinct()
    contacts = rec.contact.join(students, "student_id", "left_semi")
    per = contacts.groupBy("student_id").agg(
        F.max(F.col("kind") == "$MOB").alias("mob"),
        F.max(F.col("kind") == "P").alias("has_p"),
        F.max(F.when(F.col("kind") == "P", F.col("postcode"))).alias("pc"))
    latest = current_person_rows(rec.person.join(students, "student_id", "left_semi")).select(
        "student_id", "citizen_code", "indigenous_code")
    out = students.join(per, "student_id", "left").join(latest, "student_id", "left")
    postcode = F.coalesce(F.col("pc"), F.lit("NA"))
    lse = (F.when(~F.coalesce(F.col("has_p"), F.lit(False)), F.lit(None).cast("string"))
           .when(postcode == " ", F.lit("NA"))
           .when(postcode.isin(list(p.postcodes)), F.lit("Yes")).otherwise(F.lit("No")))
    return out.select(
        "student_id",
        yes_no(F.col("mob")).alias("mobile_phone_provided_fg"),
        postcode.alias("student_postcode"),
        lse.alias("low_socio_economic_postcode_fg"),
        F.when(F.coalesce(F.col("citizen_code").isin("4", "5"), F.lit(False)), F.lit("International"))
         .otherwise(F.lit("Domestic")).alias("student_citizenship_type"),
        yes_no(F.col("indigenous_code").isin("Y", "B", "T")).alias("indigenous_fg"))


def finance_frame(rec: StudentRecords, cohort: DataFrame, p: CohortParams) -> DataFrame:
    students = cohort.select("student_id").distinct()
    courses = cohort.select("student_id", F.col("enrolment_id").alias("course_id"),
                            "period_start", "period_end").distinct()
    cond = rec.student_condition
    enr_ids = rec.enrolment.select("enrolment_id")
    reg = (cond.filter((F.col("category") == "REGISTRATION") & (F.col("status") == "R"))
           .join(students, "student_id", "left_semi").join(enr_ids, "enrolment_id", "left_semi")
           .select("student_id").distinct().withColumn("reg", F.lit(True)))
    bounds = calendar_bounds(rec.calendar).select("year", "location", "period")
    children = (rec.enrolment.join(F.broadcast(bounds), ["year", "location", "period"], "left_semi")
                .select("enrolment_id", F.col("parent_id").alias("course_id")))
    unpaid = (cond.filter((F.col("category") == "FEE") & F.col("status").isin("UP", "OC", "OD"))
              .select("enrolment_id").join(children, "enrolment_id", "inner")
              .join(courses, "course_id", "inner")
              .filter((F.col("period_start") <= F.lit(p.as_of)) & (F.lit(p.as_of) <= F.col("period_end")))
              .select("student_id").distinct().withColumn("unpaid", F.lit(True)))
    spons = cond.filter((F.col("category") == "SPONSORSHIP") & (F.col("status") == "C"))
    spons = (active_at(spons, "start_date", "end_date", p.as_of, end_inclusive=True, open_ignores_start=True)
             .select(F.col("enrolment_id").alias("course_id"), F.col("student_id").alias("c_student"))
             .join(courses, "course_id", "inner").select("student_id").distinct().withColumn("spons", F.lit(True)))
    reward = (cond.filter((F.col("category") == "REWARD") & (F.col("status") == "$A"))
              .select(F.col("enrolment_id").alias("course_id")).join(courses, "course_id", "inner")
              .select("student_id").distinct().withColumn("schol", F.lit(True)))
    out = (students.join(reg, "student_id", "left").join(unpaid, "student_id", "left")
           .join(spons, "student_id", "left").join(reward, "student_id", "left"))
    return out.select(
        "student_id",
        yes_no(F.col("reg")).alias("class_registration_fg"),
        yes_no(~F.coalesce(F.col("unpaid"), F.lit(False))).alias("fee_payment_complete_fg"),
        yes_no(F.col("spons")).alias("sponsorship_fg"),
        yes_no(F.col("schol")).alias("scholarship_fg"))


def cohort_milestones(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams()) -> DataFrame:
    """Study span, first offer, acceptance and enrolment dates and lateness flags per cohort student."""
    rec = StudentRecords(spark, base_dir)
    return milestones_frame(rec, cut_lineage(commencing_cohort_frame(rec, params)), params)


def cohort_compliance_flags(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams()) -> DataFrame:
    """Tax, certificate, identifier, bonus, first-in-family, hold and agreement flags per cohort student."""
    rec = StudentRecords(spark, base_dir)
    return compliance_frame(rec, cut_lineage(commencing_cohort_frame(rec, params)), params)


def cohort_contact_flags(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams()) -> DataFrame:
    """Mobile phone, permanent postcode, socio-economic, citizenship and indigenous flags per cohort student."""
    rec = StudentRecords(spark, base_dir)
    return contact_frame(rec, cut_lineage(commencing_cohort_frame(rec, params)), params)


def cohort_finance_flags(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams()) -> DataFrame:
    """Class registration, fee payment, sponsorship and scholarship flags per cohort student."""
    rec = StudentRecords(spark, base_dir)
    return finance_frame(rec, cut_lineage(commencing_cohort_frame(rec, params)), params)


def cohort_audit_counts(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams()) -> DataFrame:
    """One row of cohort audit counts."""
    rec = StudentRecords(spark, base_dir)
    cohort = cut_lineage(commencing_cohort_frame(rec, params))
    c = audit_counts(cohort, "student_id", {"rows_without_org_name": F.col("org_name").isNull()},
                     repeat_name="repeat_students")
    return c.select(F.col("rows").cast("bigint").alias("cohort_rows"),
                    F.col("keys").cast("bigint").alias("cohort_students"),
                    F.col("repeat_students").cast("bigint"),
                    F.col("rows_without_org_name").cast("bigint"))


# The columns of the engagement table, in the order its readers expect.
ENGAGEMENT_COLUMNS = [
    "student_id", "availability_year", "study_period", "mobile_phone_provided_fg",
    "late_offer_provided_fg", "late_enrolment_fg", "step_up_bonus_atar_fg", "first_in_family_fg",
    "tax_file_number_fg", "tax_file_cert_fg", "sanctions_with_hold_fg", "unique_student_identifier_fg",
    "student_progression_agreement_fg", "low_socio_economic_postcode_fg", "class_registration_fg",
    "fee_payment_complete_fg", "class_reg_complete_dt", "first_enrolment_dt", "first_offer_dt",
    "student_citizenship_type", "attendance_mode", "course_commencement_dt", "campus", "owning_org",
    "teaching_org", "disability_fg", "indigenous_fg", "scholarship_fg", "sponsorship_fg",
    "late_offer_acceptance_fg", "offer_acceptance_dt", "student_postcode", "start_dt", "end_dt",
    "ts_insert",
]


def engagement_frame(rec: StudentRecords, p: CohortParams, run_ts: dt.datetime) -> DataFrame:
    """The 35-column engagement table, one row per cohort student.

    Cohort attributes come from one cohort row per student: the earliest
    commencement, then the lowest enrolment id, then the code. The cohort
    feeds five branches, so it is computed once into the checkpoint folder.
    """
    cohort = cut_lineage(commencing_cohort_frame(rec, p))
    first = cohort.groupBy("student_id").agg(F.min_by(
        F.struct("year", "period", "attendance", "owning_org", "course_commencement_date", "disability_flag"),
        F.struct(F.coalesce("course_commencement_date", F.lit(dt.date(9999, 12, 31))), "enrolment_id", "code"),
    ).alias("r"))
    base = first.select(
        "student_id", F.col("r.year").cast("string").alias("availability_year"),
        F.col("r.period").alias("study_period"), F.col("r.attendance").alias("attendance_mode"),
        F.col("r.owning_org").alias("owning_org"),
        F.date_format("r.course_commencement_date", "yyyy-MM-dd").alias("course_commencement_dt"),
        F.col("r.disability_flag").alias("disability_fg"))
    ms = milestones_frame(rec, cohort, p)
    out = (base.join(ms, "student_id", "left")
           .join(compliance_frame(rec, cohort, p), "student_id", "left")
           .join(contact_frame(rec, cohort, p), "student_id", "left")
           .join(finance_frame(rec, cohort, p), "student_id", "left"))
    for c in ["start_dt", "end_dt", "first_offer_dt", "offer_acceptance_dt", "first_enrolment_dt"]:
        out = out.withColumn(c, F.date_format(c, "yyyy-MM-dd"))
    out = (out.withColumn("campus", F.lit(p.campus))
           .withColumn("class_reg_complete_dt", F.lit(None).cast("string"))
           .withColumn("teaching_org", F.lit(None).cast("string"))
           .withColumn("ts_insert", F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S"))))
    return out.select(*ENGAGEMENT_COLUMNS)


def engagement_extract(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams(),
                       run_ts: dt.datetime = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc),
                       landing_dir: str | None = None) -> DataFrame:
    """Build the engagement table, pseudonymise the student id and export it
    as JSON Lines under year=/month=/day= folders of the run date.
    Returns the exported rows."""
    from strata.sources.sinks import write_landing_json

    rec = StudentRecords(spark, base_dir)
    table = engagement_frame(rec, params, run_ts)
    table = cut_lineage(table.withColumn("student_id", sha256_hex("student_id")))
    table = table.withColumn("run_ts", F.lit(run_ts))
    dest = landing_dir or scratch_path(spark, "engagement_landing")
    return write_landing_json(table, dest, ts_col="run_ts", zone="Australia/Perth", drop_ts=True) \
        .select(*ENGAGEMENT_COLUMNS)


def refresh_engagement_stage(spark: SparkSession, base_dir: str, params: CohortParams = CohortParams(),
                             previous_year: int = 2023, stage_dir: str | None = None) -> DataFrame:
    """Align a stored engagement stage with the current cohort: insert the
    students it lacks (other fields empty), delete those who left, leave the
    rest untouched. Row and student counts before and after go to
    ``<stage_dir>/_counts``.

    The stage is seeded from the previous year's cohort and kept as a keyed
    table, changed in place by key bucket; a rerun against the result
    changes nothing.
    """
    from dataclasses import replace

    from strata.operators.tables import KeyedTable

    rec = StudentRecords(spark, base_dir)
    prev = commencing_cohort_frame(rec, replace(params, year=previous_year))
    stage = prev.select("student_id").distinct()
    for c in ENGAGEMENT_COLUMNS:
        if c != "student_id":
            stage = stage.withColumn(c, F.lit(None).cast("string"))
    stage = stage.withColumn("carried", F.lit(True))
    root = stage_dir or scratch_path(spark, "engagement_stage")
    table = KeyedTable.create(stage, f"{root}/stage", "student_id")

    def counts(label: str) -> DataFrame:
        return table.read().agg(F.count(F.lit(1)).alias("rows"),
                                F.count_distinct("student_id").alias("students")).withColumn("stage", F.lit(label))

    before = counts("before").collect()
    # Used by both the insert and the delete, so computed once.
    current = cut_lineage(commencing_cohort_frame(rec, params).select("student_id").distinct())
    table.insert_missing_keys(current, fill={"carried": False})
    table.delete_where_not_in(current)
    after = counts("after").collect()
    spark.createDataFrame(before + after).coalesce(1).write.mode("overwrite").json(f"{root}/_counts")
    return table.read().select("student_id", "carried")


# SQL that states each cohort job's result over the same tables (DuckDB
# dialect, default parameters); the tests compare the jobs with these.

_COHORT_CTE = """
WITH enr AS (SELECT DISTINCT * FROM enrolment),
cal AS (SELECT DISTINCT * FROM calendar),
ss AS (SELECT year, location, period, min(start_date) AS period_start FROM cal WHERE kind = 'SS' GROUP BY ALL),
rp AS (SELECT year, location, period, max(end_date) AS period_end FROM cal WHERE kind = 'RP' GROUP BY ALL),
pkg AS (SELECT DISTINCT package_id, version, code, owning_org,
               CASE WHEN org_expiry_date = DATE '1900-01-01' THEN org_name END AS org_name
        FROM package WHERE level = 'UG'),
per AS (SELECT DISTINCT * FROM person QUALIFY updated_at = max(updated_at) OVER (PARTITION BY student_id)),
cohort AS (
  SELECT c.student_id, c.enrolment_id, p.code, c.version, c.attempt, c.year, c.period,
         c.start_date AS course_commencement_date, p.owning_org, p.org_name, pr.indigenous_code,
         pr.disability_flag, c.liability, c.attendance, c."load", ss.period_start, rp.period_end, c.location
  FROM enr c
  JOIN pkg p ON p.package_id = c.package_id AND p.version = c.version
  JOIN ss ON ss.year = c.year AND ss.location = c.location AND ss.period = c.period
  JOIN rp ON rp.year = c.year AND rp.location = c.location AND rp.period = c.period
  JOIN per pr ON pr.student_id = c.student_id AND pr.disability_flag IS NOT NULL
  WHERE c.parent_id = c.enrolment_id AND c.status = 'ADM' AND c.year = 2024 AND c.period = '1'
    AND c.location = '1'
    AND NOT EXISTS (
      SELECT 1 FROM enr x JOIN ss s2 ON s2.year = x.year AND s2.location = x.location AND s2.period = x.period
      WHERE x.parent_id = c.enrolment_id AND x.location = c.location AND x.status IN ('PASS', 'FAIL')
        AND s2.period_start < ss.period_start)),
span AS (SELECT student_id, min(period_start) AS start_dt, max(period_end) AS end_dt FROM cohort GROUP BY student_id)
"""

COMMENCING_COHORT_SQL = _COHORT_CTE + """
SELECT student_id, enrolment_id, code, version, attempt, year, period, course_commencement_date, owning_org,
       org_name, indigenous_code, disability_flag, liability, attendance, "load", period_start, period_end
FROM cohort
"""

COHORT_MILESTONES_SQL = _COHORT_CTE + """,
h AS (SELECT DISTINCT * FROM status_history WHERE effective_date IS NOT NULL),
m AS (
  SELECT s.student_id, s.start_dt, s.end_dt,
    (SELECT min(h.effective_date) FROM h JOIN cohort c ON c.enrolment_id = h.enrolment_id
     WHERE c.student_id = s.student_id AND h.status = 'OFF') AS first_offer_dt,
    (SELECT min(h.effective_date) FROM h WHERE h.student_id = s.student_id AND h.status = 'ADM') AS offer_acceptance_dt,
    (SELECT min(h.effective_date) FROM h JOIN enr e ON e.enrolment_id = h.enrolment_id
       JOIN cohort c ON c.enrolment_id = e.parent_id
     WHERE c.student_id = s.student_id AND h.status = 'ENR') AS first_enrolment_dt
  FROM span s)
SELECT student_id, start_dt, end_dt, first_offer_dt, offer_acceptance_dt, first_enrolment_dt,
  CASE WHEN first_enrolment_dt > start_dt + INTERVAL 7 DAY THEN 'Yes' ELSE 'No' END AS late_enrolment_fg,
  CASE WHEN first_offer_dt > start_dt THEN 'Yes' ELSE 'No' END AS late_offer_provided_fg,
  CASE WHEN offer_acceptance_dt > DATE '2022-07-25' + INTERVAL 7 DAY THEN 'Yes' ELSE 'No' END
    AS late_offer_acceptance_fg
FROM m
"""

COHORT_COMPLIANCE_FLAGS_SQL = _COHORT_CTE + """,
sc AS (SELECT DISTINCT * FROM student_condition)
SELECT s.student_id,
  CASE WHEN EXISTS (SELECT 1 FROM person p WHERE p.student_id = s.student_id AND length(p.tax_number) > 1)
       THEN 'Yes' ELSE 'No' END AS tax_file_number_fg,
  CASE WHEN EXISTS (SELECT 1 FROM person p WHERE p.student_id = s.student_id AND length(p.tax_number) > 1)
       THEN 'No'
       WHEN EXISTS (SELECT 1 FROM sc WHERE sc.student_id = s.student_id AND sc.category = 'SANCTION'
                    AND sc.kind = 'CP' AND sc.start_date <= s.end_dt
                    AND (sc.end_date > s.start_dt OR sc.end_date = DATE '1900-01-01'))
       THEN 'Yes' ELSE 'No' END AS tax_file_cert_fg,
  CASE WHEN EXISTS (SELECT 1 FROM person p WHERE p.student_id = s.student_id AND length(p.usi) > 0)
       THEN 'Yes' ELSE 'No' END AS unique_student_identifier_fg,
  CASE WHEN EXISTS (SELECT 1 FROM sc WHERE sc.student_id = s.student_id AND sc.category = 'SCORE'
                    AND sc.kind IN ('SIP', 'SIB')) THEN 'Yes' ELSE 'No' END AS step_up_bonus_atar_fg,
  CASE WHEN EXISTS (SELECT 1 FROM person p WHERE p.student_id = s.student_id
                    AND p.guardian_education IN ('PG', 'BACH', 'OTH')) THEN 'No' ELSE 'Yes' END AS first_in_family_fg,
  CASE WHEN EXISTS (SELECT 1 FROM sc WHERE sc.student_id = s.student_id AND sc.category = 'SANCTION'
                    AND sc.kind IN ('FEE') AND sc.start_date <= DATE '2024-04-15'
                    AND (sc.end_date > DATE '2024-04-15' OR sc.end_date = DATE '1900-01-01'))
       THEN 'Yes' ELSE 'No' END AS sanctions_with_hold_fg,
  CASE WHEN EXISTS (SELECT 1 FROM sc WHERE sc.student_id = s.student_id AND sc.category = 'AGREEMENT'
                    AND sc.kind = 'SPA' AND sc.status = '$AC' AND sc.end_date = DATE '1900-01-01')
       THEN 'Yes' ELSE 'No' END AS student_progression_agreement_fg
FROM span s
"""

COHORT_CONTACT_FLAGS_SQL = _COHORT_CTE + """,
pc AS (SELECT student_id, max(postcode COLLATE "binary") AS postcode, true AS has_p FROM contact
       WHERE kind = 'P' GROUP BY student_id),
x AS (
  SELECT s.student_id,
    CASE WHEN EXISTS (SELECT 1 FROM contact c WHERE c.student_id = s.student_id AND c.kind = '$MOB')
         THEN 'Yes' ELSE 'No' END AS mobile_phone_provided_fg,
    coalesce(pc.postcode, 'NA') AS student_postcode, pc.has_p,
    pr.citizen_code, pr.indigenous_code AS ic
  FROM span s LEFT JOIN pc ON pc.student_id = s.student_id LEFT JOIN per pr ON pr.student_id = s.student_id)
SELECT student_id, mobile_phone_provided_fg, student_postcode,
  CASE WHEN has_p IS NULL THEN NULL WHEN student_postcode = ' ' THEN 'NA'
       WHEN student_postcode IN (SELECT lpad(CAST(n AS VARCHAR), 4, '0') FROM range(6000, 6100) t(n)
                                 UNION ALL SELECT lpad(CAST(n AS VARCHAR), 4, '0') FROM range(800, 900) t(n))
       THEN 'Yes' ELSE 'No' END AS low_socio_economic_postcode_fg,
  CASE WHEN citizen_code IN ('4', '5') THEN 'International' ELSE 'Domestic' END AS student_citizenship_type,
  CASE WHEN ic IN ('Y', 'B', 'T') THEN 'Yes' ELSE 'No' END AS indigenous_fg
FROM x
"""

COHORT_FINANCE_FLAGS_SQL = _COHORT_CTE + """,
sc AS (SELECT DISTINCT * FROM student_condition)
SELECT s.student_id,
  CASE WHEN EXISTS (SELECT 1 FROM sc WHERE sc.student_id = s.student_id AND sc.category = 'REGISTRATION'
                    AND sc.status = 'R' AND sc.enrolment_id IN (SELECT enrolment_id FROM enr))
       THEN 'Yes' ELSE 'No' END AS class_registration_fg,
  CASE WHEN EXISTS (SELECT 1 FROM sc JOIN enr ch ON ch.enrolment_id = sc.enrolment_id
                    JOIN cohort c ON c.enrolment_id = ch.parent_id
                    JOIN ss ON ss.year = ch.year AND ss.location = ch.location AND ss.period = ch.period
                    JOIN rp ON rp.year = ch.year AND rp.location = ch.location AND rp.period = ch.period
                    WHERE c.student_id = s.student_id AND sc.category = 'FEE' AND sc.status IN ('UP', 'OC', 'OD')
                      AND DATE '2024-04-15' BETWEEN c.period_start AND c.period_end)
       THEN 'No' ELSE 'Yes' END AS fee_payment_complete_fg,
  CASE WHEN EXISTS (SELECT 1 FROM sc JOIN cohort c ON c.enrolment_id = sc.enrolment_id
                    WHERE c.student_id = s.student_id AND sc.category = 'SPONSORSHIP' AND sc.status = 'C'
                      AND (sc.end_date = DATE '1900-01-01'
                           OR (sc.start_date <= DATE '2024-04-15' AND DATE '2024-04-15' <= sc.end_date)))
       THEN 'Yes' ELSE 'No' END AS sponsorship_fg,
  CASE WHEN EXISTS (SELECT 1 FROM sc JOIN cohort c ON c.enrolment_id = sc.enrolment_id
                    WHERE c.student_id = s.student_id AND sc.category = 'REWARD' AND sc.status = '$A')
       THEN 'Yes' ELSE 'No' END AS scholarship_fg
FROM span s
"""

COHORT_AUDIT_COUNTS_SQL = _COHORT_CTE + """
SELECT count(*) AS cohort_rows, count(DISTINCT student_id) AS cohort_students,
  (SELECT count(*) FROM (SELECT student_id FROM cohort GROUP BY student_id HAVING count(*) >= 2)) AS repeat_students,
  count(*) FILTER (WHERE org_name IS NULL) AS rows_without_org_name
FROM cohort
"""

REFRESH_ENGAGEMENT_STAGE_SQL = f"""
SELECT DISTINCT cur.student_id,
       cur.student_id IN (SELECT student_id FROM ({COMMENCING_COHORT_SQL.replace("c.year = 2024", "c.year = 2023")}))
         AS carried
FROM ({COMMENCING_COHORT_SQL}) cur
"""
