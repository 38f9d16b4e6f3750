"""Windowed metrics, alarms, budgets, extracts and exports over the event
table, in batch and as a Structured Streaming job.

Event stamps are stored without a zone and mean UTC instants; they are cast
to ``timestamp`` under the UTC session zone. Window buckets come from
Spark's ``window`` (epoch-aligned, half-open), and every aggregate is a
hash aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import budget_breach, metric_rollup, threshold_alarm
from strata.session import scratch_path, use_utc
from strata.sources.sinks import write_landing_json
from strata.sources.tables import scan_table, stream_table
from strata.streaming.files import stream_to_parquet

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]


def timed_events(df: DataFrame) -> DataFrame:
    """Events with ``ts`` as a UTC instant; rows without a stamp dropped."""
    return df.withColumn("ts", F.col("ts").cast("timestamp")).filter(F.col("ts").isNotNull())


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return timed_events(scan_table(spark, base_dir, "events"))


def event_metric_rollup(spark: SparkSession, base_dir: str, period: str = "5 minutes") -> DataFrame:
    """Rows, sum, mean and maximum of value per event type and bucket."""
    return metric_rollup(_events(spark, base_dir), "ts", ["event_type"], "value", period) \
        .select("window_start", "window_end", "event_type", "n_events", "sum_value", "avg_value", "max_value")


def is_error() -> F.Column:
    return F.col("event_type") == F.lit("error")


def error_threshold_alarms(spark: SparkSession, base_dir: str, threshold: int = 1,
                           period: str = "1 minute") -> DataFrame:
    """Minutes whose error count reaches ``threshold``."""
    return threshold_alarm(_events(spark, base_dir), "ts", is_error(), threshold, period)


def stream_metric_alarms(spark: SparkSession, base_dir: str, out_dir: str | None = None, threshold: int = 1,
                         period: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Per-minute error alarms over the event stream.

    The watermark trails the greatest stamp by ``delay``; in append mode a
    window is emitted once, when the watermark passes its end, and its state
    is dropped then, so state stays bounded. The file sink and checkpoint
    make a restart repeat no window."""
    use_utc(spark)
    out_dir = out_dir or scratch_path(spark, "event-alarms")
    # Errors are counted inside the aggregate rather than filtered first: a
    # filter would be pushed below the watermark, which must see every row.
    timed = timed_events(stream_table(spark, base_dir, "events")).withWatermark("ts", delay)
    alarms = (timed.groupBy(F.window("ts", period).alias("w"))
              .agg(F.count(F.when(is_error(), 1)).alias("errors"))
              .filter((F.col("errors") >= threshold) & (F.col("errors") > 0))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors"))
    return stream_to_parquet(alarms, out_dir)


def monthly_budget_breach(spark: SparkSession, base_dir: str, limit: float = 1000.00,
                          pct: float = 100.0) -> DataFrame:
    """Monthly cost per event type against ``pct`` percent of ``limit``."""
    ev = _events(spark, base_dir).filter(F.col("event_type").isNotNull())
    return budget_breach(ev, "ts", "event_type", "value", limit, pct) \
        .select("event_type", "month", "actual", "breached")


def activity_extract(spark: SparkSession, base_dir: str, lo: dt.datetime = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc),
                     hi: dt.datetime = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Events in ``[lo, hi)`` with the customer name when the user is known.
    Bounds carry their zone; without one they'd follow the machine's clock.
    The range filter is pushed to the Parquet scan; the customer table grows
    with the data, so the join strategy is left to the planner."""
    ev = _events(spark, base_dir).filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    cust = scan_table(spark, base_dir, "customer").select(F.col("c_custkey").alias("user_id"), "c_name")
    return ev.join(cust, "user_id", "left").select("event_id", "ts", "user_id", "event_type", "c_name")


def export_events_landing_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events as JSON Lines under local Perth ``year=/month=/day=`` folders."""
    out_dir = out_dir or scratch_path(spark, "events-landing")
    written = write_landing_json(_events(spark, base_dir), out_dir, "ts", drop_ts=True)
    return written.select("event_id", "local_ts", "user_id", "event_type", "value", "props", "year", "month", "day")


def nest_user_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON array of a user's events per UTC day, ordered by stamp then id.

    The array is the requested output, so each (user, day) group is
    gathered whole; it is bounded by one user's events of one day."""
    ev = _events(spark, base_dir)
    packed = (ev.groupBy("user_id", F.to_date("ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_events"),
                   F.array_sort(F.collect_list(F.struct("ts", "event_id", "event_type", "value"))).alias("evs")))
    items = F.transform("evs", lambda e: F.struct(e["event_id"].alias("event_id"),
                                                  e["event_type"].alias("event_type"), e["value"].alias("value")))
    return packed.select("user_id", "day", "n_events",
                         F.to_json(items, {"ignoreNullFields": "false"}).alias("events_json"))


# Reference SQL (DuckDB) stating the same results, used by the tests.

_EV = "(SELECT * FROM events WHERE ts IS NOT NULL)"

EVENT_METRIC_ROLLUP_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS ws, ws + INTERVAL 5 MINUTE, event_type, count(*), sum(value),
       avg(value), max(value)
FROM {_EV} GROUP BY ALL
"""

ERROR_THRESHOLD_ALARMS_SQL = f"""
SELECT date_trunc('minute', ts) AS ws, ws + INTERVAL 1 MINUTE, count(*) FROM {_EV}
WHERE event_type = 'error' GROUP BY ALL HAVING count(*) >= 1
"""

STREAM_METRIC_ALARMS_SQL = f"""
WITH a AS (SELECT date_trunc('minute', ts) AS ws, count(*) AS n FROM {_EV} WHERE event_type = 'error' GROUP BY 1),
m AS (SELECT max(ts) - INTERVAL 10 MINUTE AS wm FROM {_EV})
SELECT ws, ws + INTERVAL 1 MINUTE, n FROM a, m WHERE n >= 1 AND ws + INTERVAL 1 MINUTE <= wm
"""

MONTHLY_BUDGET_BREACH_SQL = f"""
SELECT event_type, CAST(date_trunc('month', ts) AS DATE), coalesce(sum(value), 0),
       coalesce(sum(value), 0) > 1000.00 FROM {_EV} WHERE event_type IS NOT NULL GROUP BY ALL
"""

ACTIVITY_EXTRACT_SQL = """
SELECT e.event_id, e.ts, e.user_id, e.event_type, c.c_name
FROM events e LEFT JOIN customer c ON e.user_id = c.c_custkey
WHERE e.ts >= TIMESTAMP '2024-01-10 00:00:00' AND e.ts < TIMESTAMP '2024-01-20 00:00:00'
"""

EXPORT_EVENTS_LANDING_JSON_SQL = f"""
SELECT event_id, timezone('Australia/Perth', timezone('UTC', ts)) AS lt, user_id, event_type, value, props,
       strftime(lt, '%Y'), strftime(lt, '%m'), strftime(lt, '%d') FROM {_EV}
"""
