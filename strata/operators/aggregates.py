"""Grouped aggregates: audit counts, spans, milestones and time buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_counts(df: DataFrame, key: str, conditions: Mapping[str, Column] | None = None,
                 repeat_name: str | None = None) -> DataFrame:
    """One row of counts: rows, distinct keys, keys seen more than once and
    rows meeting each named condition. An empty input gives zeros."""
    conditions = dict(conditions or {})
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    key_stats = per_key.agg(
        F.count(F.lit(1)).alias("__keys"),
        F.coalesce(F.sum(F.when(F.col("__n") >= 2, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("__repeat"),
    )
    row_stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(c).alias(n) for n, c in conditions.items()],
    )
    out = row_stats.crossJoin(key_stats)
    cols = [F.col("__rows").alias("rows"), F.col("__keys").alias("keys")]
    if repeat_name:
        cols.append(F.col("__repeat").alias(repeat_name))
    cols += [F.col(n) for n in conditions]
    return out.select(*cols)


def span_by_key(df: DataFrame, key: str | Sequence[str], start: str, end: str,
                start_name: str = "start", end_name: str = "end") -> DataFrame:
    """Earliest start and latest end per key (NULLs ignored)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.min(start).alias(start_name), F.max(end).alias(end_name))


def metric_rollup(df: DataFrame, ts: str, dims: Sequence[str], value: str, period: str = "5 minutes") -> DataFrame:
    """Count, sum, average and maximum per dimension and epoch-aligned bucket."""
    return (df.groupBy(F.window(ts, period).alias("w"), *dims)
            .agg(F.count(F.lit(1)).alias("n_events"), F.sum(value).alias("sum_value"),
                 F.avg(value).alias("avg_value"), F.max(value).alias("max_value"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *dims, "n_events", "sum_value", "avg_value", "max_value"))


def threshold_alarm(df: DataFrame, ts: str, flag: Column, threshold: int, period: str = "1 minute",
                    count_name: str = "errors") -> DataFrame:
    """Buckets whose count of flagged rows reaches the threshold. Buckets with
    no flagged rows produce no row, so they never breach."""
    return (df.filter(flag).groupBy(F.window(ts, period).alias("w"))
            .agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) >= threshold)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), count_name))


def budget_breach(costs: DataFrame, ts: str, dim: str, amount: str, limit: float, pct: float = 100.0) -> DataFrame:
    """Per dimension and calendar month: actual cost and whether it is
    strictly above ``pct`` percent of the limit."""
    monthly = (costs.groupBy(dim, F.trunc(F.to_date(ts), "month").alias("month"))
               .agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("actual")))
    return monthly.withColumn("breached", F.col("actual") > F.lit(limit * pct / 100.0))
