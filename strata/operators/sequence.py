"""Ordered scans within a key that stay parallel when one key is hot.

A "running latest" asks, for every row, for the value of the most recent
earlier row of the same key that satisfies a condition. A plain window
partitioned by the key would send every row of a hot key (one song can
draw a tenth of a change log) to one task. Here the ordered sequence of each
key is cut into time buckets first, which gives a classic two-level
segmented scan:

1. per (key, bucket) the latest candidate, a small partial aggregate;
2. per key, the carry into each bucket: the latest candidate of all earlier
   buckets, a window over the small bucket table only;
3. per (key, bucket) a running window over the rows of the bucket,
   combined with its carry.

Candidates are ``struct(order, value)`` so "latest" is a plain ``max`` and
a NULL value (a create that leaves a field empty) is still a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COL = "_scan_bucket"


def candidate(cond: Column, order: Column, value: Column) -> Column:
    """``struct(order, value)`` where ``cond`` holds, NULL elsewhere."""
    return F.when(cond, F.struct(order.alias("o"), value.alias("v")))


def running_latest(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column,
                   values: Mapping[str, tuple[Column, Column]], inclusive: bool = False) -> DataFrame:
    """Add one column per entry of ``values`` (name to ``(cond, value)``):
    the value of the latest row of the same key, in ``order``, strictly
    before the row (or up to and including it with ``inclusive``) for
    which ``cond`` holds; NULL when there is none.

    ``bucket`` must be monotone in ``order`` (a time bucket of the leading
    order column); it bounds how many rows one window task sorts.
    """
    keys = list(keys)
    names = list(values)
    cand = {n: f"_cand_{n}" for n in names}
    rows = df.withColumn(BUCKET_COL, bucket).withColumn("_scan_order", order)
    for n, (cond, value) in values.items():
        rows = rows.withColumn(cand[n], candidate(cond, F.col("_scan_order"), value))

    summary = rows.groupBy(*keys, BUCKET_COL).agg(*[F.max(cand[n]).alias(cand[n]) for n in names])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, BUCKET_COL,
                           *[F.max(cand[n]).over(earlier).alias(f"_carry_{n}") for n in names])

    upto = -1 if not inclusive else 0
    within = (Window.partitionBy(*keys, BUCKET_COL).orderBy("_scan_order")
              .rowsBetween(Window.unboundedPreceding, upto))
    scanned = rows.select("*", *[F.max(cand[n]).over(within).alias(f"_within_{n}") for n in names])
    joined = scanned.join(carry, keys + [BUCKET_COL], "left")
    out = joined
    for n in names:
        out = out.withColumn(n, F.greatest(F.col(f"_carry_{n}"), F.col(f"_within_{n}"))["v"])
    drop = [BUCKET_COL, "_scan_order"] + [c for n in names for c in (cand[n], f"_carry_{n}", f"_within_{n}")]
    return out.drop(*drop)


def ordered_position(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                     out: str = "position") -> DataFrame:
    """1-based position of each row in ``order`` within its key (or over the
    whole table when ``keys`` is empty), ties broken arbitrarily.

    Counts per (key, bucket) give each bucket its offset through a window
    over the small count table; rows are then numbered inside their bucket
    only. Neither a hot key nor a global numbering lands in one task.
    ``bucket`` must be monotone in ``order``.
    """
    keys = list(keys)
    rows = df.withColumn(BUCKET_COL, bucket)
    counts = rows.groupBy(*keys, BUCKET_COL).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys) if keys else Window).orderBy(BUCKET_COL) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BUCKET_COL,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, BUCKET_COL).orderBy(order)
    numbered = rows.withColumn("_pos", F.row_number().over(inside))
    return (numbered.join(offsets, keys + [BUCKET_COL], "left")
            .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop(BUCKET_COL, "_pos", "_offset"))
