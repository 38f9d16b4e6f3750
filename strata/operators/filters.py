"""Row filters and predicates over validity intervals and parameter sets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The end date that marks an interval as open-ended in the student records.
OPEN_END = dt.date(1900, 1, 1)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(end: str | Column, sentinel: dt.date = OPEN_END) -> Column:
    """True when the end date is the open-ended sentinel. A NULL end is not open."""
    return F.coalesce(_c(end) == F.lit(sentinel), F.lit(False))


def active_at(
    df: DataFrame,
    start: str,
    end: str,
    as_of: dt.date,
    end_inclusive: bool = False,
    open_ignores_start: bool = False,
    sentinel: dt.date = OPEN_END,
) -> DataFrame:
    """Rows in force on ``as_of``: started on or before it and not yet ended,
    or open-ended. ``end_inclusive`` makes the end date itself count;
    ``open_ignores_start`` lets an open interval count even before it starts.
    NULL dates never qualify."""
    a = F.lit(as_of)
    started = _c(start) <= a
    running = (_c(end) >= a) if end_inclusive else (_c(end) > a)
    closed_ok = started & running & ~is_open(end, sentinel)
    open_ok = is_open(end, sentinel) & (F.lit(True) if open_ignores_start else started)
    return df.filter(F.coalesce(closed_ok, F.lit(False)) | F.coalesce(open_ok, F.lit(False)))


def overlaps_period(
    df: DataFrame, start: str, end: str, lo: dt.date | Column, hi: dt.date | Column,
    sentinel: dt.date = OPEN_END,
) -> DataFrame:
    """Rows whose interval overlaps [lo, hi]: start <= hi and end > lo or open."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    cond = (_c(start) <= hi_c) & ((_c(end) > lo_c) | is_open(end, sentinel))
    return df.filter(F.coalesce(cond, F.lit(False)))


def filter_by_params(df: DataFrame, params: Mapping[str, str] | DataFrame,
                     bindings: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Keep rows whose columns equal values held in a name-value parameter set.

    ``params`` is a mapping or a table (param_name, param_value); ``bindings``
    maps a column of ``df`` to ``(param_name, spark_type)``. The few bound values
    are read first, so that the filters reach the scan. An unknown name matches
    nothing; of values that repeat a name the greatest counts.
    """
    if isinstance(params, DataFrame):
        bound = params.where(F.col("param_name").isin([name for name, _ in bindings.values()]))
        params = {r["param_name"]: r["value"] for r in
                  bound.groupBy("param_name").agg(F.max("param_value").alias("value")).collect()}
    for column, (name, kind) in bindings.items():
        df = df.where(F.col(column) == F.lit(params.get(name)).try_cast(kind))
    return df


def filter_contains(df: DataFrame, col: str, include: str, exclude: str | None = None) -> DataFrame:
    """Rows whose text contains ``include`` and, optionally, lacks ``exclude``."""
    cond = F.col(col).contains(include)
    if exclude is not None:
        cond = cond & ~F.col(col).contains(exclude)
    return df.filter(F.coalesce(cond, F.lit(False)))
