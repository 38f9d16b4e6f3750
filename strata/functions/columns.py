"""Column derivations built from Spark's own expressions (no Python UDFs)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def yes_no(cond: Column, yes: str = "Yes", no: str = "No") -> Column:
    """'Yes' when the condition holds, 'No' otherwise (NULL counts as false)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def flag_provided(col: str | Column, longer_than: int = 1) -> Column:
    """A value counts as supplied when longer than ``longer_than`` characters;
    NULL is not supplied."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.length(c) > longer_than, F.lit(False))


def flag_late(event: str | Column, anchor: str | Column | dt.date, grace_days: int = 0) -> Column:
    """True when ``event`` is strictly after ``anchor`` plus the grace days; a
    NULL on either side is not late."""
    e = F.col(event) if isinstance(event, str) else event
    a = F.lit(anchor) if isinstance(anchor, dt.date) else (F.col(anchor) if isinstance(anchor, str) else anchor)
    return F.coalesce(e > F.date_add(a, grace_days), F.lit(False))


def localize_timestamp(df: DataFrame, col: str, zone: str = "Australia/Perth",
                       out: str = "local_ts") -> DataFrame:
    """UTC instant to the zone's wall-clock time (timestamp without zone), plus
    zero-padded year, month and day strings of the local date."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(col).cast("timestamp_ntz"))
    return (df.withColumn(out, local)
            .withColumn("year", F.date_format(out, "yyyy"))
            .withColumn("month", F.date_format(out, "MM"))
            .withColumn("day", F.date_format(out, "dd")))


def sha256_hex(col: str | Column, salt: str = "") -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    if salt:
        text = F.concat(F.lit(salt), text)
    return F.sha2(text, 256)


def pseudonymize(df: DataFrame, cols: Mapping[str, str], salt: str = "") -> DataFrame:
    """Replace each source column by the digest named in ``cols`` (source to
    output name)."""
    return df.select(*[sha256_hex(src, salt).alias(dst) for src, dst in cols.items()])
