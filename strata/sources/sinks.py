"""Writing results: partitioned Parquet, dated JSON Lines landing folders and
single-file hand-over copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import localize_timestamp
from strata.session import scratch_path


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str] = (), mode: str = "append") -> None:
    """Parquet under zero or more partition keys. Rows are brought together
    by key for few files each; large keys are split over several tasks."""
    keys = list(keys)
    writer = (df.hint("rebalance", *keys) if keys else df).write.mode(mode)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)


def write_landing_json(df: DataFrame, path: str, ts_col: str, zone: str = "Australia/Perth",
                       local_col: str = "local_ts", drop_ts: bool = False) -> DataFrame:
    """Export rows as JSON Lines under ``year=/month=/day=`` folders of the
    local date of ``ts_col`` in ``zone``.

    Only the date folders that receive rows are replaced (dynamic partition
    overwrite), NULL fields are written rather than dropped, and an empty
    input writes nothing. Large dates are split over several tasks. The rows
    of the written dates are read back with the exact schema, so zero-padded
    partition values stay strings; earlier dates in the folder stay out.
    """
    out = localize_timestamp(df, ts_col, zone, out=local_col)
    if drop_ts:
        out = out.drop(ts_col)
    schema = out.schema
    (out.hint("rebalance", "year", "month", "day").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .partitionBy("year", "month", "day").json(path))
    spark = df.sparkSession
    data_cols = [f for f in schema.fields if f.name not in ("year", "month", "day")]
    read_schema = T.StructType(data_cols + [T.StructField(n, T.StringType()) for n in ("year", "month", "day")])
    try:
        back = (spark.read.schema(read_schema)
                .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))
    except Exception as exc:  # nothing written: an empty input
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], read_schema)
        raise
    days = out.select("year", "month", "day").distinct()
    return back.join(F.broadcast(days), ["year", "month", "day"], "left_semi").select(*schema.fieldNames())


def gathered(df: DataFrame, files: int) -> DataFrame:
    """The rows of ``df`` for ``files`` writing tasks. They are computed by all tasks and
    stored as compressed columns first, which a single task then reads: shuffled
    rows take several times as many bytes."""
    if files > 1:
        return df.repartition(files)
    stored = scratch_path(df.sparkSession, "gathered")
    df.write.option("compression", "zstd").parquet(stored)
    return df.sparkSession.read.schema(df.schema).parquet(stored).coalesce(1)


def export_compacted(df: DataFrame, path: str, files: int = 1) -> DataFrame:
    """Copy a table to ``files`` Parquet files. The scan stays parallel; only
    the final write runs in ``files`` tasks."""
    gathered(df, files).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
