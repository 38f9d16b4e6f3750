"""Reading stored tables, as a whole or as a stream of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Full scan of one stored Parquet table. Column pruning and filter
    pushdown happen later, when Catalyst sees what the job uses."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of one stored table as a stream, whether the table is a
    single file or a folder of them.

    Without ``files_per_batch`` every batch takes all files that have come
    since the last one, so rows can be put in order across files."""
    reader = spark.readStream.schema(scan_table(spark, base_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source takes a path that is a single file only as a pattern.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}[.]parquet")
