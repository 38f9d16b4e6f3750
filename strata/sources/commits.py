"""Stored tables that grow or are replaced without ever being incomplete.

Every write goes to a new folder, which counts only once it is listed among the
commits of the table. A write that fails leaves nothing behind but files that
nobody reads, and readers that started earlier keep the files they opened.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_commits(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(version, folder, whether it replaces all before it) of all finished writes, in order."""
    try:
        return sorted(tuple(r) for r in spark.read.parquet(f"{path}/commits").collect())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return []
        raise


def add_commit(spark: SparkSession, path: str, version: int, folder: str, whole: bool) -> None:
    row = spark.createDataFrame([(version, folder, whole)], "version int, folder string, whole boolean")
    row.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def new_folder(path: str, name: str) -> str:
    return f"{path}/{name}-{uuid.uuid4().hex[:12]}"


def replace_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the current snapshot of ``path`` and read it back; earlier
    snapshots are no longer read, but their files stay."""
    spark, folder, commits = df.sparkSession, new_folder(path, "snapshot"), read_commits(df.sparkSession, path)
    df.write.parquet(folder)
    add_commit(spark, path, commits[-1][0] + 1 if commits else 0, folder, True)
    return read_snapshot(spark, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current snapshot stored in ``path``."""
    return spark.read.parquet(read_commits(spark, path)[-1][1])
