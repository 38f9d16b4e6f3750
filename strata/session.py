"""Session settings and scratch folders shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Source timestamps are UTC instants; every date bucket, calendar month and
    watermark in this library is defined in UTC, so the session zone must not
    leak in from the cluster default.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only when it is unset
    (a local session, a test) is a private folder created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
        elif not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            root = tempfile.mkdtemp(prefix="strata-")
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    Used where a plan would otherwise be recomputed from the sources several
    times, or where lineage would grow across iterations. Survives the loss of
    executors because the data lives in the shared checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread_for_python(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer
    partitions than cores, so that Python-heavy stages (pandas UDFs) use
    every core. Inputs already split finer are left as they are, so large
    tables pay no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
