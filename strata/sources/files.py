"""Stored files as rows: which there are, and what types Parquet files hold."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """uri, key (the path below ``folder``), size and modified_at of every file
    below ``folder`` whose name matches ``pattern``. Contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .load(folder))
    base = folder.rstrip("/").split(":", 1)[-1].lstrip("/")
    below = F.instr("path", base) + len(base) + 1
    return files.select(F.col("path").alias("uri"), F.substring("path", below, F.length("path")).alias("key"),
                        F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))


#: Names that Spark gives the types of Parquet columns.
TYPE_NAMES = {"int64": "bigint", "int32": "int", "double": "double", "float": "float", "string": "string", "bool": "boolean"}


def stored_type_drift(spark: SparkSession, folder: str, declared: Mapping[str, str]) -> DataFrame:
    """key, column, stored_type and table_type of every column of a Parquet file
    below ``folder`` whose type is not the declared one. Tasks read the files'
    footers only, no data; columns that a file lacks are no drift."""
    found = list_files(spark, folder, "*.parquet").select("uri", "key")

    def read_footers(batches):
        for batch in batches:
            rows = []
            for uri, key in zip(batch.column("uri").to_pylist(), batch.column("key").to_pylist()):
                store, path = store_of(uri)
                with store.open_input_file(path) as file:
                    for field in pq.read_schema(file):
                        kind = TYPE_NAMES.get(str(field.type), str(field.type))
                        if declared.get(field.name, kind) != kind:
                            rows.append((key, field.name, kind, declared[field.name]))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] if rows else [pa.array([], pa.string())] * 4,
                                             names=["key", "column", "stored_type", "table_type"])

    return found.mapInArrow(read_footers, "key string, column string, stored_type string, table_type string")
