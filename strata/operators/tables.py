"""Table maintenance: inserting missing keys, deleting stale ones and keyed
upserts on stored Parquet tables.

Parquet files are immutable, so a stored table is kept as a folder
partitioned by a hash bucket of its key. A change rewrites only the buckets
it touches, in place, with dynamic partition overwrite; the new content of
those buckets is checkpointed to the shared checkpoint folder first, so the
job never overwrites files it is still reading and a lost executor recomputes
from the checkpoint rather than from a half-replaced table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import cut_lineage

BUCKET_COL = "_bucket"


def insert_missing(target: DataFrame, source: DataFrame, key: str,
                   fill: Mapping[str, object] | None = None) -> DataFrame:
    """Add the distinct non-NULL keys of ``source`` absent from ``target``;
    their other columns are NULL unless ``fill`` gives a constant."""
    fill = dict(fill or {})
    new_keys = (source.select(key).filter(F.col(key).isNotNull()).distinct()
                .join(target.select(key), key, "left_anti"))
    cols = []
    for f in target.schema.fields:
        if f.name == key:
            cols.append(F.col(key))
        elif f.name in fill:
            cols.append(F.lit(fill[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.unionByName(new_keys.select(*cols))


def bucket_of(key: str | Sequence[str], buckets: int) -> Column:
    keys = [key] if isinstance(key, str) else list(key)
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


@dataclass
class KeyedTable:
    """A stored table with a unique key, partitioned by key bucket."""

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    buckets: int = 64

    @classmethod
    def create(cls, df: DataFrame, path: str, key: str | Sequence[str], buckets: int = 64) -> "KeyedTable":
        keys = (key,) if isinstance(key, str) else tuple(key)
        (df.withColumn(BUCKET_COL, bucket_of(list(keys), buckets))
         .repartition(BUCKET_COL).write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path))
        return cls(df.sparkSession, path, keys, buckets)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BUCKET_COL)

    def _raw(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _replace_buckets(self, new_content: DataFrame, touched: DataFrame) -> None:
        """Overwrite the touched buckets with ``new_content`` (rows of those
        buckets only). A touched bucket left with no rows is emptied by
        writing it an explicit tombstone-free file set: its old files are
        removed by overwriting it with zero rows plus the other buckets."""
        staged = cut_lineage(new_content.withColumn(BUCKET_COL, bucket_of(list(self.key), self.buckets)))
        written = staged.select(BUCKET_COL).distinct()
        # Buckets that end up empty still need their old files replaced; a
        # placeholder row with every data column NULL and _deleted=True would
        # leak into readers, so empty buckets get a fresh empty file instead.
        empty = touched.join(written, BUCKET_COL, "left_anti")
        (staged.repartition(BUCKET_COL).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COL).parquet(self.path))
        for row in empty.toLocalIterator():
            # One small write per emptied bucket: at most ``buckets`` of them.
            (self.spark.createDataFrame([], staged.drop(BUCKET_COL).schema)
             .write.mode("overwrite").parquet(f"{self.path}/{BUCKET_COL}={row[BUCKET_COL]}"))

    def upsert(self, changes: DataFrame) -> dict[str, int]:
        """Rows of ``changes`` (one per key) replace the stored row with the
        same key, every column taken as given; new keys are inserted.
        Only buckets holding a changed key are rewritten."""
        keys = list(self.key)
        cols = self.read().columns
        ch = changes.select(*cols).withColumn(BUCKET_COL, bucket_of(keys, self.buckets))
        ch = cut_lineage(ch)
        touched = ch.select(BUCKET_COL).distinct()
        current = self._raw().join(F.broadcast(touched), BUCKET_COL, "left_semi")
        matched = current.join(ch.select(*keys), keys, "left_semi")
        n_updated = matched.count()
        n_changes = ch.count()
        kept = current.join(ch.select(*keys), keys, "left_anti")
        new_content = kept.select(*cols).unionByName(ch.select(*cols))
        self._replace_buckets(new_content, touched)
        return {"inserted": n_changes - n_updated, "updated": n_updated, "deleted": 0}

    def delete_where_not_in(self, live: DataFrame) -> dict[str, int]:
        """Delete stored rows whose key has no row in ``live``."""
        keys = list(self.key)
        live_keys = live.select(*keys).dropna().distinct()
        doomed = cut_lineage(self._raw().join(live_keys, keys, "left_anti").select(*keys, BUCKET_COL))
        n = doomed.count()
        if n == 0:
            return {"inserted": 0, "updated": 0, "deleted": 0}
        touched = doomed.select(BUCKET_COL).distinct()
        cols = self.read().columns
        current = self._raw().join(F.broadcast(touched), BUCKET_COL, "left_semi")
        kept = current.join(doomed.select(*keys), keys, "left_anti").select(*cols)
        self._replace_buckets(kept, touched)
        return {"inserted": 0, "updated": 0, "deleted": n}

    def insert_missing_keys(self, source: DataFrame, fill: Mapping[str, object] | None = None) -> dict[str, int]:
        """Append rows for keys of ``source`` that the table lacks."""
        keys = list(self.key)
        stored = self.read()
        new_rows = insert_missing(stored.limit(0), source.join(stored.select(*keys), keys, "left_anti"),
                                  keys[0], fill)
        new_rows = cut_lineage(new_rows)
        n = new_rows.count()
        if n:
            (new_rows.withColumn(BUCKET_COL, bucket_of(keys, self.buckets))
             .repartition(BUCKET_COL).write.mode("append").partitionBy(BUCKET_COL).parquet(self.path))
        return {"inserted": n, "updated": 0, "deleted": 0}
