"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_text(column: str) -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def shuffle_width(spark: SparkSession) -> int:
    """The number of partitions the session shuffles into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: a fixed, even
    split of a table that does not depend on its order or partitioning."""
    return F.crc32(F.col(column).cast("string")) % divisor


def one_file_per_task(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of stored files, dealt out so that each is read by a task of its own."""
    return spark.createDataFrame(rows, schema).repartition(max(1, len(rows)))


def among_smallest(order: Column, rows: int, total: int) -> Column:
    """A filter that of ``total`` rows lets through those with the ``rows``
    smallest hashes ``order``, and about a fifth more. What passes has the same size
    however many tasks read the table, unlike a sort with a limit, for which each
    task sends that many rows."""
    return order < min((1 << 63) - 1, int((1 << 64) * 1.2 * rows / max(1, total)) - (1 << 63))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    max_chars: int, seed: int = 7) -> list[tuple[str, object]]:
    """At most ``per_class`` (text, label) pairs of each label value, for
    fitting a model in the Spark driver.

    The ids with the smallest hash values are taken, so the sample is random
    and repeatable. Texts of over ``max_chars`` characters and NULLs are left
    out of the sample, which bounds its size whatever the corpus holds.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id", F.lit(seed))
    chosen = []
    for value, total in sorted(tuple(r) for r in known.groupBy("label").count().collect()):
        some = known.where((F.col("label") == value) & among_smallest(order, per_class, total)).withColumn("order", order).collect()
        chosen += [(r.doc_id, r.label) for r in sorted(some, key=lambda r: (r.order, r.doc_id))[:per_class]]
    if not chosen:
        return []
    wanted = F.broadcast(spark.createDataFrame(chosen, known.schema).dropDuplicates(["doc_id"]))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(wanted, "doc_id").select("doc_id", "text", "label").collect())
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]


def if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, or else
    as it is, for a join that shuffles. For stored tables with narrow rows."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
