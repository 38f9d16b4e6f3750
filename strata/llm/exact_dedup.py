"""Exact duplicates by progressive refinement.

Texts can only be equal if they have the same length; of those, only if their
beginnings hash alike; of those, only if the whole texts do. One scan groups
texts by length and prefix hash. Only groups left with several members are read
in full and hashed as a whole, and only narrow rows are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import whole_text
from strata.session import cut_lineage
from strata.sources.tables import scan_table

#: Surviving groups are made known to the scan by one of so many bits. That bounds what is broadcast to 4 MB, and
#: texts are spared the full hash as long as there are fewer groups than bits.
MARKS = 1 << 25


def normalised(column: str) -> Column:
    """The text with every run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(whole_text(column), r"[\x20\x09-\x0D]+", " ")


def outlined(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """``docs`` as ``doc_id`` and normalised text ``t``, with ``shared``: whether
    another text may have the same length and beginning."""
    outline = {"length": F.octet_length("t"), "prefix": F.xxhash64(F.substring("t", 1, prefix_chars))}
    mark = 1 + F.pmod(F.xxhash64("length", "prefix"), F.lit(MARKS))
    bucket, place = F.bitmap_bucket_number(mark).alias("bucket"), F.bitmap_bit_position(mark)
    texts = docs.select("doc_id", normalised("text").alias("t")).withColumns(outline)
    marks = (texts.groupBy("length", "prefix").count().where("count > 1")
             .select(bucket, place.alias("place")).groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.select("doc_id", "t", bucket, place.alias("place")).join(F.broadcast(marks), "bucket", "left")
            .select("doc_id", "t", F.coalesce(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1, F.lit(False)).alias("shared")))


def duplicate_groups(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """(doc_id, keep_id, group_size, text_sha256) of all documents whose
    normalised text occurs more than once; ``keep_id`` is the smallest id of
    the group. Ids can be of any type that has an order.

    Rows without an id count towards the size of their group. Rows that repeat
    an id are members of their group each. No duplicates give no rows.
    """
    survivors = outlined(docs, prefix_chars).where("shared")
    hashed = cut_lineage(survivors.select("doc_id", F.sha2("t", 256).alias("text_sha256")))
    groups = cut_lineage(hashed.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                         .where("group_size > 1"))  # stored, so that the join can split a large group
    return hashed.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")


def mark_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Exactly one row of each group of equal texts is ``kept``: one with the
    smallest id, ``keep_id``. Rows without an id are kept only if no row of their
    group has one; ``keep_id`` is NULL then. Further columns are ignored, and an
    empty table gives no rows.
    """
    hashed = cut_lineage(outlined(docs, prefix_chars).select("doc_id", F.sha2("t", 256).alias("text_sha256"), "shared",
                                                             F.monotonically_increasing_id().alias("row")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = cut_lineage(hashed.where("shared").groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size"))
                         .where("group_size > 1"))  # stored, so that the join can split a large group
    alone = F.col("group_size").isNull()
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say for each row of ``documents`` which row of its equal texts stays."""
    return mark_duplicates(scan_table(spark, tables_dir, "documents"))
