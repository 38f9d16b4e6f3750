"""From raw documents to training sequences, in five stages.

Poor and toxic documents go first, then exact and near copies; what is left is
tokenized and packed. Every stage reads what the one before it wrote. The first
gives each row a ``row_key`` of its own, by which the later ones drop rows, so
rows that repeat an id or have none are judged like all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_dedup import duplicate_groups
from strata.llm.packing import pack_documents
from strata.llm.quality import good_documents
from strata.llm.simhash import near_duplicates
from strata.llm.tokens import tokenizer_file
from strata.llm.toxicity import learn_toxicity, score_toxicity
from strata.session import scratch_path
from strata.sources.tables import scan_table


def place() -> Column:
    """Of equal documents the first by this stays: the smallest id, rows without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not among those rejected."""
    return docs.join(rejected.select("row_key"), "row_key", "left_anti").select(*docs.columns)


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's key in place of its id."""
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds likelier poor than good,
    and give the rows that stay their keys."""
    good = good_documents(docs, scan_table(spark, tables_dir, "labels"))
    return good.withColumn("row_key", F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity of at least 0.3. The model is fitted on
    the labelled documents of the whole table, whatever earlier stages kept."""
    model = learn_toxicity(scan_table(spark, tables_dir, "documents"), scan_table(spark, tables_dir, "labels"))
    return without(docs, score_toxicity(by_row(docs), model).where("score >= 0.3").withColumnRenamed("doc_id", "row_key"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts keep one, with the smallest id."""
    groups = duplicate_groups(docs.select(place().alias("doc_id"), "text"))
    return without(docs, groups.where("doc_id > keep_id").select("doc_id.row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep one, with the smallest id."""
    near = near_duplicates(by_row(docs), shingle_words=3, max_bits=2).withColumnRenamed("doc_id", "row_key")
    firsts = (near.join(docs.select("row_key", place().alias("place")), "row_key")
              .groupBy("component_id").agg(F.min("place").alias("first")).select("first.row_key"))
    return without(docs, near.join(firsts, "row_key", "left_anti"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = scan_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = scratch_path(spark, f"stage{number}")
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
