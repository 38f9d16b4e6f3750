"""Mixing sources to target weights.

Every source gets a target number of words. To reach it without sorting, each
document has a fixed random number. A histogram of the words by source and range
of numbers shows which ranges the source's target covers in full; only the range
at its edge is looked at again, in finer ranges, until it holds one document. What
lies below the edge is taken once more than the rest. Only histograms are
shuffled, so a source that holds most documents costs no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.frames import if_small, shuffle_width
from strata.session import cut_lineage
from strata.sources.tables import scan_table

#: Documents are spread over 2 ** 60 numbers, looked at in ranges of a 32,768th each time.
NUMBER_BITS, STEP_BITS = 60, 15


def word_count(column: str) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(source, weight) of every row of ``sources``, which holds each source once.

    The sources take the weights in turn, in the order of their code points, NULL
    last. They are numbered within ranges, so no task gets them all.
    """
    spark, last = sources.sparkSession, F.col("source").isNull()
    ranges = cut_lineage(sources.select("source").repartitionByRange(shuffle_width(spark), last, "source"))
    placed = ranges.withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    starts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(last, "source")) - 1
    turn = F.pmod(F.col("start") + F.col("place"), F.lit(len(weights))).cast("int")
    return (placed.withColumn("place", place).join(F.broadcast(starts), "part")
            .select("source", F.array(*[F.lit(float(w)) for w in weights])[turn].alias("weight")))


def source_targets(sources: DataFrame, share: float, most_copies: int) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight).

    The targets sum up to ``share`` times all sizes and are in proportion to the
    weights, but none is above ``most_copies`` times its source's size: what is
    over goes to the others by weight, until none is above. Sources without a
    weight get nothing.
    """
    weight, limit = F.coalesce("weight", F.lit(0.0)), F.col("source_size") * float(most_copies)
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # each time, more sources are at their limit
        over = weight * level >= limit
        now = sources.agg(F.count_if(over), F.sum(F.when(over, limit)), F.sum(F.when(~over, weight))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (total - (now[1] or 0.0)) / now[2]
    return sources.withColumn("target", F.least(limit, weight * level))


def budget_edges(numbered: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where the documents of each source, in the order of their numbers, use up
    its budget: (source, begin, width, rest, words). Numbers below ``begin`` fit
    in; of the ``words`` in the ``width`` numbers from there on, ``rest`` do.

    ``numbered`` has source, size and number, ``budgets`` source and rest, which
    is below the source's size. Ranges at an edge are refined until all their
    documents have one number. Sources without words have no edge.
    """
    edges = budgets.select("source", F.lit(0).cast("long").alias("begin"), "rest")
    for left in range(NUMBER_BITS - STEP_BITS, -1, -STEP_BITS):
        edge = if_small(edges.select(F.col("source").alias("of"), "begin", "rest"))
        at_edge = F.shiftright(F.col("number") - F.col("begin"), left + STEP_BITS) == 0
        histogram = (numbered.join(edge, F.col("source").eqNullSafe(F.col("of")) & at_edge)
                     .groupBy("source", "begin", "rest", F.shiftright(F.col("number") - F.col("begin"), left).alias("range"))
                     .agg(F.sum("size").alias("words"), F.min("number").alias("low"), F.max("number").alias("high")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        edges = cut_lineage(histogram.withColumn("upto", upto).where("upto > rest AND upto - words <= rest").select(
            "source", (F.col("begin") + F.shiftleft("range", left)).alias("begin"), F.lit(1 << left).alias("width"),
            (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "words", (F.col("low") == F.col("high")).alias("single")))
        if edges.where("NOT single").isEmpty():
            break
    return edges.drop("single")


def mix_sources(docs: DataFrame, weights: DataFrame | Sequence[float], share: float = 1.0, most_copies: int = 2,
                seed: int = 11) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row of ``docs``: the
    words it has, those of its source, the source's target, and how many words
    the mix takes from the row, repeats counted.

    ``weights`` is a table (source, weight) or a list that sources take in turn.
    All rows of a source are taken equally often, and those with small numbers
    once more; the document at the edge is cut, so the source's words sum up to its
    target, less at most a word for each row at the edge. The numbers come from
    id, text and ``seed``: reruns agree, and rows that repeat both are treated
    alike. NULL texts have no words, NULL is a source of its own, other columns
    are ignored, and no rows give no rows.
    """
    number = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 64 - NUMBER_BITS)
    numbered = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size"), number.alias("number")))
    sources = cut_lineage(numbered.groupBy("source").agg(F.sum("size").alias("source_size")))
    if not isinstance(weights, DataFrame):
        weights = weights_in_turn(sources, weights)
    named = weights.select(F.col("source").alias("of"), "weight")
    weighted = sources.join(named, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    planned = source_targets(cut_lineage(weighted), share, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    planned = cut_lineage(planned.withColumn("whole", whole)
                          .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    edges = budget_edges(numbered, planned).withColumnRenamed("source", "edge_of").drop("target")
    plan = (planned.drop("rest", "weight").join(edges, F.col("source").eqNullSafe(F.col("edge_of")), "left")
            .withColumnRenamed("source", "of").drop("edge_of"))
    once_more = (F.when(F.col("number") < F.col("begin"), F.col("size"))
                 .when(F.col("number") < F.col("begin") + F.col("width"), F.floor(F.col("size") * (F.col("rest") / F.col("words"))))
                 .otherwise(0))
    return (numbered.join(if_small(cut_lineage(plan)), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("whole") + once_more).alias("taken")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the ``documents`` table to one and a half times its words, its sources
    weighing 3, 1 and 2 in turn and no document taken more than twice."""
    return mix_sources(scan_table(spark, tables_dir, "documents"), (3, 1, 2), share=1.5, most_copies=2)
