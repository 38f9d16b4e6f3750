"""Exact, repeatable fractional splits without a global sort.

Records are ordered by a hash of their key. Rather than sorting everything
into one ordered sequence, the job counts records per hash bucket (the first
four hex digits, at most 65,536 small counts), finds the bucket where the
cut falls, and ranks only the records of that one bucket. The result is the
same as ranking the whole set, and no task sees more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_DIGITS = 4


def round_half_even_fraction(n: int, num: int, den: int) -> int:
    """round-half-even(n * num / den) in exact integer arithmetic."""
    q, r = divmod(n * num, den)
    if 2 * r > den or (2 * r == den and q % 2 == 1):
        q += 1
    return q


def hash_order_key(key: Column, salt: str = "0:") -> Column:
    """Lower-case hex MD5 of ``salt`` + key, the split's ordering key. A NULL
    key counts as empty."""
    return F.md5(F.concat(F.lit(salt), F.coalesce(key, F.lit(""))))


def exact_head_split(df: DataFrame, key: str, num: int = 4, den: int = 5,
                     head: str = "train", tail: str = "validation", salt: str = "0:") -> DataFrame:
    """``df`` with ``split``: the first round-half-even(n * num / den) rows
    in order of (MD5 of salt + key, key) are ``head``, the rest ``tail``.

    Depends only on the rows, not on file order or partitioning."""
    h = hash_order_key(F.col(key), salt)
    keyed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS))
    counts = sorted((r["_b"], r["count"]) for r in keyed.groupBy("_b").count().collect())
    n = sum(c for _, c in counts)
    k = round_half_even_fraction(n, num, den)
    cut_bucket, need, seen = None, 0, 0
    for b, c in counts:
        if seen + c >= k:
            cut_bucket, need = b, k - seen
            break
        seen += c
    if cut_bucket is None:
        return keyed.withColumn("split", F.lit(head)).drop("_h", "_b")
    outside = keyed.filter(F.col("_b") != cut_bucket).withColumn(
        "split", F.when(F.col("_b") < cut_bucket, F.lit(head)).otherwise(F.lit(tail)))
    rank = F.row_number().over(Window.orderBy("_h", key))
    inside = keyed.filter(F.col("_b") == cut_bucket).withColumn(
        "split", F.when(rank <= need, F.lit(head)).otherwise(F.lit(tail)))
    return outside.unionByName(inside).drop("_h", "_b")
