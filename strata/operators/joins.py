"""Join patterns: dimension chains, calendar bounds, existence flags,
anti joins and keyed updates.

Catalyst chooses the physical join. Dimension sides that are known to be
small by construction (one row per calendar period, one parameter row) are
hinted for broadcast; everything else is left to the planner and AQE, which
also splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_bounds(calendar: DataFrame, keys: Sequence[str] = ("year", "location", "period"),
                    start_kind: str = "SS", end_kind: str = "RP") -> DataFrame:
    """One row per period having both a start ('SS') and a whole-period ('RP')
    calendar row: period_start from the first, period_end from the second.
    Exact repeated calendar rows count once."""
    keys = list(keys)
    ss = (calendar.filter(F.col("kind") == start_kind)
          .groupBy(*keys).agg(F.min("start_date").alias("period_start")))
    rp = (calendar.filter(F.col("kind") == end_kind)
          .groupBy(*keys).agg(F.max("end_date").alias("period_end")))
    return ss.join(rp, keys, "inner")


def current_org_name(name: Column, expiry: Column, sentinel) -> Column:
    """An organisation keeps its code when expired but its name is only shown
    while its expiry date is the open-ended sentinel."""
    return F.when(expiry == F.lit(sentinel), name)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, all columns kept.

    Uses ``max_by`` over a struct of the row: an aggregate, so a hot key is
    reduced by partial aggregation on every mapper instead of being sorted in
    one task as a window would.
    """
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordkey = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordkey).alias("__row"))
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols])


def join_entitlements(users: DataFrame, group_col: str, rules: DataFrame, items: DataFrame,
                      item_key: str = "name", batch_rules: int = 10_000) -> DataFrame:
    """Every user row joined with the items of every rule whose regular
    expression occurs in its group text (case-sensitive, unanchored).

    ``rules`` carries (rule_no, pattern, ``item_key``). The regex test runs
    once per distinct group text, not per user row, so a group shared by a
    third of the users costs one test. Rules are broadcast in hash-assigned
    batches of about ``batch_rules`` / 2 (each batch a bounded nested-loop join against the
    distinct groups); the matches come back to the users by an equi-join on
    the group text. Output: the user columns, rule_no and the item columns,
    one row per (user row, rule, item)."""
    groups = users.select(F.col(group_col).alias("_group")).filter(F.col("_group").isNotNull()).distinct()
    n_rules = rules.count()
    # Hash-assigned batches, twice as many as needed, so that each batch
    # stays near half of ``batch_rules`` and well inside it.
    n_batches = max(1, 2 * -(-n_rules // batch_rules)) if n_rules > batch_rules else 1
    keyed = rules.select("rule_no", "pattern", item_key).withColumn(
        "_batch", F.pmod(F.xxhash64("rule_no", "pattern"), F.lit(n_batches)))
    matches = None
    for b in range(n_batches):
        batch = keyed.filter(F.col("_batch") == b).drop("_batch")
        hit = groups.join(F.broadcast(batch), F.regexp_like(F.col("_group"), F.col("pattern")))
        matches = hit if matches is None else matches.unionByName(hit)
    granted = matches.select("_group", "rule_no", item_key).join(items, item_key)
    return users.join(granted, users[group_col] == granted["_group"]).drop("_group")


def resolve_references(df: DataFrame, id_col: str, refs_col: str, dim: DataFrame, dim_key: str,
                       no_col: str = "ref_no") -> DataFrame:
    """One row per (``id_col``, known reference): the array ``refs_col``
    exploded, references absent from ``dim`` dropped, repeats kept at their
    first position, and the rest numbered from 1 in array order. Carries
    the matching ``dim`` columns (one ``dim`` row per key)."""
    from pyspark.sql.window import Window

    refs = df.select(id_col, F.posexplode(refs_col).alias("_pos", "_ref"))
    known = refs.join(dim.select(F.col(dim_key).alias("_ref")).distinct(), "_ref")
    first = known.groupBy(id_col, "_ref").agg(F.min("_pos").alias("_pos"))
    numbered = first.withColumn(no_col, F.row_number().over(Window.partitionBy(id_col).orderBy("_pos")))
    one = dim.dropDuplicates([dim_key])
    return numbered.join(one, numbered["_ref"] == one[dim_key]).drop("_ref", "_pos")


def remap_ids(df: DataFrame, col: str, crosswalk: DataFrame, src_owner: str, dst_owner: str,
              src_key: str = "src", dst_key: str = "dst", out: str | None = None) -> DataFrame:
    """``col`` moved to another owner: ``src_owner`` replaced by
    ``dst_owner``, and the text after the first '/' translated through
    ``crosswalk`` (src_key -> dst_key). ``out`` (default ``col``) is NULL
    where the crosswalk has no entry; ``<out>_mapped`` says whether it had.
    A crosswalk key listed twice keeps its smallest target."""
    out = out or col
    moved = F.replace(F.col(col), F.lit(src_owner), F.lit(dst_owner))
    cut = F.instr(moved, "/")
    keyed = df.withColumn("_moved", moved).withColumn(
        "_suffix", F.when(cut > 0, F.expr("substring(_moved, instr(_moved, '/') + 1)")))
    walk = crosswalk.groupBy(F.col(src_key).alias("_suffix")).agg(F.min(dst_key).alias("_dst"))
    joined = keyed.join(walk, "_suffix", "left")
    head = F.expr("substring(_moved, 1, instr(_moved, '/'))")
    return (joined.withColumn(out, F.when(F.col("_dst").isNotNull(), F.concat(head, F.col("_dst"))))
            .withColumn(f"{out}_mapped", F.col("_dst").isNotNull())
            .drop("_moved", "_suffix", "_dst"))


def sync_plan(source: DataFrame, target: DataFrame, key: str | Sequence[str], action: str = "action") -> DataFrame:
    """Each source row labelled 'update' when its key exists in ``target``
    and 'create' otherwise. Nothing is ever planned for deletion."""
    keys = [key] if isinstance(key, str) else list(key)
    present = target.select(*keys).distinct().withColumn("_present", F.lit(True))
    return (source.join(present, keys, "left")
            .withColumn(action, F.when(F.col("_present"), "update").otherwise("create")).drop("_present"))
