"""Jobs over the keyed song catalogue and its change log.

The change log is the largest table and one song draws about a tenth of it,
so every job here is written to keep that song from landing in one task:

* repeated deliveries are removed by ``change_id`` (uniformly spread);
* counters and "latest value" results are hash aggregates with map-side
  partial aggregation (``count``, ``max`` of ``struct(order, value)``);
* ordered state per song (is the key present when this change arrives?)
  is a bucketed segmented scan from :mod:`strata.operators.sequence`,
  never a window over all changes of one song.

Changes apply in order of ``received_at`` then ``change_id``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sequence import ordered_position, running_latest
from strata.plans.records import current_person
from strata.session import scratch_path, use_utc
from strata.sources.tables import scan_table, stream_table

CATALOGUE_COLUMNS = ["song_id", "title", "description", "file_path", "owner", "likes",
                     "created_at", "updated_at"]
REQUIRED_FIELDS = ["title", "file_path", "owner"]
MUTATING_OPS = ["create", "update", "delete"]


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, base_dir, name)


def distinct_changes(changes: DataFrame, ops: list[str] | None = None) -> DataFrame:
    """One row per ``change_id`` (redeliveries are exact copies), optionally
    only the given ops. The op filter runs before the de-duplication so it
    reaches the Parquet scan."""
    if ops is not None:
        changes = changes.filter(F.col("op").isin(ops))
    return changes.dropDuplicates(["change_id"])


def change_order(prefix: Column | None = None) -> Column:
    parts = [F.col("received_at"), F.col("change_id")]
    return F.struct(*([prefix.alias("src")] if prefix is not None else []), *parts)


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def missing_fields(fields: list[str] = REQUIRED_FIELDS) -> Column:
    """Names of the fields that are NULL or empty, in the given order."""
    return F.array_compact(F.array(*[F.when(~_present(f), F.lit(f)) for f in fields]))


def latest_of(cond: Column, value: Column, order: Column) -> Column:
    """Aggregate: ``value`` of the latest row in ``order`` where ``cond`` holds
    (NULL values count)."""
    return F.max(F.when(cond, F.struct(order.alias("o"), value.alias("v"))))["v"]


def put_items(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace or add one item per created song: the last create wins."""
    creates = distinct_changes(changes, ["create"])
    o = change_order()
    items = (creates.groupBy("song_id")
             .agg(F.max_by(F.struct("title", "description", "file_path", "owner", "changed_at"), o).alias("c"))
             .select("song_id", "c.title", "c.description", "c.file_path", "c.owner",
                     F.lit(0).cast("int").alias("likes"),
                     F.col("c.changed_at").alias("created_at"), F.col("c.changed_at").alias("updated_at")))
    return catalogue.select(*CATALOGUE_COLUMNS).join(items.select("song_id"), "song_id", "left_anti") \
        .unionByName(items)


def put_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue after inserting every created song (replacing same keys)."""
    return put_items(_t(spark, base_dir, "song_catalog"), _t(spark, base_dir, "song_changes"))


def patch_items(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Set each patched attribute to its last non-NULL value; patches of
    unknown keys create nothing."""
    patches = distinct_changes(changes, ["update"])
    o = change_order()
    agg = patches.groupBy("song_id").agg(
        *[latest_of(F.col(c).isNotNull(), F.col(c), o).alias(f"p_{c}") for c in ("title", "description", "file_path")],
        latest_of(F.lit(True), F.col("changed_at"), o).alias("p_updated_at"))
    cat = catalogue.select(*CATALOGUE_COLUMNS)
    out = cat.join(agg, "song_id", "left")
    return out.select("song_id",
                      *[F.coalesce(f"p_{c}", c).alias(c) for c in ("title", "description", "file_path")],
                      "owner", "likes", "created_at",
                      F.coalesce("p_updated_at", "updated_at").alias("updated_at"))


def patch_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole catalogue after applying the partial updates."""
    return patch_items(_t(spark, base_dir, "song_catalog"), _t(spark, base_dir, "song_changes"))


def delete_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue without the songs named by delete changes."""
    deletes = _t(spark, base_dir, "song_changes").filter(F.col("op") == "delete").select("song_id").distinct()
    return _t(spark, base_dir, "song_catalog").select(*CATALOGUE_COLUMNS).join(deletes, "song_id", "left_anti")


def get_items(catalogue: DataFrame, keys: DataFrame, attrs: list[str]) -> DataFrame:
    """Batch get: one row per requested key, attributes NULL on a miss."""
    return keys.join(catalogue.select("song_id", *attrs), "song_id", "left")


def get_songs_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, owner and likes for every song that received a like."""
    keys = _t(spark, base_dir, "song_changes").filter(F.col("op") == "like").select("song_id").distinct()
    return get_items(_t(spark, base_dir, "song_catalog"), keys, ["title", "owner", "likes"])


def songs_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """All songs of each owner who also liked something, numbered in
    song_id order (a partition-key query with sort-key order)."""
    requests = _t(spark, base_dir, "song_changes").filter(F.col("op") == "like") \
        .select(F.col("actor").alias("owner")).distinct()
    songs = _t(spark, base_dir, "song_catalog").select("owner", "song_id", "title") \
        .join(requests, "owner", "left_semi")
    numbered = ordered_position(songs, ["owner"], "song_id", F.shiftright("song_id", 12))
    return numbered.select("owner", "position", "song_id", "title")


def page_after_cursor(df: DataFrame, key: str, page_size: int) -> DataFrame:
    """Keyset pages of ``page_size`` rows in ``key`` order: page n+1 starts
    strictly after the last key of page n. The positions come from one
    distributed numbering, so all pages are produced in a single pass."""
    numbered = ordered_position(df, [], key, F.shiftright(key, 12), out="_rank")
    return numbered.select(
        (F.floor((F.col("_rank") - 1) / page_size) + 1).cast("int").alias("page_no"),
        (((F.col("_rank") - 1) % page_size) + 1).cast("int").alias("position"),
        key)


def page_songs_after_cursor(spark: SparkSession, base_dir: str, min_likes: int = 1,
                            page_size: int = 1000) -> DataFrame:
    """Pages of songs with at least ``min_likes`` likes."""
    kept = _t(spark, base_dir, "song_catalog").filter(F.col("likes") >= min_likes).select("song_id")
    return page_after_cursor(kept, "song_id", page_size)


def song_sync_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create or update per changed song in the target; never delete."""
    src = _t(spark, base_dir, "song_changes").filter(F.col("op").isin("create", "update")) \
        .select("song_id").distinct()
    target = _t(spark, base_dir, "song_catalog").select("song_id", F.lit(True).alias("_in_target"))
    return src.join(target, "song_id", "left").select(
        "song_id", F.when(F.col("_in_target"), F.lit("update")).otherwise(F.lit("create")).alias("action"))


def required_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates lacking a required field, with the names of what is missing."""
    creates = distinct_changes(_t(spark, base_dir, "song_changes"), ["create"])
    return (creates.select("change_id", "song_id", missing_fields().alias("missing"))
            .filter(F.size("missing") > 0))


def distinct_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_changes(_t(spark, base_dir, "song_changes"), ["like"])


def count_song_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue likes plus counted like events, per catalogue song.

    The count is partially aggregated on every mapper, so the hot song
    costs one partial row per task before the shuffle."""
    counts = distinct_likes(spark, base_dir).groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    cat = _t(spark, base_dir, "song_catalog").select("song_id", "likes")
    return cat.join(counts, "song_id", "left").select(
        "song_id", (F.col("likes").cast("bigint") + F.coalesce("n", F.lit(0))).alias("likes"))


def hourly_like_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likes per song and UTC hour."""
    return (distinct_likes(spark, base_dir)
            .groupBy("song_id", F.date_trunc("hour", "changed_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("likes")))


def approx_distinct_likers(spark: SparkSession, base_dir: str, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct likers per song and UTC day, with 2 to
    the power of ``precision`` registers.

    Sketches merge map-side, so a song with millions of likers costs one
    sketch per task; the sketch of a song with few likers holds just these."""
    return (distinct_likes(spark, base_dir)
            .groupBy("song_id", F.to_date("changed_at").alias("like_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor", precision)).alias("likers")))


def single_table_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students and songs as tagged items of one keyed table."""
    people = current_person(spark, base_dir).select(
        F.concat(F.lit("PERSON#"), "student_id").alias("pk"), F.lit("PROFILE").alias("sk"),
        F.lit("PERSON").alias("entity"), F.col("given_name").alias("name"), "email",
        F.lit(None).cast("string").alias("owner"))
    songs = _t(spark, base_dir, "song_catalog").select(
        F.concat(F.lit("SONG#"), F.col("song_id").cast("string")).alias("pk"), F.lit("META").alias("sk"),
        F.lit("SONG").alias("entity"), F.col("title").alias("name"),
        F.lit(None).cast("string").alias("email"), "owner")
    return people.unionByName(songs)


# Conditional mutations ------------------------------------------------------

def _scan_bucket() -> Column:
    """Hour of arrival; catalogue rows (no arrival) sort into the first bucket."""
    return F.coalesce(F.date_trunc("hour", "received_at"), F.lit(dt.datetime(1, 1, 1)))


def evaluate_mutations(catalogue: DataFrame, changes: DataFrame, ops: Sequence[str] = MUTATING_OPS) -> DataFrame:
    """Decide, for every change of the kinds ``ops``, whether it is accepted.

    A key's presence when a change arrives depends only on the latest
    earlier "presence-setting" event: a valid create leaves the key present
    (it is either added or it already was), a delete leaves it absent. The
    catalogue row itself is the first such event. So acceptance is one
    running-latest scan, no per-song replay loop.

    Returns catalogue rows (``src`` 0) and change rows (``src`` 1) with
    ``accepted`` and, for rejected changes, ``reason``. If ``ops`` includes
    likes, ``_life`` is the place of the latest earlier delete of the song, which
    tells likes before a delete from those after it.
    """
    ch = distinct_changes(changes, list(ops)).select(
        F.lit(1).alias("src"), "change_id", "song_id", "op", "title", "description", "file_path", "owner",
        F.lit(None).cast("int").alias("likes"), F.col("changed_at").alias("created_at"),
        F.col("changed_at").alias("updated_at"), "received_at")
    cat = catalogue.select(
        F.lit(0).alias("src"), F.lit(None).cast("long").alias("change_id"), "song_id",
        F.lit(None).cast("string").alias("op"), "title", "description", "file_path", "owner", "likes",
        "created_at", "updated_at", F.lit(None).cast("timestamp").alias("received_at"))
    rows = cat.unionByName(ch)
    valid_create = (F.col("op") == "create") & _present("title") & _present("file_path") & _present("owner")
    sets = (F.when(F.col("src") == 0, F.lit(True)).when(valid_create, F.lit(True))
            .when(F.col("op") == "delete", F.lit(False)))
    rows = rows.withColumn("_sets", sets)
    order = change_order(F.col("src"))
    latest = {"_present_before": (F.col("_sets").isNotNull(), F.col("_sets"))}
    if "like" in ops:
        latest["_life"] = (F.col("op") == "delete", order)
    scanned = running_latest(rows, ["song_id"], order, _scan_bucket(), latest)
    before = F.coalesce(F.col("_present_before"), F.lit(False))
    accepted = (F.when(F.col("src") == 0, F.lit(True))
                .when(F.col("op") == "create", valid_create & ~before)
                .otherwise(before))
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when((F.col("op") == "create") & ~valid_create, F.lit("missing required field"))
              .when(F.col("op") == "create", F.lit("key exists"))
              .otherwise(F.lit("key absent")))
    return scanned.withColumn("accepted", accepted).withColumn("reason", reason).drop("_present_before")


def _item_candidates(order: Column) -> dict[str, tuple[Column, Column]]:
    """Per catalogue attribute: which accepted rows set it, and to what.

    The catalogue row and an accepted create set every attribute (a create
    starts a new life of the key with likes 0); an update sets only its
    non-NULL fields and the update stamp; deletes set nothing."""
    base = (F.col("src") == 0) | (F.col("op") == "create")
    upd = F.col("op") == "update"
    out = {}
    for c in ("title", "description", "file_path"):
        out[c] = (base | (upd & F.col(c).isNotNull()), F.col(c))
    out["owner"] = (base, F.col("owner"))
    out["likes"] = (base, F.when(F.col("src") == 0, F.col("likes")).otherwise(F.lit(0)))
    out["created_at"] = (base, F.col("created_at"))
    out["updated_at"] = (base | upd, F.col("updated_at"))
    return out


def final_catalogue(evaluated: DataFrame) -> DataFrame:
    """The catalogue after all accepted changes: one aggregate per song."""
    o = change_order(F.col("src"))
    acc = evaluated.filter("accepted")
    cands = _item_candidates(o)
    agg = acc.groupBy("song_id").agg(
        latest_of(F.col("_sets").isNotNull(), F.col("_sets"), o).alias("_present"),
        *[latest_of(cond, val, o).alias(n) for n, (cond, val) in cands.items()])
    return agg.filter("_present").select(*CATALOGUE_COLUMNS)


def items_after(evaluated: DataFrame) -> DataFrame:
    """Every song of ``evaluated`` after its accepted changes: the catalogue's
    columns, whether it is ``present``, and whether any change was accepted.

    A like adds one to the song's likes and sets its update stamp. Likes are
    counted between two deletes of a song, and the count after the last one is
    its own, so a song that was deleted and created again starts at 0."""
    o, liked = change_order(F.col("src")), F.col("op") == "like"
    rows = evaluated.filter("accepted")
    if "_life" not in rows.columns:
        rows = rows.withColumn("_life", F.lit(0))
    cands = _item_candidates(o)
    cands["updated_at"] = (cands["updated_at"][0] | liked, F.col("updated_at"))
    lives = rows.groupBy("song_id", "_life").agg(
        latest_of(F.col("_sets").isNotNull(), F.col("_sets"), o).alias("present"),
        *[latest_of(cond, val, o).alias(n) for n, (cond, val) in cands.items()],
        F.count_if(liked).alias("liked"), F.count_if(F.col("src") == 1).alias("n"))
    last = F.max(F.struct("_life", "present", "liked", *CATALOGUE_COLUMNS[1:])).alias("i")
    return lives.groupBy("song_id").agg(last, (F.sum("n") > 0).alias("changed")).select(
        "song_id", *[(F.col("i.likes") + F.col("i.liked")).cast("int").alias(c) if c == "likes" else f"i.{c}"
                     for c in CATALOGUE_COLUMNS[1:]], "i.present", "changed")


def apply_mutations(catalogue: DataFrame, changes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Apply conditional mutations and write a new snapshot and the rejected
    changes under ``out_dir`` (a new folder; the input is never
    overwritten). Returns (snapshot, rejected) read back from it."""
    spark = catalogue.sparkSession
    cat = catalogue.select(*CATALOGUE_COLUMNS)
    evaluated = evaluate_mutations(cat, changes)
    snapshot = final_catalogue(evaluated)
    rejected = evaluated.filter(~F.col("accepted")).select("change_id", "song_id", "op", "reason")
    snap_path, rej_path = os.path.join(out_dir, "catalogue"), os.path.join(out_dir, "rejected")
    snapshot.write.mode("errorifexists").parquet(snap_path)
    rejected.write.mode("errorifexists").parquet(rej_path)
    return spark.read.parquet(snap_path), spark.read.parquet(rej_path)


def apply_song_mutations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final catalogue after conditional creates, updates and deletes."""
    out_dir = out_dir or scratch_path(spark, "song-snapshot")
    snapshot, _ = apply_mutations(_t(spark, base_dir, "song_catalog"), _t(spark, base_dir, "song_changes"),
                                  out_dir)
    return snapshot


def change_images(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """The item image after every accepted change (for a delete, the image
    just before it): a second, inclusive running-latest scan over the
    accepted rows only."""
    cat = catalogue.select(*CATALOGUE_COLUMNS)
    evaluated = evaluate_mutations(cat, changes).filter("accepted")
    o = change_order(F.col("src"))
    cands = {f"img_{n}": v for n, v in _item_candidates(o).items() if n != "created_at"}
    scanned = running_latest(evaluated, ["song_id"], o, _scan_bucket(), cands, inclusive=True)
    return scanned.filter(F.col("src") == 1).select(
        "change_id", "op", "song_id",
        *[F.col(f"img_{c}").alias(c) for c in ("title", "description", "file_path", "owner", "likes", "updated_at")])


def song_change_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Published item images of all accepted changes, produced by the
    streaming job :func:`strata.streaming.songs.run_change_feed`."""
    from strata.streaming.songs import run_change_feed
    out_dir = out_dir or scratch_path(spark, "song-feed")
    return run_change_feed(_t(spark, base_dir, "song_catalog"), stream_table(spark, base_dir, "song_changes"), out_dir)


def maintain_song_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored catalogue after the stream of creates, updates, deletes and
    likes; each batch writes only the songs it changed."""
    from strata.streaming.songs import StoredCatalogue
    stored = StoredCatalogue(spark, out_dir or scratch_path(spark, "song-catalogue"))
    stored.create(_t(spark, base_dir, "song_catalog"))
    stored.follow(stream_table(spark, base_dir, "song_changes"), ops=[*MUTATING_OPS, "like"])
    return stored.read()


# Reference SQL (DuckDB) stating the same results, used by the tests.

_DISTINCT_CHANGES = "(SELECT DISTINCT * FROM song_changes)"

PUT_SONGS_SQL = f"""
WITH c AS (SELECT * FROM {_DISTINCT_CHANGES} WHERE op = 'create'),
last AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY received_at DESC, change_id DESC) AS rn FROM c)
SELECT song_id, title, description, file_path, owner, 0 AS likes, changed_at AS created_at, changed_at AS updated_at
FROM last WHERE rn = 1
UNION ALL
SELECT song_id, title, description, file_path, owner, likes, created_at, updated_at
FROM song_catalog WHERE song_id NOT IN (SELECT song_id FROM c)
"""

PATCH_SONGS_SQL = f"""
WITH u AS (SELECT *, row_number() OVER (ORDER BY received_at, change_id) AS ord
           FROM {_DISTINCT_CHANGES} WHERE op = 'update'),
p AS (SELECT song_id,
             arg_max(title, ord) FILTER (WHERE title IS NOT NULL) AS t,
             arg_max(description, ord) FILTER (WHERE description IS NOT NULL) AS d,
             arg_max(file_path, ord) FILTER (WHERE file_path IS NOT NULL) AS f,
             arg_max(changed_at, ord) AS u
      FROM u GROUP BY song_id)
SELECT c.song_id, coalesce(p.t, c.title), coalesce(p.d, c.description), coalesce(p.f, c.file_path), c.owner,
       c.likes, c.created_at, coalesce(p.u, c.updated_at)
FROM song_catalog c LEFT JOIN p USING (song_id)
"""

DELETE_SONGS_SQL = """
SELECT * FROM song_catalog WHERE song_id NOT IN (SELECT song_id FROM song_changes WHERE op = 'delete')
"""

GET_SONGS_BY_KEY_SQL = """
SELECT k.song_id, c.title, c.owner, c.likes
FROM (SELECT DISTINCT song_id FROM song_changes WHERE op = 'like') k LEFT JOIN song_catalog c USING (song_id)
"""

SONGS_BY_OWNER_SQL = """
SELECT owner, CAST(row_number() OVER (PARTITION BY owner ORDER BY song_id) AS INTEGER) AS position, song_id, title
FROM song_catalog WHERE owner IN (SELECT actor FROM song_changes WHERE op = 'like')
"""

PAGE_SONGS_AFTER_CURSOR_SQL = """
WITH k AS (SELECT song_id, row_number() OVER (ORDER BY song_id) - 1 AS r FROM song_catalog WHERE likes >= 1)
SELECT CAST(r // 1000 + 1 AS INTEGER), CAST(r % 1000 + 1 AS INTEGER), song_id FROM k
"""

SONG_SYNC_PLAN_SQL = """
SELECT s.song_id, CASE WHEN c.song_id IS NULL THEN 'create' ELSE 'update' END
FROM (SELECT DISTINCT song_id FROM song_changes WHERE op IN ('create', 'update')) s
LEFT JOIN song_catalog c USING (song_id)
"""

REQUIRED_FIELD_CHECK_SQL = f"""
WITH c AS (SELECT change_id, song_id,
                  list_filter([CASE WHEN title IS NULL OR title = '' THEN 'title' END,
                               CASE WHEN file_path IS NULL OR file_path = '' THEN 'file_path' END,
                               CASE WHEN owner IS NULL OR owner = '' THEN 'owner' END], lambda x: x IS NOT NULL) AS m
           FROM {_DISTINCT_CHANGES} WHERE op = 'create')
SELECT change_id, song_id, m FROM c WHERE len(m) > 0
"""

COUNT_SONG_LIKES_SQL = f"""
SELECT c.song_id, c.likes + coalesce(n, 0)
FROM song_catalog c LEFT JOIN (SELECT song_id, count(*) AS n FROM {_DISTINCT_CHANGES} WHERE op = 'like'
                               GROUP BY song_id) l USING (song_id)
"""

HOURLY_LIKE_COUNTS_SQL = f"""
SELECT song_id, date_trunc('hour', changed_at), count(*)
FROM {_DISTINCT_CHANGES} WHERE op = 'like' GROUP BY ALL
"""

SINGLE_TABLE_ENTITIES_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC) AS rn FROM person)
SELECT 'PERSON#' || student_id, 'PROFILE', 'PERSON', given_name, email, NULL FROM p WHERE rn = 1
UNION ALL
SELECT 'SONG#' || CAST(song_id AS VARCHAR), 'META', 'SONG', title, NULL, owner FROM song_catalog
"""
