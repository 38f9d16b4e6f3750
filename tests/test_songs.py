"""Song catalogue jobs against DuckDB SQL and against a row-by-row replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, rows_of_spark
from strata.plans import songs
from strata.streaming.songs import StoredCatalogue

SQL_CASES = [
    ("put_songs", songs.put_songs, songs.PUT_SONGS_SQL),
    ("patch_songs", songs.patch_songs, songs.PATCH_SONGS_SQL),
    ("delete_songs", songs.delete_songs, songs.DELETE_SONGS_SQL),
    ("get_songs_by_key", songs.get_songs_by_key, songs.GET_SONGS_BY_KEY_SQL),
    ("songs_by_owner", songs.songs_by_owner, songs.SONGS_BY_OWNER_SQL),
    ("page_songs_after_cursor", songs.page_songs_after_cursor, songs.PAGE_SONGS_AFTER_CURSOR_SQL),
    ("song_sync_plan", songs.song_sync_plan, songs.SONG_SYNC_PLAN_SQL),
    ("required_field_check", songs.required_field_check, songs.REQUIRED_FIELD_CHECK_SQL),
    ("count_song_likes", songs.count_song_likes, songs.COUNT_SONG_LIKES_SQL),
    ("hourly_like_counts", songs.hourly_like_counts, songs.HOURLY_LIKE_COUNTS_SQL),
    ("single_table_entities", songs.single_table_entities, songs.SINGLE_TABLE_ENTITIES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


def _present(v):
    return v is not None and v != ""


def replay(catalogue, changes, likes=False):
    """Apply changes one at a time to a dict, the obvious way; likes only if asked to."""
    state = {r["song_id"]: dict(r) for r in catalogue}
    seen, feed, rejected = set(), [], []
    ordered = sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["received_at"], c["change_id"]))
    for c in ordered:
        k = c["song_id"]
        if likes and c["op"] == "like" and k in state:
            state[k] |= {"likes": state[k]["likes"] + 1, "updated_at": c["changed_at"]}
        if c["op"] not in ("create", "update", "delete") or c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        if c["op"] == "create":
            if k not in state and all(_present(c[f]) for f in ("title", "file_path", "owner")):
                state[k] = {"song_id": k, "title": c["title"], "description": c["description"],
                            "file_path": c["file_path"], "owner": c["owner"], "likes": 0,
                            "created_at": c["changed_at"], "updated_at": c["changed_at"]}
                feed.append((c["change_id"], "create", dict(state[k])))
            else:
                rejected.append(c["change_id"])
        elif c["op"] == "update":
            if k in state:
                for f in ("title", "description", "file_path"):
                    if c[f] is not None:
                        state[k][f] = c[f]
                state[k]["updated_at"] = c["changed_at"]
                feed.append((c["change_id"], "update", dict(state[k])))
            else:
                rejected.append(c["change_id"])
        else:
            if k in state:
                feed.append((c["change_id"], "delete", state.pop(k)))
            else:
                rejected.append(c["change_id"])
    return state, feed, rejected


@pytest.fixture(scope="module")
def replayed(spark, sf001):
    cat = [r.asDict() for r in spark.read.parquet(f"{sf001}/song_catalog.parquet").collect()]
    ch = [r.asDict() for r in spark.read.parquet(f"{sf001}/song_changes.parquet").collect()]
    return replay(cat, ch)


COLS = songs.CATALOGUE_COLUMNS


def test_apply_song_mutations_equals_replay(spark, sf001, replayed, tmp_path):
    state, _, rejected = replayed
    snap, rej = songs.apply_mutations(spark.read.parquet(f"{sf001}/song_catalog.parquet"),
                                      spark.read.parquet(f"{sf001}/song_changes.parquet"), str(tmp_path / "out"))
    got = {r["song_id"]: r.asDict() for r in snap.collect()}
    assert got.keys() == state.keys()
    for k, row in state.items():
        assert got[k] == row, k
    assert sorted(r.change_id for r in rej.collect()) == sorted(rejected)
    with pytest.raises(Exception):
        songs.apply_mutations(spark.read.parquet(f"{sf001}/song_catalog.parquet"),
                              spark.read.parquet(f"{sf001}/song_changes.parquet"), str(tmp_path / "out"))


def test_song_change_feed_equals_replay(spark, sf001, replayed, tmp_path):
    _, feed, _ = replayed
    out = str(tmp_path / "feed")
    got = songs.song_change_feed(spark, sf001, out)
    want = {cid: (op, img) for cid, op, img in feed}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        op, img = want[r.change_id]
        assert r.op == op
        for f in ("song_id", "title", "description", "file_path", "owner", "likes", "updated_at"):
            assert r[f] == img[f], (r.change_id, f)
    # A restart over the same checkpoint publishes nothing new.
    again = songs.song_change_feed(spark, sf001, out)
    assert again.count() == len(want)


@pytest.mark.parametrize("tables, files", [("sf001", 1), ("odd_dir", 1), ("odd_dir", 4)])
def test_stored_catalogue_equals_replay_however_the_stream_is_cut(spark, request, tmp_path, tables, files):
    base = request.getfixturevalue(tables)
    catalogue = spark.read.parquet(f"{base}/song_catalog.parquet")
    changes = spark.read.parquet(f"{base}/song_changes.parquet")
    rows = sorted(changes.collect(), key=lambda r: (r.received_at, r.change_id))
    log, stored = tmp_path / "log", StoredCatalogue(spark, str(tmp_path / "catalogue"))
    stored.create(catalogue)
    whole = [f for f in (tmp_path / "catalogue").rglob("*.parquet")]
    for i in range(files):  # one batch each; every batch repeats some rows of the one before
        part = rows[max(0, i * len(rows) // files - 50):(i + 1) * len(rows) // files]
        spark.createDataFrame(part, changes.schema).coalesce(1).write.mode("append").parquet(str(log))
        stored.follow(spark.readStream.schema(changes.schema).parquet(str(log)), ops=["create", "update", "delete", "like"])
        assert stored.commits()[-1][0] == i + 1
    state, _, _ = replay([r.asDict() for r in catalogue.collect()], [r.asDict() for r in rows], likes=True)
    assert {r["song_id"]: r.asDict() for r in stored.read().collect()} == state
    stored.apply(changes, ops=["create", "update", "delete", "like"])  # a replay of everything
    assert len(stored.commits()) == files + 1 and all(f.exists() for f in whole)
    stored.compact()
    assert {r["song_id"]: r.asDict() for r in stored.read().collect()} == state


def test_a_batch_writes_only_changed_songs(spark, sf0001, tmp_path):
    catalogue = spark.read.parquet(f"{sf0001}/song_catalog.parquet")
    change = spark.read.parquet(f"{sf0001}/song_changes.parquet").join(catalogue.select("song_id"), "song_id").where("op = 'like'").limit(1)
    stored = StoredCatalogue(spark, str(tmp_path))
    stored.create(catalogue)
    stored.apply(change.select(*spark.read.parquet(f"{sf0001}/song_changes.parquet").columns), ops=["like"])
    assert spark.read.parquet(f"{stored.commits()[-1][1]}/items").count() == 1
    assert stored.read().count() == catalogue.count()


def test_mutations_on_odd_rows(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    cat = spark.createDataFrame(
        [(1, "a", None, "f1", "u1", 5, t, t)],
        "song_id long, title string, description string, file_path string, owner string, likes int, "
        "created_at timestamp, updated_at timestamp")
    schema = ("change_id long, song_id long, op string, actor string, title string, description string, "
              "file_path string, owner string, changed_at timestamp, received_at timestamp")
    h = dt.timedelta(hours=1)
    rows = [
        (1, 1, "create", "x", "b", "", "f", "o", t + h, t + h),          # key exists: rejected
        (2, 1, "update", "x", None, "", None, None, t + 2 * h, t + 2 * h),  # sets empty description
        (2, 1, "update", "x", None, "", None, None, t + 2 * h, t + 2 * h),  # redelivered copy
        (3, 1, "delete", "x", None, None, None, None, t + 3 * h, t + 3 * h),
        (4, 1, "update", "x", "z", None, None, None, t + 4 * h, t + 4 * h),  # absent: rejected
        (5, 1, "create", "x", "c", None, "f2", "o2", t + 5 * h, t + 5 * h),
        (6, 2, "create", "x", "", None, "f", "o", t + h, t + h),          # empty title: rejected
        (7, 3, "delete", "x", None, None, None, None, t + h, t + h),      # absent: rejected
        (8, 1, "like", "x", None, None, None, None, t + 6 * h, t + 6 * h),
    ]
    ch = spark.createDataFrame(rows, schema)
    snap, rej = songs.apply_mutations(cat, ch, str(tmp_path / "odd"))
    assert [tuple(r) for r in snap.collect()] == [(1, "c", None, "f2", "o2", 0, t + 5 * h, t + 5 * h)]
    assert sorted((r.change_id, r.reason) for r in rej.collect()) == [
        (1, "key exists"), (4, "key absent"), (6, "missing required field"), (7, "key absent")]
    state, _, rejected = replay([r.asDict() for r in cat.collect()], [r.asDict() for r in ch.collect()])
    assert sorted(rejected) == [1, 4, 6, 7]


def test_approx_distinct_likers_within_bounds(spark, sf001):
    got = {(r.song_id, r.like_date): r.likers for r in songs.approx_distinct_likers(spark, sf001).collect()}
    exact = (songs.distinct_likes(spark, sf001)
             .groupBy("song_id", F.to_date("changed_at").alias("d")).agg(F.countDistinct("actor").alias("n")))
    want = {(r.song_id, r.d): r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    close = sum(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    assert close >= 0.95 * len(want)
    assert all(abs(got[k] - n) <= max(1, 0.15 * n) for k, n in want.items())


def test_ordered_position_handles_one_hot_key(spark):
    from strata.operators.sequence import ordered_position
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 < 8, "hot").otherwise("cold").alias("k"),
                                      (F.col("id") * 7 % 20011).alias("v"))
    got = ordered_position(df, ["k"], "v", F.shiftright("v", 6))
    rows = rows_of_spark(got.select("k", "v", "position"))
    by_key = {}
    for k, v, p in rows:
        by_key.setdefault(k, []).append((v, p))
    for k, vs in by_key.items():
        assert [p for _, p in sorted(vs)] == list(range(1, len(vs) + 1))
