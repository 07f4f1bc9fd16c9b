import datetime as dt
import glob
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from inkwell.functions.payloads import is_json_object, string_field
from inkwell.plans import integrity as integ
from inkwell.plans import keyed as kplans
from inkwell.streaming import jobs

PAIRS = [
    (jobs.post_stats, kplans.post_stats_map),
    (jobs.hit_miss, kplans.hit_miss_counts),
    (jobs.dedupe_likes, integ.dedupe_likes),
    (jobs.liked_sets, kplans.liked_sets),
    (jobs.leaderboard, kplans.leaderboard),
    (jobs.recent_activity, kplans.recent_activity),
    (jobs.session_validity, kplans.session_validity),
]


@pytest.mark.parametrize("stream,batch", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, data_root, stream, batch, tmp_path):
    d = os.path.join(data_root, "odd")
    got = stream(spark, d, str(tmp_path / "out"))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(batch(spark, d))


def _split_copy(src_dir: str, table: str, dst: str, parts: int) -> list[str]:
    """Copy one table, in its stored order, into ``parts`` files; returns their paths."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    os.makedirs(os.path.join(dst, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dst, f"{table}.parquet", f"part-{i}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("stream,batch,table", [
    (jobs.live_counters, None, "activity"),
    (jobs.hit_miss, kplans.hit_miss_counts, "cache_ops"),
    (jobs.dedupe_likes, integ.dedupe_likes, "likes"),
    (jobs.recent_activity, kplans.recent_activity, "activity"),
    (jobs.session_validity, kplans.session_validity, "cache_ops"),
    (jobs.leaderboard, kplans.leaderboard, "cache_ops"),
    (jobs.post_stats, kplans.post_stats_map, "cache_ops"),
    (jobs.liked_sets, kplans.liked_sets, "likes"),
], ids=["live_counters", "hit_miss", "dedupe_likes", "recent_activity", "session_validity",
        "leaderboard", "post_stats", "liked_sets"])
def test_restart_does_not_double_count(spark, data_root, tmp_path, stream, batch, table):
    d = os.path.join(data_root, "odd")
    src = str(tmp_path / "src")
    parts = _split_copy(d, table, src, 3)
    hidden = str(tmp_path / "hidden")
    os.makedirs(hidden)
    for p in parts[1:]:
        shutil.move(p, hidden)
    out = str(tmp_path / "out")
    stream(spark, src, out, max_files=1)
    for name in sorted(os.listdir(hidden)):
        shutil.move(os.path.join(hidden, name), os.path.join(src, f"{table}.parquet"))
    got = stream(spark, src, out, max_files=1)
    stream(spark, src, out, max_files=1)  # a rerun with nothing new changes nothing
    again = stream(spark, src, out, max_files=1)
    assert oracle.rows_of_spark(again) == oracle.rows_of_spark(got)
    if batch is not None:
        assert oracle.rows_of_spark(got) == oracle.rows_of_spark(batch(spark, d))
    else:
        con = oracle.duck(d)
        want = oracle.rows_of_sql(con, """
            select post_id, case when lower(trim(type)) = 'view' then 'views' else 'likes' end,
                   count(distinct event_id)
            from activity where post_id is not null and lower(trim(type)) in ('view', 'like')
            group by all""")
        assert oracle.rows_of_spark(got) == want


def test_activity_ingest(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    out = str(tmp_path / "ingest")
    got = jobs.activity_ingest(spark, d, out)
    con = oracle.duck(d)
    want = oracle.rows_of_sql(con, """
        select distinct event_id, ts, user_id, post_id, lower(trim(type)) as type, session_id,
               received_at, cast(ts as date) as event_date,
               case when json_type(payload, '$.q') = 'VARCHAR' then json_extract_string(payload, '$.q') end
        from activity where json_valid(payload) and json_type(payload) = 'OBJECT'
          and lower(trim(type)) in ('view', 'like', 'comment', 'login', 'search')""")
    assert oracle.rows_of_spark(got) == want
    q = spark.read.parquet(f"{out}/quarantine/batch_id=*/*")
    total = con.execute("select count(distinct event_id) from activity").fetchall()[0][0]
    assert q.count() + got.count() == total
    # Partitioned by day for pruning.
    assert any(name.startswith("event_date=") for name in glob.glob("*", root_dir=glob.glob(f"{out}/events/batch_id=0/*")[0]))


def test_write_through_matches_batch_updates(spark, data_root, tmp_path):
    from inkwell.plans import mutations
    d = os.path.join(data_root, "odd")
    got = jobs.post_update_write_through(spark, d, str(tmp_path / "wt"))
    upd = mutations.update_rows(spark, d, str(tmp_path / "upd"))
    touched = spark.read.parquet(f"{d}/post_changes.parquet").groupBy("post_id").agg(
        F.max("changed_at").alias("cw"))
    want = upd.join(touched, "post_id").select(
        "post_id", "title", "description", "image_url", "slug", "is_published", "updated_at", "cw",
        F.timestamp_add("SECOND", F.lit(1800), F.col("cw")))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(want)
    cache = spark.read.parquet(str(tmp_path / "wt" / "cache" / "batch-*" / "*"))
    assert cache.where(~F.col("key").startswith("post:")).count() == 0


def test_hourly_engagement_counts_closed_hours(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    got = jobs.hourly_engagement(spark, d, str(tmp_path / "h"))
    con = oracle.duck(d)
    want = {oracle.norm_row(r) for r in con.execute("""
        with e as (select distinct event_id, ts, post_id, lower(trim(type)) t from activity
                   where post_id is not null and lower(trim(type)) in ('view', 'like', 'comment'))
        select date_trunc('hour', ts), post_id, count(*) filter (where t = 'view'),
               count(*) filter (where t = 'like'), count(*) filter (where t = 'comment')
        from e group by all""").fetchall()}
    rows = {oracle.norm_row(r) for r in got.collect()}
    # Every emitted hour is exact; only hours still open under the watermark are missing.
    assert rows and rows <= want
    emitted_up_to = max(r[0] for r in rows)
    assert {r for r in want if r[0] <= emitted_up_to} == rows


@pytest.mark.parametrize("stream,sql,table", [
    (jobs.activity_ingest, jobs.ACTIVITY_INGEST_SQL, "activity"),
    (jobs.post_update_write_through, jobs.POST_UPDATE_WRITE_THROUGH_SQL, "post_changes"),
], ids=["activity_ingest", "post_update_write_through"])
def test_writing_streams_resume(spark, data_root, tmp_path, stream, sql, table):
    d = os.path.join(data_root, "odd")
    src = str(tmp_path / "src")
    # The other tables the job reads are linked in unchanged.
    os.makedirs(src)
    for name in os.listdir(d):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(d, name), os.path.join(src, name))
    parts = _split_copy(d, table, src, 3)
    hidden = str(tmp_path / "hidden")
    os.makedirs(hidden)
    for p in parts[1:]:
        shutil.move(p, hidden)
    out = str(tmp_path / "out")
    stream(spark, src, out, max_files=1)
    for name in sorted(os.listdir(hidden)):
        shutil.move(os.path.join(hidden, name), os.path.join(src, f"{table}.parquet"))
    got = stream(spark, src, out, max_files=1)
    oracle.assert_same(got, oracle.duck(d), sql)


def test_large_post_ids_beside_nulls_stay_exact(spark, tmp_path):
    """Made-up events: two posts with neighbouring ids above 2**53, and logins without a post."""
    big, start = 1_800_000_000_000_000_001, dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc)
    rows = [(k, start, k % 2, big + k % 2 if k < 6 else None, "view" if k < 6 else "login", "s", "{}", start) for k in range(8)]
    late = [(9, start + dt.timedelta(days=2), 1, None, "login", "s", "{}", start)]
    schema = "event_id bigint, ts timestamp, user_id bigint, post_id bigint, type string, session_id string, payload string, received_at timestamp"
    for part in (rows, late):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "activity.parquet"))
    d = str(tmp_path)
    wanted = {big: 3, big + 1: 3}
    assert {r.post_id: r["count"] for r in jobs.live_counters(spark, d, d + "/a").collect()} == wanted
    assert {r.post_id for r in jobs.recent_activity(spark, d, d + "/b").collect()} == {big, big + 1, None}
    assert {r.post_id for r in jobs.activity_ingest(spark, d, d + "/c").collect()} == {big, big + 1, None}
    assert {r.post_id for r in jobs.hourly_engagement(spark, d, d + "/d").collect()} <= {big, big + 1}


def test_payload_must_be_one_json_object(spark):
    """Made-up payloads: trailing text, two objects, other JSON values, and a number where text is due."""
    rows = {'{"q": "x"}': (True, "x"), '{"q": 5}': (True, None), '{"q": null}': (True, None), "{}": (True, None),
            '{"q": {"a": 1}}': (True, None), '{"q": ""}': (True, ""), '{"q": "5"}': (True, "5"),
            '{"a": 1} xx': (False, None), '{"a": 1}, {"b": 2}': (False, None), "[1]": (False, None), '"{x"': (False, None),
            "": (False, None), "5": (False, None), "{": (False, None), None: (False, None)}
    df = spark.createDataFrame([(k,) for k in rows], "payload string")
    ok = is_json_object("payload")
    got = {r[0]: (r[1], r[2]) for r in df.select("payload", ok, F.when(ok, string_field("payload", "q"))).collect()}
    assert got == rows


def test_replayed_batch_counts_once_and_a_broken_one_not_at_all(spark, tmp_path):
    from inkwell.streaming.sinks import read_changelog, write_batch
    root = str(tmp_path / "log")
    batch = spark.createDataFrame([(1,), (2,)], "x long")
    write_batch(batch, root, 0)
    write_batch(batch, root, 0)
    os.remove(os.path.join(write_batch(batch, root, 1), "_SUCCESS"))
    assert sorted(map(tuple, read_changelog(spark, root, "x long").collect())) == [(1, 0), (2, 0)]


def _copy_in_parts(spark, rows, schema, folder, parts):
    """Write rows, in order, as that many files to be read one per batch."""
    step = -(-len(rows) // parts)
    for k in range(parts):
        spark.createDataFrame(rows[k * step:(k + 1) * step], schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)  # files are taken by age


def test_expired_sessions_leave_the_store(spark, tmp_path):
    """Made-up session commands, one file an hour; sessions live half an hour, one forever."""
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for hour in range(12):
        at, token = start + dt.timedelta(hours=hour), f"session:{hour}"
        rows += [(4 * hour, at, "set", token, '{"userId":%d}' % hour, None if hour == 0 else 1800),
                 (4 * hour + 1, at + dt.timedelta(minutes=10), "get", token, None, None),
                 (4 * hour + 2, at + dt.timedelta(minutes=50), "get", token, None, None),
                 (4 * hour + 3, at + dt.timedelta(minutes=51), "get", "session:0", None, None)]
    _copy_in_parts(spark, rows, "seq bigint, ts timestamp, op string, key string, value string, ttl_s bigint",
                   str(tmp_path / "cache_ops.parquet"), 12)
    out = str(tmp_path / "out")
    got = jobs.session_validity(spark, str(tmp_path), out, max_files=1, lateness="2 hours", merge_every=3)
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(kplans.session_validity(spark, str(tmp_path)))
    merged = spark.read.parquet(*glob.glob(f"{out}/commands/merged-8/*"))
    assert {r.key for r in merged.collect()} == {"session:0", "session:7", "session:8"}
    assert spark.read.parquet(*glob.glob(f"{out}/commands/merged-2/*")).where("key = 'session:1'").count()
