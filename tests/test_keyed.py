import datetime as dt
import os
import random

import duckdb
import pytest

import brute
import oracle
from inkwell.operators import keyed
from inkwell.operators.cache_aside import snapshot_refresh
from inkwell.plans import keyed as plans
from inkwell.sources import Tables
from inkwell.sources.tables import CACHE_OPS, POSTS, SEARCHES

CASES = [(n, getattr(keyed, n.upper() + "_SQL")) for n in (
    "leaderboard", "recent_activity", "liked_sets", "post_stats_map", "hit_miss_counts",
    "cache_hit_ratio", "session_validity", "post_snapshot")]
T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    oracle.assert_same(getattr(plans, name)(spark, d), oracle.duck(d), sql)


def _ops(spark, rows):
    full = [(seq, ts, op, key, value, ttl, member, score, None, None, hit)
            for seq, ts, op, key, value, ttl, member, score, hit in rows]
    return spark.createDataFrame(full, CACHE_OPS)


def test_leaderboard_ties_and_lowered_scores(spark):
    # Made-up board: members 9 and 10 tie (9 sorts first as a string); member 3's score drops.
    rows = [(1, T, "zadd", "b", None, None, "1", 81.2, None),
            (2, T, "zadd", "b", None, None, "2", 79.1, None),
            (3, T, "zadd", "b", None, None, "3", 128.2, None),
            (4, T, "zadd", "b", None, None, "9", 50.0, None),
            (5, T, "zadd", "b", None, None, "10", 50.0, None),
            (6, T, "zadd", "b", None, None, "3", 1.0, None)]
    got = [(r.rank, r.member) for r in keyed.leaderboard(_ops(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, "1"), (2, "2"), (3, "9"), (4, "10"), (5, "3")]


def test_expiry_boundaries(spark):
    # Made-up session and post writes: live one second before expiry, gone at expiry.
    s = T
    rows = [(1, s, "set", "session:a", '{"userId":7}', 3600, None, None, None),
            (2, s + dt.timedelta(seconds=3599), "get", "session:a", None, None, None, None, True),
            (3, s + dt.timedelta(seconds=3600), "get", "session:a", None, None, None, None, True),
            (4, s, "get", "session:b", None, None, None, None, False),
            (5, s, "set", "session:c", '{"userId":8}', None, None, None, None),
            (6, s + dt.timedelta(days=400), "get", "session:c", None, None, None, None, None)]
    got = {r.seq: (r.live, r.user_id) for r in keyed.session_validity(_ops(spark, rows)).collect()}
    assert got == {2: (True, 7), 3: (False, None), 4: (False, None), 6: (True, 8)}


def test_shorter_rewrite_hides_older_value(spark):
    # Made-up post summaries: a later write with a short, passed expiry hides the older one.
    rows = [(1, T, "set", "post:5", '{"title":"A","likes":1,"views":2}', None, None, None, None),
            (2, T + dt.timedelta(hours=1), "set", "post:5", '{"title":"B"}', 60, None, None, None),
            (3, T, "set", "post:6", 'not json', 7200, None, None, None)]
    at = T + dt.timedelta(hours=1, minutes=30)
    got = {r.key: r for r in keyed.post_snapshot(_ops(spark, rows), as_of=at).collect()}
    assert set(got) == {"post:6"}
    assert got["post:6"].title is None and got["post:6"].post_id == 6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_refresh_matches_sequential_replay(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    ops = con.execute(
        f"select seq, ts, op, key, ttl_s, value from '{d}/cache_ops.parquet' where op in "
        f"('set','get') and regexp_full_match(key, 'post:[0-9]+') order by seq").fetchall()
    posts = dict(con.execute(f"select post_id, title from '{d}/posts.parquet'").fetchall())
    firsts = {}
    for p, c in con.execute(f"select post_id, min(created_at) from '{d}/likes.parquet' "
                            f"group by post_id, user_id").fetchall():
        if c is not None:
            firsts.setdefault(p, []).append(c)
    want = {oracle.norm_row(r) for r in brute.cache_aside(ops, posts, firsts)}
    t = Tables(spark, d)
    got = {oracle.norm_row(tuple(r)) for r in
           snapshot_refresh(t.cache_ops, t.posts, t.likes)["served"].collect()}
    assert got == want


def test_search_snapshot_lists(spark):
    # Made-up titles and searches.
    posts = spark.createDataFrame([
        (1, 1, "Café life", "d", None, None, T, T, True),
        (2, 1, "cafe \"quoted\"", "d", None, None, T, T, True),
        (3, 1, "Café draft", "d", None, None, T, T, False)], POSTS)
    searches = spark.createDataFrame([
        (1, 1, T, "CAFÉ"), (2, 1, T + dt.timedelta(minutes=5), "CAFÉ"), (3, 1, T, "zzz"),
        (4, 1, T, "("), (5, 1, T, None)], SEARCHES)
    snap, invalid = keyed.search_snapshot(searches, posts)
    got = {r.phrase: r for r in snap.collect()}
    assert set(got) == {"CAFÉ", "zzz"}
    assert got["CAFÉ"].result == '[{"id":1,"title":"Café life"}]'
    assert got["CAFÉ"].match_count == 1
    assert got["CAFÉ"].expires_at - got["CAFÉ"].written_at == dt.timedelta(seconds=900)
    assert got["zzz"].result == "[]" and got["zzz"].match_count == 0
    assert [r.phrase for r in invalid.collect()] == ["("]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_snapshot_matches_scan_of_all_pairs(spark, data_root, folder):
    import json
    from collections import defaultdict
    from pyspark.sql import functions as F
    from inkwell.operators import search
    d = os.path.join(data_root, folder)
    t = Tables(spark, d)
    pub = t.posts.where(F.coalesce("is_published", F.lit(False))).select("post_id", "title")
    ph = t.searches.where("phrase is not null").select("phrase").distinct().where(
        search.is_valid_pattern(F.col("phrase")))
    hits = defaultdict(list)
    for r in pub.crossJoin(ph).where(
            F.regexp_like(F.col("title"), search.regex_of(F.col("phrase")))).collect():
        hits[r.phrase].append((r.post_id, r.title))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    last = dict(con.execute(f"select phrase, max(searched_at) from '{d}/searches.parquet' "
                            f"where phrase is not null group by 1").fetchall())
    want = set()
    for row in ph.collect():
        p = row.phrase
        lst = sorted(hits[p])
        text = json.dumps([{"id": i, "title": x} for i, x in lst], separators=(",", ":"),
                          ensure_ascii=False)
        want.add(oracle.norm_row((p, text, len(lst), last[p], last[p] + dt.timedelta(seconds=900))))
    got = {oracle.norm_row(r) for r in plans.search_snapshot(spark, d).collect()}
    assert got == want


def test_snapshot_refresh_with_clocks_that_run_backwards(spark):
    """A made-up log whose times are shuffled against its order."""
    rng, start = random.Random(5), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    log = [(seq, start + dt.timedelta(minutes=seq * 3 + rng.randint(-90, 90)), "set" if rng.random() < 0.1 else "get",
            f"post:{rng.randint(1, 4)}", rng.choice([600, 1800, None]), '{"title": "set", "likes": 7}') for seq in range(600)]
    log += [(600 + k, start + dt.timedelta(minutes=m), "get", "post:5", None, None) for k, m in enumerate((0, 40, 35, 71, 69))]
    posts = {k: f"title {k}" for k in (1, 2, 3, 5)}
    likes = [(k, k % 50, 1 + k % 3, start + dt.timedelta(minutes=10 * k)) for k in range(200)]
    firsts = {}
    for _, user, post, at in sorted(likes, key=lambda r: r[3], reverse=True):
        firsts.setdefault(post, {})[user] = at
    want = {oracle.norm_row(r) for r in brute.cache_aside(log, posts, {p: list(v.values()) for p, v in firsts.items()})}
    got = snapshot_refresh(
        spark.createDataFrame(log, "seq bigint, ts timestamp, op string, key string, ttl_s bigint, value string"),
        spark.createDataFrame(list(posts.items()), "post_id bigint, title string"),
        spark.createDataFrame(likes, "like_id bigint, user_id bigint, post_id bigint, created_at timestamp"))
    assert {oracle.norm_row(tuple(r)) for r in got["served"].collect()} == want


def test_search_snapshot_does_not_join_finished_lists(spark, sf001):
    """Lists of matches may be large, so nothing sorts or joins them once they are gathered."""
    plan = plans.search_snapshot(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("collect_list") < plan.index("Join")
