import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import oracle
from fixtures import rows_by_task
from inkwell.operators import integrity as integ
from inkwell.plans import integrity as plans
from inkwell.sources import Tables
from inkwell.sources.versions import current_version
from inkwell.sources.tables import COMMENTS, POSTS, USERS

CASES = [("column_check", integ.COLUMN_CHECK_SQL), ("foreign_key_check", integ.FOREIGN_KEY_CHECK_SQL),
         ("dedupe_likes", integ.DEDUPE_LIKES_SQL)]
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    oracle.assert_same(getattr(plans, name)(spark, d), oracle.duck(d), sql)


def _unique_brute(rows, keys):
    """rows: id -> dict with created_at and key values."""
    alive, out = dict(rows), {i: None for i in rows}
    for k in keys:
        by = {}
        for i, r in alive.items():
            if r[k] is not None:
                by.setdefault(r[k], []).append(i)
        lost = set()
        for ids in by.values():
            ids.sort(key=lambda i: (alive[i]["created_at"] is None,
                                    alive[i]["created_at"] or T, i))
            lost.update(ids[1:])
        for i in lost:
            out[i] = f"duplicate:{k}"
            del alive[i]
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unique_check_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    users = {r[0]: {"created_at": r[1], "username": r[2], "email": r[3]} for r in con.execute(
        f"select user_id, created_at, username, email from '{d}/users.parquet'").fetchall()}
    posts = {r[0]: {"created_at": r[1], "slug": r[2]} for r in con.execute(
        f"select post_id, created_at, slug from '{d}/posts.parquet'").fetchall()}
    want = {("users", i, v is None, v) for i, v in _unique_brute(users, ["username", "email"]).items()}
    want |= {("posts", i, v is None, v) for i, v in _unique_brute(posts, ["slug"]).items()}
    got = {tuple(r) for r in plans.unique_check(spark, d).collect()}
    assert got == want


def test_unique_check_case_and_nulls(spark):
    # Made-up accounts: usernames differing only by case do not clash; NULL slugs never clash.
    users = spark.createDataFrame([
        (1, "Ann", "a@x", None, None, None, None, None, T, T, True),
        (2, "ann", "b@x", None, None, None, None, None, T, T, True),
        (3, "ann", "a@x", None, None, None, None, None, None, T, True)], USERS)
    posts = spark.createDataFrame([(1, 1, "t", "d", None, None, T, T, True),
                                   (2, 1, "t", "d", None, None, T, T, True)], POSTS)
    got = {(r.table_name, r.row_id): r.reason for r in integ.unique_check(users, posts).collect()}
    assert got == {("users", 1): None, ("users", 2): None, ("users", 3): "duplicate:username",
                   ("posts", 1): None, ("posts", 2): None}


def test_column_check_lengths_count_code_points(spark):
    # Made-up names: 50 characters are accepted, 51 rejected; accented letters count once.
    users = spark.createDataFrame([
        (1, "é" * 50, "e", "h", "f", "l", None, None, T, T, True),
        (2, "é" * 51, "e", "h", "f", "l", None, None, T, T, True),
        (3, "u", None, "h", "", "l", None, "x" * 256, T, T, True)], USERS)
    empty_posts = users.sparkSession.createDataFrame([], POSTS)
    empty_comments = users.sparkSession.createDataFrame([], COMMENTS)
    got = {r.row_id: r.reasons for r in integ.column_check(users, empty_posts, empty_comments).collect()}
    assert got == {1: [], 2: ["too_long:username"], 3: ["null:email", "too_long:avatar_url"]}


def test_assign_ids_unique_above_high_water_and_stable(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    searches = Tables(spark, d).searches
    high = searches.agg(F.max("search_id")).first()[0]
    a = {r.search_id: r.new_id for r in integ.assign_search_ids(searches).collect()}
    b = {r.search_id: r.new_id for r in integ.assign_search_ids(searches.repartition(7)).collect()}
    assert a == b
    assert len(set(a.values())) == len(a) == searches.count()
    assert min(a.values()) > high


def test_relational_load_report(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    out = str(tmp_path / "load")
    report = plans.relational_load(spark, d, out)
    rows = report.collect()
    keys = [(r.table_name, r.row_id) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.accepted == (len(r.reasons) == 0) for r in rows)
    accepted = {t: {i for (tn, i), r in zip(keys, rows) if tn == t and r.accepted}
                for t in ("users", "posts", "likes", "comments")}
    loaded = Tables(spark, out)
    users, posts, likes, comments = loaded.users, loaded.posts, loaded.likes, loaded.comments
    assert {r[0] for r in users.select("user_id").collect()} == accepted["users"]
    # No accepted row points at a rejected or missing one.
    assert posts.join(users, "user_id", "left_anti").count() == 0
    assert likes.join(users.select("user_id"), "user_id", "left_anti").count() == 0
    assert likes.join(posts.select("post_id"), "post_id", "left_anti").count() == 0
    assert likes.groupBy("user_id", "post_id").count().where("count > 1").count() == 0
    parents = comments.where("parent_comment_id is not null").join(
        comments.select(F.col("comment_id").alias("parent_comment_id")), "parent_comment_id", "left_anti")
    assert parents.count() == 0
    assert users.groupBy("username").count().where("count > 1").count() == 0
    q = spark.read.parquet(f"{current_version(spark, out)}/quarantine")
    assert q.count() == sum(1 for r in rows if not r.accepted)
    # A second load replaces the first for every reader, and overwrites none of its files.
    small = os.path.join(data_root, "sf0.001")
    second = {r.row_id for r in plans.relational_load(spark, small, out).where("accepted and table_name = 'users'").collect()}
    assert {r.user_id for r in Tables(spark, out).users.collect()} == second != accepted["users"]
    assert {r.user_id for r in users.collect()} == accepted["users"]


def test_uniqueness_follows_the_chosen_collation(spark):
    """Made-up accounts whose names differ by case and accents."""
    users = spark.createDataFrame([(1, "José", "a@x"), (2, "JOSE", "b@x"), (3, "jose ", "B@x"), (4, "ann", None)],
                                  "user_id long, username string, email string").withColumn("created_at", F.lit(None).cast("timestamp"))
    posts = spark.createDataFrame([], POSTS)
    for collation, lost in (("UTF8_BINARY", {}), ("UNICODE_CI_AI", {2: "duplicate:username"})):
        found = integ.unique_check(users, posts, collation).where("not accepted").collect()
        assert {r.row_id: r.reason for r in found} == lost


def test_rows_without_a_reference_do_not_meet_in_one_task(spark):
    """Made-up comments, nine in ten without a parent; one parent does not exist."""
    c = spark.range(4000).selectExpr("id as comment_id", "if(id % 10 = 0, id - 1, null) as parent_comment_id")
    found, sizes = rows_by_task(spark, lambda: integ._flag_missing(c, "parent_comment_id", c.selectExpr("comment_id as _id")))
    assert len(found) == 4000 and [r.comment_id for r in found if r._miss_parent_comment_id] == [0]
    assert max(sizes) < 2000
