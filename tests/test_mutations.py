import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
import oracle
from inkwell.plans import mutations as plans

T = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
POST_COLS = ["title", "description", "image_url", "slug", "is_published"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_update_rows_matches_sequential_apply(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    rows = {r[0]: list(r) for r in con.execute(
        f"select post_id, user_id, title, description, image_url, slug, created_at, updated_at, "
        f"is_published from '{d}/posts.parquet'").fetchall()}
    changes = [(r[0], r[1], r[2], dict(zip(POST_COLS, r[3:]))) for r in con.execute(
        f"select post_id, changed_at, set_fields, title, description, image_url, slug, is_published "
        f"from '{d}/post_changes.parquet' order by changed_at, change_id").fetchall()]
    idx = {"title": 2, "description": 3, "image_url": 4, "slug": 5, "is_published": 8}
    want = brute.apply_updates(rows, changes, POST_COLS, 7, idx)
    got = plans.update_rows(spark, d, str(tmp_path / "posts")).collect()
    assert {oracle.norm_row(r) for r in got} == {oracle.norm_row(v) for v in want.values()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cascade_leaves_no_orphans(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    out = str(tmp_path / "cascade")
    removed = plans.cascade_delete(spark, d, out)
    assert removed.count() == removed.distinct().count()
    users = spark.read.parquet(f"{out}/users")
    posts = spark.read.parquet(f"{out}/posts")
    comments = spark.read.parquet(f"{out}/comments")
    likes = spark.read.parquet(f"{out}/likes")
    gone = {t: {r[0] for r in removed.where(F.col("table_name") == t).select("row_id").collect()}
            for t in ("users", "posts", "comments")}
    assert not {r.user_id for r in posts.collect()} & gone["users"]
    assert not {r.post_id for r in comments.collect()} & gone["posts"]
    assert not {r.parent_comment_id for r in comments.collect()} & gone["comments"]
    assert not {r.user_id for r in likes.collect()} & gone["users"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_updates_and_renames_match_brute_force(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    cols = ["username", "first_name", "last_name", "bio", "avatar_url", "is_active"]
    users = {r[0]: list(r) for r in con.execute(
        f"select user_id, username, email, first_name, last_name, bio, avatar_url, updated_at, "
        f"is_active from '{d}/users.parquet'").fetchall()}
    idx = {"username": 1, "first_name": 3, "last_name": 4, "bio": 5, "avatar_url": 6, "is_active": 8}
    changes = [(r[0], r[1], r[2], dict(zip(cols, r[3:]))) for r in con.execute(
        f"select user_id, changed_at, set_fields, username, first_name, last_name, bio, avatar_url, "
        f"is_active from '{d}/user_changes.parquet' order by changed_at, change_id").fetchall()]
    want = brute.apply_updates(users, changes, cols, 7, idx)
    got = plans.user_profile_updates(spark, d, str(tmp_path / "users")).collect()
    assert {oracle.norm_row(r) for r in got} == {oracle.norm_row(v) for v in want.values()}

    base = {r[0]: list(r[1:]) for r in con.execute(
        f"select user_id, username, first_name, last_name from '{d}/users.parquet'").fetchall()}
    target = {}
    for u, fields, un, fn, ln in con.execute(
            f"select user_id, set_fields, username, first_name, last_name "
            f"from '{d}/user_changes.parquet' order by changed_at, change_id").fetchall():
        if u in base:
            t = target.setdefault(u, list(base[u]))
            for i, (c, v) in enumerate(zip(["username", "first_name", "last_name"], [un, fn, ln])):
                if c in fields and v is not None:
                    t[i] = v
    names = {u: (t[0], None if t[1] is None or t[2] is None else f"{t[1]} {t[2]}")
             for u, t in target.items()}
    expected = {}
    for _id, a, likes, comments in con.execute(
            f"select _id, author, likes, comments from '{d}/post_docs.parquet'").fetchall():
        n = 0
        if a["userId"] in names:
            n += (a["username"] != names[a["userId"]][0]) + (a["displayName"] != names[a["userId"]][1])
        for e in likes + comments + [r for c in comments for r in c["replies"]]:
            if e["userId"] in names:
                n += e["username"] != names[e["userId"]][0]
        if n:
            expected[_id] = n
    got = {r[0]: r[1] for r in plans.refresh_embedded_users(spark, d, str(tmp_path / "docs")).collect()}
    assert got == expected
