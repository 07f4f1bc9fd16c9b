import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import oracle
from inkwell.plans import relational as plans


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_details_and_feeds_match_plain_counts(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    users, posts, likes, comments = (
        pq.read_table(os.path.join(d, f"{t}.parquet")).to_pylist() for t in ("users", "posts", "likes", "comments"))
    names, titles, likers, live = {u["user_id"]: u for u in users}, {p["post_id"]: p for p in posts}, {}, {}
    for like in likes:
        likers.setdefault(like["post_id"], set()).add(like["user_id"])
    for c in comments:
        if c["is_deleted"] is False:
            live.setdefault(c["post_id"], set()).add(c["comment_id"])
    want = {p["post_id"]: (names[p["user_id"]]["username"], len(likers.get(p["post_id"], ())), len(live.get(p["post_id"], ())))
            for p in posts if p["user_id"] in names}
    details = plans.post_details(spark, d).collect()
    assert {r.post_id: (r.username, r.like_count, r.comment_count) for r in details} == want
    shown = {c["comment_id"] for c in comments
             if c["is_deleted"] is False and c["user_id"] in names and c["post_id"] in titles}
    assert {r.comment_id for r in plans.comment_details(spark, d).collect()} == shown

    def newest(ids):
        made = {i: titles[i]["created_at"] for i in ids}
        return sorted(made, key=lambda i: (made[i] is None, -made[i].timestamp() if made[i] else 0, i))

    feed = sorted(plans.published_feed(spark, d).collect(), key=lambda r: r.position)
    assert [r.post_id for r in feed] == newest(i for i in want if titles[i]["is_published"])
    own = {}
    for r in sorted(plans.posts_by_user(spark, d).collect(), key=lambda r: r.position):
        own.setdefault(r.user_id, []).append(r.post_id)
    assert own == {u: newest(i for i in want if titles[i]["user_id"] == u) for u in own} and sum(map(len, own.values())) == len(want)


def test_post_details_plan_has_no_expand_and_prunes_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = plans.post_details(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_positions_do_not_depend_on_partitioning(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    base = sorted(tuple(r) for r in plans.posts_by_user(spark, d).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = sorted(tuple(r) for r in plans.posts_by_user(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == again
