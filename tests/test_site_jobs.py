"""Slugs, discussions, notifications, the cache and erased accounts, on cases the tables may lack."""

import os

from pyspark.sql import functions as F

import oracle
from inkwell.operators import cache_aside, slugs, threads
from inkwell.plans import keyed, mutations
from inkwell.sources import Tables
from inkwell.sources.tables import COMMENTS, POSTS
from inkwell.sources.versions import current_version
from inkwell.streaming import jobs
from test_streaming import _split_copy


def _posts(spark, *rows):
    """Made-up posts from (post_id, title, slug, day of creation)."""
    days = spark.createDataFrame(rows, "post_id bigint, title string, slug string, day int")
    return days.withColumn("created_at", F.timestamp_seconds(F.col("day") * 86_400))


def test_slugs_are_unique_and_stay(spark):
    posts = _posts(
        spark, (1, "Kept", "My-Slug", 2), (2, "Héllo,  World!", "my-slug", 3), (3, "Hello World", " ", 1), (4, "hello world", None, 2),
        (5, "HELLO world", "x" * 251, 3), (6, "?!", None, 1), (7, "Taken", "hello-world-4", 1), (8, "y" * 300, None, 1),
        (9, "Y" * 300, None, 2), (10, "No date", "My-SLUG", None), (11, "Post", "post", 1))
    found = slugs.backfill_slugs(posts)
    got = {r.post_id: (r.slug, r.is_new) for r in found.collect()}
    assert got[1] == ("My-Slug", False) and got[7] == ("hello-world-4", False) and got[11] == ("post", False)
    assert got[2] == ("héllo-world", True) and got[3] == ("hello-world", True) and got[10] == ("no-date", True)
    assert got[4] == ("hello-world-" + "4".zfill(13) + "1", True), "the short ending is taken by another post"
    assert got[5] == ("hello-world-5", True) and got[6] == ("post-6", True)
    assert got[8] == ("y" * 250, True) and got[9] == ("y" * 248 + "-9", True)
    again = slugs.backfill_slugs(posts.drop("slug").join(found.drop("is_new"), "post_id"))
    assert {r.post_id: (r.slug, r.is_new) for r in again.collect()} == {k: (v, False) for k, (v, _) in got.items()}
    assert slugs.backfill_slugs(spark.createDataFrame([], POSTS)).isEmpty()


def test_discussions_of_deep_threads(spark):
    """A made-up thread of 40 levels whose deleted comments stay only above live ones, and a broken thread."""
    rows = [(k, 1, None if k == 1 else k - 1, k % 2 == 0 or k > 30) for k in range(1, 41)] + [(50, 1, 1, False), (51, 1, 99, False), (52, 2, 1, False)]
    comments = spark.createDataFrame(rows, "comment_id bigint, post_id bigint, parent_comment_id bigint, is_deleted boolean").select(
        "*", F.lit(1).cast("bigint").alias("user_id"), F.lit("text").alias("content"), F.lit(None).cast("timestamp").alias("created_at"))
    users = spark.createDataFrame([(1, "ann")], "user_id bigint, username string")
    got = [(r.comment_id, r.depth, r.username) for r in threads.discussion_pages(comments, users).orderBy("position").collect()]
    assert got == [(k, k - 1, "ann" if k % 2 else None) for k in range(1, 30)] + [(50, 1, "ann")]
    assert threads.discussion_pages(spark.createDataFrame([], COMMENTS), users).isEmpty()


def test_lifetimes_of_an_empty_log(spark, sf001):
    t = Tables(spark, sf001)
    got = cache_aside.cache_lifetimes(t.cache_ops.limit(0), t.post_changes, t.likes).collect()
    assert sorted(map(tuple, got)) == [(900, 0, 0, 0), (1800, 0, 0, 0), (3600, 0, 0, 0)]


def test_a_rebuilt_cache_replaces_the_earlier_one(spark, sf001, tmp_path):
    out = str(tmp_path / "cache")
    first, second = (keyed.cache_store_build(spark, sf001, out) for _ in range(2))
    seen = spark.read.parquet(f"{current_version(spark, out)}/cache.parquet")
    assert seen.count() == first.count() and seen.inputFiles() == second.inputFiles() != first.inputFiles()


def test_nothing_of_erased_accounts_is_left(spark, odd, tmp_path):
    out = str(tmp_path / "erased")
    before, gone = Tables(spark, odd), {r.user_id for r in mutations.account_erasure(spark, odd, out).collect()}
    after = Tables(spark, out)
    again = mutations.erasure.erasure_report(
        mutations.erasure.erased_accounts(before.removals), after.post_docs, after.activity, after.searches, after.user_changes, after.cache_ops)
    assert gone and all(sum(r[1:]) == 0 for r in again.collect())
    kept = {r._id: r for r in after.post_docs.collect()}
    lost = 0
    for doc in before.post_docs.collect():
        if doc.author.userId in gone:
            assert doc._id not in kept
            continue
        new, live = kept[doc._id], lambda d: sum(
            (c.isDeleted is False) + sum(r.isDeleted is False for r in c.replies or []) for c in d.comments)
        assert new.likes == [x for x in doc.likes if x.userId not in gone]
        assert [c.commentId for c in new.comments] == [c.commentId for c in doc.comments if c.userId not in gone]
        lost += live(doc) - live(new)
        assert new.stats.commentCount == max(doc.stats.commentCount - live(doc) + live(new), 0) or live(doc) == live(new)
    assert lost


def test_notifications_in_any_order_and_after_a_restart(spark, data_root, tmp_path):
    data, grown, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables"), str(tmp_path / "out")
    t = Tables(spark, data)
    t.posts.write.parquet(f"{grown}/posts.parquet")
    held = []
    for name in ("likes", "comments"):
        first = _split_copy(data, name, grown, 3)[0]  # The oldest rows, and with them most parents, come last.
        held.append((first, open(first, "rb").read()))
        os.rename(first, str(tmp_path / f"{name}-held"))
    jobs.notifications(spark, grown, out, max_files=1)
    for path, content in held:
        with open(path.replace("part-0", "part-9"), "wb") as late:
            late.write(content)
    for _ in range(2):  # A run with nothing new changes nothing.
        oracle.assert_same(jobs.notifications(spark, grown, out, max_files=1), oracle.duck(data), jobs.NOTIFICATIONS_SQL)
