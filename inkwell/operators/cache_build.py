"""The key-value cache built from the tables: summaries, counters, scores, liked sets and timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import entity_key, event_type, is_live, is_true, weighted_tenths
from inkwell.functions.payloads import encode
from inkwell.functions.ranking import positions
from inkwell.operators.cache_aside import REBUILD_TTL_S
from inkwell.session import materialize


def cache_elements(posts: DataFrame, likes: DataFrame, comments: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per stored element: key, member, value and ttl_s.

    ``post:<id>`` holds the JSON summary (30 minutes), ``post:<id>:stats`` the
    counters, ``trending:posts`` the published posts' scores, ``user:<id>:liked``
    the liked posts, and ``user:<id>:activity`` the payloads of the user's events,
    newest first.  Sets and timelines keep unknown users and posts.
    """
    liked = likes.where("user_id is not null and post_id is not null").select("user_id", "post_id").distinct().transform(materialize)
    events = activity.dropDuplicates(["event_id"])
    counts = {
        "likes": liked.groupBy("post_id").agg(F.count(F.lit(1)).alias("likes")),
        "comments": comments.where(is_live()).groupBy("post_id").agg(F.count(F.lit(1)).alias("comments")),
        "views": activity.where(event_type() == "view").select("post_id", "event_id").distinct().groupBy("post_id").agg(
            F.count(F.lit(1)).alias("views"))}
    totals = posts.select("post_id", "title", "is_published")
    for count in counts.values():
        totals = totals.join(count, "post_id", "left")
    totals = totals.na.fill(0, list(counts)).transform(materialize)

    def elements(rows: DataFrame, key: Column, member: Column, value: Column, ttl_s: int | None = None) -> DataFrame:
        return rows.select(key.alias("key"), member.cast("string").alias("member"), value.cast("string").alias("value"),
                           F.lit(ttl_s).cast("bigint").alias("ttl_s"))

    nothing, tenths = F.lit(""), weighted_tenths("likes", "comments", "views")
    counters = totals.select("post_id", F.explode(F.create_map(*[x for c in counts for x in (F.lit(c), F.col(c))])).alias("field", "count"))
    timeline = positions(events.select("user_id", "event_id", "received_at", "payload"),
                         [F.col("received_at").desc(), F.col("event_id").desc()], ["user_id"])
    parts = [
        elements(totals, entity_key("post", "post_id"), nothing,
                 encode(F.struct(F.col("post_id").alias("id"), "title", "likes", "views")), REBUILD_TTL_S),
        elements(counters, entity_key("post", "post_id", "stats"), F.col("field"), F.col("count")),
        elements(totals.where(is_true("is_published")), F.lit("trending:posts"), F.col("post_id"),
                 (tenths.cast("decimal(20,0)") / 10).cast("decimal(20,1)")),
        elements(liked, entity_key("user", "user_id", "liked"), F.col("post_id"), nothing),
        elements(timeline, entity_key("user", "user_id", "activity"), F.col("position"), F.col("payload"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


CACHE_STORE_BUILD_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) *, lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) AS kind FROM activity),
t AS (
  SELECT post_id, title, is_published,
         (SELECT COUNT(DISTINCT user_id) FROM likes l WHERE l.post_id = p.post_id) AS likes,
         (SELECT COUNT(*) FROM comments c WHERE c.post_id = p.post_id AND c.is_deleted = false) AS comments,
         (SELECT COUNT(*) FROM ev WHERE ev.post_id = p.post_id AND kind = 'view') AS views
  FROM posts p)
SELECT 'post:' || post_id AS key, '' AS member,
       CAST(json_object('id', post_id, 'title', title, 'likes', likes, 'views', views) AS VARCHAR) AS value,
       CAST(1800 AS BIGINT) AS ttl_s FROM t
UNION ALL SELECT 'post:' || post_id || ':stats', 'likes', CAST(likes AS VARCHAR), NULL FROM t
UNION ALL SELECT 'post:' || post_id || ':stats', 'comments', CAST(comments AS VARCHAR), NULL FROM t
UNION ALL SELECT 'post:' || post_id || ':stats', 'views', CAST(views AS VARCHAR), NULL FROM t
UNION ALL SELECT 'trending:posts', CAST(post_id AS VARCHAR),
       (20 * likes + 30 * comments + views) // 10 || '.' || (20 * likes + 30 * comments + views) % 10, NULL
  FROM t WHERE is_published
UNION ALL SELECT DISTINCT 'user:' || user_id || ':liked', CAST(post_id AS VARCHAR), '', CAST(NULL AS BIGINT) FROM likes
UNION ALL SELECT 'user:' || user_id || ':activity',
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, event_id DESC) AS VARCHAR), payload, NULL FROM ev
"""
