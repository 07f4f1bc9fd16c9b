"""Reports that compare the flat tables, the documents, the cache and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import entity_key, event_type, is_live
from inkwell.operators import documents, integrity, threads


def integrity_report(users: DataFrame, posts: DataFrame, likes: DataFrame,
                     comments: DataFrame, post_docs: DataFrame) -> DataFrame:
    """Violations per (table, rule): nulls, lengths, duplicates, dangling references,
    broken threads and drifted document counters.

    Columns: ``table_name, rule, violations``; only rules with at least one
    violation appear.
    """
    col_rules = integrity.column_check(users, posts, comments).select(
        "table_name", F.explode("reasons").alias("rule"))
    uniq = integrity.unique_check(users, posts).where(~F.col("accepted")).select(
        "table_name", F.col("reason").alias("rule"))
    fks = integrity.foreign_key_check(users, posts, likes, comments).select(
        "table_name", F.explode("missing").alias("_m")).select(
        "table_name", F.concat(F.lit("missing:"), F.col("_m")).alias("rule"))
    distinct_likes = likes.distinct()
    repeated_rows = likes.groupBy("like_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1).select(F.lit("likes").alias("table_name"),
                                F.lit("duplicate:row").alias("rule"))
    firsts = integrity.dedupe_likes(distinct_likes).select("like_id")
    repeated_pairs = distinct_likes.join(firsts, "like_id", "left_anti").select(
        F.lit("likes").alias("table_name"), F.lit("duplicate:pair").alias("rule"))
    broken = threads.comment_tree(comments).where(F.col("status") != "ok").select(
        F.lit("comments").alias("table_name"), F.concat(F.lit("thread:"), F.col("status")).alias("rule"))
    report, _ = documents.stats_reconcile(post_docs)
    drift = report.select(
        F.lit("post_docs").alias("table_name"),
        F.explode(F.array_compact(F.array(
            F.when(F.col("cached_like_count") != F.col("actual_like_count"),
                   F.lit("drift:likeCount")),
            F.when(F.col("cached_comment_count") != F.col("actual_comment_count"),
                   F.lit("drift:commentCount"))))).alias("rule"))
    everything = (col_rules.unionByName(uniq).unionByName(fks).unionByName(repeated_rows)
                  .unionByName(repeated_pairs).unionByName(broken).unionByName(drift))
    return everything.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations"))


INTEGRITY_REPORT_SQL = f"""
WITH cc AS ({integrity.COLUMN_CHECK_SQL}),
uq AS ({integrity.UNIQUE_CHECK_SQL}),
fk AS ({integrity.FOREIGN_KEY_CHECK_SQL}),
tr AS ({threads.COMMENT_TREE_SQL}),
sr AS ({documents.STATS_RECONCILE_SQL}),
dl AS (SELECT DISTINCT like_id, user_id, post_id, created_at FROM likes),
fl AS ({integrity.DEDUPE_LIKES_SQL}),
rules AS (
  SELECT table_name, unnest(reasons) AS rule FROM cc
  UNION ALL SELECT table_name, reason FROM uq WHERE NOT accepted
  UNION ALL SELECT table_name, 'missing:' || unnest(missing) FROM fk
  UNION ALL SELECT 'likes', 'duplicate:row' FROM likes GROUP BY like_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'likes', 'duplicate:pair' FROM dl WHERE like_id NOT IN (SELECT like_id FROM fl)
  UNION ALL SELECT 'comments', 'thread:' || status FROM tr WHERE status <> 'ok'
  UNION ALL SELECT 'post_docs', 'drift:likeCount' FROM sr
            WHERE cached_like_count <> actual_like_count
  UNION ALL SELECT 'post_docs', 'drift:commentCount' FROM sr
            WHERE cached_comment_count <> actual_comment_count)
SELECT table_name, rule, CAST(COUNT(*) AS BIGINT) AS violations FROM rules GROUP BY ALL
"""


def engagement_reconcile(posts: DataFrame, likes: DataFrame, comments: DataFrame, post_docs: DataFrame,
                         cache_ops: DataFrame, activity: DataFrame) -> DataFrame:
    """Likes, comments and views of every post as each store counts them, none corrected by another.

    A post without a document or without cache counters has NULL there.
    """
    liked = likes.select("post_id", "user_id").distinct().groupBy("post_id").agg(F.count(F.lit(1)).alias("table_likes"))
    commented = comments.where(is_live()).groupBy("post_id").agg(F.count(F.lit(1)).alias("table_comments"))
    documented = post_docs.select(F.col("_id").alias("post_id"), *[
        F.col(f"stats.{k}Count").alias(f"doc_{k}s") for k in ("like", "comment", "view")])
    cached = cache_ops.where((F.col("op") == "hincrby") & F.col("key").startswith("post:")).groupBy("key").agg(*[
        F.sum(F.when(F.col("field") == k, F.col("delta"))).alias(f"cache_{k}") for k in ("likes", "comments", "views")])
    seen = activity.select("post_id", "event_id", event_type().alias("_type")).where(
        F.col("post_id").isNotNull() & F.col("_type").isin("like", "comment", "view")).distinct()
    seen = seen.groupBy("post_id").agg(*[F.count_if(F.col("_type") == k).alias(f"event_{k}s") for k in ("like", "comment", "view")])
    out = posts.select("post_id", entity_key("post", "post_id", "stats").alias("key"))
    for counts, on in ((liked, "post_id"), (commented, "post_id"), (documented, "post_id"), (cached, "key"), (seen, "post_id")):
        out = out.join(counts, on, "left")
    columns = [f"{store}_{kind}" for kind in ("likes", "comments", "views") for store in ("table", "doc", "cache", "event")]
    columns.remove("table_views")
    out = out.fillna(0, [c for c in columns if c.startswith(("table_", "event_"))])
    return out.select("post_id", *[F.col(c).cast("bigint").alias(c) for c in columns])


ENGAGEMENT_RECONCILE_SQL = """
WITH e AS (SELECT post_id, event_id, lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) AS kind FROM activity),
c AS (SELECT key, SUM(delta) FILTER (field = 'likes') AS likes, SUM(delta) FILTER (field = 'comments') AS comments,
             SUM(delta) FILTER (field = 'views') AS views FROM cache_ops WHERE op = 'hincrby' GROUP BY key),
l AS (SELECT post_id, COUNT(DISTINCT user_id) AS n FROM likes GROUP BY post_id),
m AS (SELECT post_id, COUNT(*) FILTER (is_deleted = false) AS n FROM comments GROUP BY post_id),
a AS (SELECT post_id, COUNT(DISTINCT event_id) FILTER (kind = 'like') AS likes,
             COUNT(DISTINCT event_id) FILTER (kind = 'comment') AS comments,
             COUNT(DISTINCT event_id) FILTER (kind = 'view') AS views FROM e GROUP BY post_id)
SELECT p.post_id, COALESCE(l.n, 0), d.stats.likeCount, c.likes, COALESCE(a.likes, 0),
       COALESCE(m.n, 0), d.stats.commentCount, c.comments, COALESCE(a.comments, 0),
       d.stats.viewCount, c.views, COALESCE(a.views, 0)
FROM posts p LEFT JOIN l USING (post_id) LEFT JOIN m USING (post_id) LEFT JOIN a USING (post_id)
LEFT JOIN post_docs d ON d._id = p.post_id LEFT JOIN c ON c.key = 'post:' || p.post_id || ':stats'
"""
