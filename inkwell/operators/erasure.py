"""Erasing removed accounts from the data outside the relational tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import is_live


def erased_accounts(removals: DataFrame) -> DataFrame:
    """``user_id`` of every account with a hard removal request, whether or not it exists."""
    return removals.where("entity = 'user' and mode = 'hard'").select(F.col("entity_id").alias("user_id")).distinct()


def _sessions(cache_ops: DataFrame, gone: DataFrame) -> DataFrame:
    """``(user_id, key)``: the session keys that once held a session of each account."""
    holder = F.get_json_object("value", "$.userId").try_cast("bigint")
    sets = cache_ops.where((F.col("op") == "set") & F.col("key").startswith("session:"))
    return sets.select(holder.alias("user_id"), "key").join(gone, "user_id", "left_semi").distinct()


def _authored(docs: DataFrame, gone: DataFrame, how: str) -> DataFrame:
    return docs.join(gone.select(F.col("user_id").alias("_gone")), F.col("author.userId") == F.col("_gone"), how)


def _embedded(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(_id, user_id)`` of every like, and of every comment and reply, repeats included."""
    likes = docs.select("_id", F.explode("likes.userId").alias("user_id"))
    comments = docs.select("_id", F.explode("comments").alias("c"))
    writers = F.concat(F.array("c.userId"), F.coalesce("c.replies.userId", F.array()))
    return likes, comments.select("_id", F.explode(writers).alias("user_id"))


def erasure_report(gone: DataFrame, docs: DataFrame, activity: DataFrame, searches: DataFrame, user_changes: DataFrame,
                   cache_ops: DataFrame) -> DataFrame:
    """What each account of ``gone`` left: documents, likes and comments in other documents, events, searches, profile changes, sessions."""
    likes, comments = _embedded(_authored(docs, gone, "left_anti"))
    left = {
        "documents": docs.select(F.col("author.userId").alias("user_id")), "doc_likes": likes, "doc_comments": comments,
        "events": activity.select("user_id", "event_id").distinct(), "searches": searches, "profile_changes": user_changes,
        "sessions": _sessions(cache_ops, gone)}
    out = gone
    for name, rows in left.items():
        counts = rows.join(gone, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "user_id", "left")
    return out.na.fill(0, list(left))


def without_accounts(gone: DataFrame, docs: DataFrame, activity: DataFrame, searches: DataFrame, user_changes: DataFrame,
                     cache_ops: DataFrame) -> dict[str, DataFrame]:
    """The tables without the accounts of ``gone``.

    Their documents go, and their likes, comments and replies in others, with
    all replies under a comment that goes.  ``likeCount`` and ``commentCount`` fall
    by the likers and live comments lost.  No row of their session keys stays.
    """
    kept = _authored(docs, gone, "left_anti")
    likes, comments = _embedded(kept)
    touched = likes.union(comments).join(gone, "user_id", "left_semi").groupBy("_id").agg(F.collect_set("user_id").alias("_gone"))

    def stays(element: Column) -> Column:
        return F.coalesce(~F.array_contains("_gone", element["userId"]), F.lit(True))

    def likers(c: str) -> Column:
        return F.size(F.array_distinct(F.col(c)["userId"]))

    def live(c: str) -> Column:
        each = F.transform(c, lambda x: is_live(x["isDeleted"]).cast("int") + F.greatest(
            F.size(F.filter(x["replies"], lambda r: is_live(r["isDeleted"]))), F.lit(0)))
        return F.aggregate(each, F.lit(0), lambda total, n: total + n)

    remaining = F.transform(F.filter("comments", stays), lambda c: c.withField("replies", F.filter(c["replies"], stays)))
    cleaned = kept.join(touched, "_id").withColumns({"_likes": F.filter("likes", stays), "_comments": remaining})
    fewer = {"likeCount": likers("likes") - likers("_likes"), "commentCount": live("comments") - live("_comments")}
    stats = F.col("stats")
    for name, lost in fewer.items():
        stats = stats.withField(name, F.when(lost > 0, F.greatest(F.col(f"stats.{name}") - lost, F.lit(0))).otherwise(F.col(f"stats.{name}")))
    cleaned = cleaned.withColumn("stats", stats).withColumns({"likes": F.col("_likes"), "comments": F.col("_comments")})
    sessions = _sessions(cache_ops, gone).select("key")
    return {
        "post_docs": kept.join(touched, "_id", "left_anti").unionByName(cleaned.select(*docs.columns)),
        "activity": activity.join(gone, "user_id", "left_anti"), "searches": searches.join(gone, "user_id", "left_anti"),
        "user_changes": user_changes.join(gone, "user_id", "left_anti"), "cache_ops": cache_ops.join(sessions, "key", "left_anti")}


ACCOUNT_ERASURE_SQL = """
WITH g AS (SELECT DISTINCT entity_id AS user_id FROM removals WHERE entity = 'user' AND mode = 'hard'),
d AS (SELECT * FROM post_docs WHERE author.userId IS NULL OR author.userId NOT IN (SELECT user_id FROM g)),
l AS (SELECT unnest(likes).userId AS user_id FROM d),
c AS (SELECT unnest(comments) AS c FROM d),
w AS (SELECT c.userId AS user_id FROM c UNION ALL SELECT unnest(c.replies).userId FROM c)
SELECT user_id, (SELECT COUNT(*) FROM post_docs WHERE author.userId = g.user_id) AS documents,
       (SELECT COUNT(*) FROM l WHERE l.user_id = g.user_id) AS doc_likes,
       (SELECT COUNT(*) FROM w WHERE w.user_id = g.user_id) AS doc_comments,
       (SELECT COUNT(DISTINCT event_id) FROM activity a WHERE a.user_id = g.user_id) AS events,
       (SELECT COUNT(*) FROM searches s WHERE s.user_id = g.user_id) AS searches,
       (SELECT COUNT(*) FROM user_changes u WHERE u.user_id = g.user_id) AS profile_changes,
       (SELECT COUNT(DISTINCT key) FROM cache_ops o WHERE op = 'set' AND key LIKE 'session:%' AND json_valid(value)
          AND TRY_CAST(json_extract_string(value, '$.userId') AS BIGINT) = g.user_id) AS sessions
FROM g
"""
