"""Loading what post documents embed into the relational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.operators.integrity import assign_ids, high_water
from inkwell.sources.catalog import with_defaults
from inkwell.sources.tables import SCHEMAS

ROW = ("table_name string, row_id bigint, parent_id bigint, post_id bigint, user_id bigint, source_id bigint, content string, "
       "created_at timestamp, updated_at timestamp, is_deleted boolean")


def embedded_rows(docs: DataFrame, users: DataFrame, posts: DataFrame, likes: DataFrame, comments: DataFrame,
                  load_time: dt.datetime | None = None) -> DataFrame:
    """New likes and comments rows for the elements of post documents, with ids above all stored ones.

    A like is new if ``likes`` has none by that user for that post; of several
    the earliest counts.  Every comment and reply is new.  Elements of
    unknown users or posts are left out, and replies to a comment left out.
    Replies have no update time of their own and take the load time.
    """
    known = docs.join(posts.select(F.col("post_id").alias("_id")), "_id", "left_semi")
    liked = known.select(F.col("_id").alias("post_id"), F.explode("likes").alias("e")).groupBy(
        "post_id", F.col("e.userId").alias("user_id")).agg(F.min("e.likedAt").alias("created_at"))
    liked = liked.join(users, "user_id", "left_semi").join(likes, ["user_id", "post_id"], "left_anti")
    liked = assign_ids(liked.withColumn("_place", F.struct("post_id", "user_id")), "_place", high_water(likes, "like_id"), "row_id")

    written = known.select(F.col("_id").alias("post_id"), F.posexplode("comments").alias("position", "e")).withColumn(
        "user_id", F.col("e.userId")).join(users, "user_id", "left_semi")
    tops = written.select("post_id", "position", F.lit(-1).alias("reply"), "user_id", F.col("e.commentId").alias("source_id"),
                          "e.content", F.col("e.createdAt").alias("created_at"), F.col("e.updatedAt").alias("updated_at"),
                          F.col("e.isDeleted").alias("is_deleted"))
    replies = written.select("post_id", "position", F.posexplode("e.replies").alias("reply", "r")).select(
        "post_id", "position", "reply", F.col("r.userId").alias("user_id"), F.col("r.commentId").alias("source_id"), "r.content",
        F.col("r.createdAt").alias("created_at"), (F.lit(load_time).cast("timestamp") if load_time else F.current_timestamp()).alias(
            "updated_at"), F.col("r.isDeleted").alias("is_deleted")).join(users.select("user_id"), "user_id", "left_semi")
    said = assign_ids(tops.unionByName(replies).withColumn("_place", F.struct("post_id", "position", "reply")), "_place",
                      high_water(comments, "comment_id"), "row_id")
    parents = said.where("reply < 0").select("post_id", "position", F.lit(True).alias("_answers"), F.col("row_id").alias("parent_id"))
    said = said.withColumn("_answers", F.col("reply") >= 0).join(parents, ["post_id", "position", "_answers"], "left")
    return _rows(liked, "likes").unionByName(_rows(said, "comments"))


def _rows(found: DataFrame, table: str) -> DataFrame:
    fields = [x.rsplit(" ", 1) for x in ROW.split(", ")]
    found = found.withColumn("table_name", F.lit(table))
    return found.select(*[(F.col(name) if name in found.columns else F.lit(None)).cast(kind).alias(name) for name, kind in fields])


def as_table(rows: DataFrame, table: str) -> DataFrame:
    """The new rows of one table, in that table's columns."""
    own = rows.where(F.col("table_name") == table).withColumnsRenamed(
        {"row_id": SCHEMAS[table].names[0], "parent_id": "parent_comment_id"})
    return with_defaults(own, table)
