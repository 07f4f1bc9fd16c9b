"""Merging accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import strip_ws
from inkwell.operators.integrity import dedupe_likes

#: Compares letters only: neither case nor accents matter, spaces and punctuation do.
LETTERS_ONLY = "UNICODE_CI_AI"


def accounts_to_merge(users: DataFrame, collation: str = LETTERS_ONLY) -> DataFrame:
    """``(user_id, kept_id)`` for every account whose email an account that stays also has.

    Of the accounts with one email the earliest ``created_at`` (NULL last),
    then the lowest id, stays.  NULL and blank emails match nothing.
    """
    keyed = users.where(strip_ws("email") != "").select("user_id", "created_at", F.collate("email", collation).alias("_email"))
    kept = keyed.groupBy("_email").agg(
        F.min(F.struct(F.col("created_at").isNull(), "created_at", "user_id")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    kept = kept.where("_n > 1").select("_email", F.col("_first.user_id").alias("kept_id"))
    return keyed.join(kept, "_email").where("user_id != kept_id").select("user_id", "kept_id")


def merge_accounts(pairs: DataFrame, users: DataFrame, posts: DataFrame, comments: DataFrame,
                   likes: DataFrame) -> dict[str, DataFrame]:
    """The tables after merging: merged accounts are gone, what they wrote and liked belongs to the one that stays.

    One like per user and post is left: the earliest, then the one with the lowest id.
    """
    def moved(table: DataFrame) -> DataFrame:
        owned = table.join(pairs, "user_id", "left").withColumn("user_id", F.coalesce("kept_id", "user_id"))
        return owned.select(*table.columns)

    return {"users": users.join(pairs, "user_id", "left_anti"), "posts": moved(posts), "comments": moved(comments),
            "likes": dedupe_likes(moved(likes)).select(*likes.columns)}


def merge_report(pairs: DataFrame, posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """Per account that took others in: how many, and what it owns in the merged tables."""
    out = pairs.groupBy(F.col("kept_id").alias("user_id")).agg(F.count(F.lit(1)).alias("merged"))
    for name, table in (("posts", posts), ("comments", comments), ("likes", likes)):
        out = out.join(table.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)), "user_id", "left")
    return out.select("user_id", "merged", *[F.coalesce(k, F.lit(0)).alias(k) for k in ("posts", "comments", "likes")])
