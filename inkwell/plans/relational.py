"""Jobs over the flat tables: feeds, views and per-user and per-author reports.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import related
from inkwell.operators import relational as rel
from inkwell.sources import Tables


def post_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.post_details(t.posts, t.users, t.likes, t.comments)


def comment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.comment_details(t.comments, t.users, t.posts)


def published_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.published_feed(t.posts, t.users, t.likes, t.comments)


def posts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.posts_by_user(t.posts, t.users, t.likes, t.comments)


def most_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.most_liked(t.posts, t.users, t.likes)


def post_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.post_comments(t.comments, t.users)


def trending_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.trending_recent(t.posts, t.users, t.likes, t.comments)


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return related.related_posts(t.posts, t.likes)


def has_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.has_liked(t.activity, t.likes)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.user_activity_summary(t.users, t.posts, t.likes, t.comments)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.table_counts(t.users, t.posts)


def author_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rel.author_engagement_report(t.users, t.posts, t.likes, t.comments, t.activity)
