"""Jobs over the activity stream, the search log and like timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import activity as act
from inkwell.operators import search
from inkwell.sources import Tables


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.daily_engagement(Tables(spark, data_dir).activity)


def search_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.search_activity_summary(Tables(spark, data_dir).searches)


def post_login_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.post_login_activity(Tables(spark, data_dir).activity)


def approx_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.approx_distinct_viewers(Tables(spark, data_dir).activity)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.approx_daily_active_users(Tables(spark, data_dir).activity)


def approx_heavy_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.approx_heavy_posts(Tables(spark, data_dir).activity)


def approx_like_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return act.approx_like_delay_quantiles(t.likes, t.posts)


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_visits(Tables(spark, data_dir).activity)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_retention(Tables(spark, data_dir).activity)


def search_success(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return search.search_success(t.searches, t.posts, t.activity)
