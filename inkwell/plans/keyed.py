"""Jobs over the cache-command log, the like log and the activity stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.payloads import encode
from inkwell.operators import cache_aside, cache_build, keyed
from inkwell.session import materialize, scratch_path
from inkwell.sources import Tables
from inkwell.sources.versions import current_version, new_version, publish


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.leaderboard(Tables(spark, data_dir).cache_ops)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.recent_activity(Tables(spark, data_dir).activity)


def liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.liked_sets(Tables(spark, data_dir).likes)


def post_stats_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.post_stats_map(Tables(spark, data_dir).cache_ops)


def hit_miss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.hit_miss_counts(Tables(spark, data_dir).cache_ops)


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.cache_hit_ratio(Tables(spark, data_dir).cache_ops)


def session_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.session_validity(Tables(spark, data_dir).cache_ops)


def post_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.post_snapshot(Tables(spark, data_dir).cache_ops)


def search_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return keyed.search_snapshot(t.searches, t.posts)[0]


def cache_store_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the cache from the tables and publish it as the version that readers of ``out_dir`` see."""
    t = Tables(spark, data_dir)
    base = out_dir or scratch_path(spark, "cache_store_build")
    version = new_version(base)
    cache_build.cache_elements(t.posts, t.likes, t.comments, t.activity).write.parquet(f"{version}/cache.parquet")
    publish(spark, base, version)
    return spark.read.parquet(f"{version}/cache.parquet")


def cache_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cache_aside.cache_lifetimes(t.cache_ops, t.post_changes, t.likes)


def snapshot_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay post lookups cache-aside; write rebuilt summaries and per-lookup outcomes.

    Folders under ``out_dir``: ``snapshot`` (key, JSON value, written_at,
    expires_at of each rebuilt summary) and ``outcomes`` (seq, key, hit).
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "snapshot_refresh")
    res = cache_aside.snapshot_refresh(t.cache_ops, t.posts, t.likes)
    value = encode(F.struct(F.col("post_id").alias("id"), "title", "likes"))
    res["rebuilt"].select("key", value.alias("value"), "written_at", "expires_at").write.parquet(f"{out_dir}/snapshot")
    served = materialize(res["served"])
    served.select("seq", "key", (F.col("source") == "cache").alias("hit")).write.parquet(f"{out_dir}/outcomes")
    return served


def snapshot_refresh_onwards(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Serve only the lookups logged since the last run on ``out_dir``, and return them.

    The log grows at its end (``seq`` rises).  Each run keeps, as a new version
    in ``out_dir``, the write that governs each key and how far it has read;
    the next run starts from there.  A run that breaks off changes nothing and
    is simply repeated.  Summaries keep the title and likes they were built with.
    """
    t = Tables(spark, data_dir)
    last, version = current_version(spark, out_dir), new_version(out_dir)
    new, ops, reached = t.cache_ops, t.cache_ops, -1
    if last != out_dir:
        reached = spark.read.parquet(f"{last}/reached").first().seq
        new = t.cache_ops.where(F.col("seq") > reached)
        ops = new.unionByName(spark.read.parquet(f"{last}/writes"), allowMissingColumns=True)
    served = cache_aside.snapshot_refresh(ops, t.posts, t.likes)["served"]
    served.write.parquet(f"{version}/served")
    served = spark.read.parquet(f"{version}/served")
    cache_aside.governing_writes(ops, served).write.parquet(f"{version}/writes")
    new.agg(F.coalesce(F.max("seq"), F.lit(reached)).cast("bigint").alias("seq")).write.parquet(f"{version}/reached")
    publish(spark, out_dir, version)
    return served
