"""Integrity jobs: rule checks, deduplication, id assignment and the validated load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import integrity as integ
from inkwell.operators import slugs, threads
from inkwell.session import materialize, scratch_path
from inkwell.sources import Tables
from inkwell.sources.tables import table_path
from inkwell.sources.versions import new_version, publish


def column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return integ.column_check(t.users, t.posts, t.comments)


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return integ.unique_check(t.users, t.posts)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return integ.foreign_key_check(t.users, t.posts, t.likes, t.comments)


def dedupe_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return integ.dedupe_likes(Tables(spark, data_dir).likes)


def slug_backfill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the posts with a slug of their own each; return every post's slug and whether it is new."""
    t = Tables(spark, data_dir)
    path = out_dir or scratch_path(spark, "slug_backfill")
    given = slugs.backfill_slugs(t.posts).transform(materialize)
    t.posts.drop("slug").join(given.drop("is_new"), "post_id").select(*t.posts.columns).write.parquet(path)
    return given


def discussion_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return threads.discussion_pages(t.comments, t.users)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return integ.assign_search_ids(Tables(spark, data_dir).searches)


def comment_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.comment_tree(Tables(spark, data_dir).comments)


def comment_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.comment_ancestors(Tables(spark, data_dir).comments)


def comment_thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.comment_thread_stats(Tables(spark, data_dir).comments)


def relational_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the four raw tables and write accepted tables plus a quarantine.

    Written are ``users``, ``posts``, ``likes`` and ``comments`` (accepted
    rows, typed, as ``Tables`` reads them), ``quarantine`` (rejected rows with
    reasons and the raw row as JSON) and ``report``.  A later load into the
    same ``out_dir`` replaces an earlier one in a single step, once it is
    complete; one that breaks off changes nothing.
    """
    t = Tables(spark, data_dir)
    base = out_dir or scratch_path(spark, "relational_load")
    out_dir = new_version(base)
    res = integ.relational_load(t.users, t.posts, t.likes, t.comments)
    for name in ("users", "posts", "likes", "comments"):
        res[name].write.parquet(table_path(out_dir, name))
    # Write the report once; the quarantine is derived from the written copy.
    res["report"].write.parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    rejected = report.where(~F.col("accepted"))
    raws = []
    for name, df in (("users", t.users), ("posts", t.posts), ("likes", t.likes.distinct()),
                     ("comments", t.comments)):
        id_col = integ.ID_COLUMN[name]
        raw = df.select(F.col(id_col).alias("row_id"),
                        F.to_json(F.struct(*df.columns)).alias("raw_row"))
        raws.append(rejected.where(F.col("table_name") == name).join(raw, "row_id", "inner"))
    quarantine = raws[0]
    for r in raws[1:]:
        quarantine = quarantine.unionByName(r)
    quarantine.select("table_name", "row_id", "reasons", "raw_row").write.parquet(f"{out_dir}/quarantine")
    publish(spark, base, out_dir)
    return report
