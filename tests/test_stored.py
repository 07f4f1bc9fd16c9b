"""Stored tables that are changed batch by batch, compared with the same work on whole tables."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from inkwell.operators.integrity import unique_labels
from inkwell.operators.stored import PostDocumentStore, TakenValues
from inkwell.plans import keyed
from inkwell.sources import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookups_served_in_two_runs_equal_one_replay(spark, data_root, tmp_path, folder):
    data, grown = os.path.join(data_root, folder), str(tmp_path / "log")
    t = Tables(spark, data)
    middle = t.cache_ops.agg(F.percentile("seq", 0.5)).first()[0]
    for name in ("posts", "likes"):
        getattr(t, name).write.parquet(f"{grown}/{name}.parquet")
    t.cache_ops.where(F.col("seq") <= middle).write.parquet(f"{grown}/cache_ops.parquet")
    first = keyed.snapshot_refresh_onwards(spark, grown, str(tmp_path / "store"))
    t.cache_ops.where(F.col("seq") > middle).write.mode("append").parquet(f"{grown}/cache_ops.parquet")
    second = keyed.snapshot_refresh_onwards(spark, grown, str(tmp_path / "store"))
    assert first.count() and second.agg(F.min("seq")).first()[0] > middle
    whole = keyed.snapshot_refresh(spark, data)
    assert oracle.rows_of_spark(first.union(second)) == oracle.rows_of_spark(whole)
    assert keyed.snapshot_refresh_onwards(spark, grown, str(tmp_path / "store")).count() == 0


def test_only_buckets_of_mentioning_documents_are_read(spark, sf001, tmp_path):
    docs = Tables(spark, sf001).post_docs
    store = PostDocumentStore(spark, str(tmp_path / "store"), buckets=64)
    store.put(docs.withColumn("author", F.col("author").withField("userId", F.col("_id") + 1_000_000)), 0)
    one = docs.agg(F.min("_id")).first()[0]
    found = store.mentioning(spark.createDataFrame([(one + 1_000_000,)], "user_id bigint"))
    assert [r._id for r in found.collect()] == [one]
    read, stored = ([f for f in df.inputFiles() if "/store/documents/" in f] for df in (found, store.rows()))
    assert len(read) == 1 < len(stored)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_values_checked_in_batches_equal_one_check(spark, data_root, tmp_path, folder):
    users = Tables(spark, os.path.join(data_root, folder)).users
    again = users.where("user_id % 5 = 0").withColumn("user_id", F.col("user_id") + 1_000_000).withColumn(
        "email", F.when(F.col("user_id") % 2 == 0, F.col("email")))
    users = users.unionByName(again)
    middle = F.lit(users.agg(F.percentile_approx("created_at", 0.5)).first()[0])
    early = F.coalesce(F.col("created_at") <= middle, F.lit(False))
    taken = TakenValues(spark, str(tmp_path / "taken"))
    got = taken.check(users.where(early), "user_id", ["username", "email"], 0).union(
        taken.check(users.where(~early), "user_id", ["username", "email"], 1))
    assert oracle.rows_of_spark(got) == oracle.rows_of_spark(unique_labels(users, "user_id", ["username", "email"]))
