"""Change jobs: document appends, partial updates, renames and deletes.

Each job writes its new snapshot or tables to ``out_dir`` (a fresh folder
under the checkpoint root by default) and returns the per-change outcome.
Inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import accounts, erasure, history
from inkwell.operators import mutations as mut
from inkwell.session import materialize, scratch_path
from inkwell.sources import Tables


def _write(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def add_likes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    outcomes, new_docs = mut.add_likes(t.post_docs, t.likes, t.users)
    _write(new_docs, out_dir or scratch_path(spark, "add_likes"))
    return outcomes


def add_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    outcomes, new_docs = mut.add_comments(t.post_docs, t.comments, t.users)
    _write(new_docs, out_dir or scratch_path(spark, "add_comments"))
    return outcomes


def add_replies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    outcomes, new_docs = mut.add_replies(t.post_docs, t.comments, t.users)
    _write(new_docs, out_dir or scratch_path(spark, "add_replies"))
    return outcomes


def document_engagement_apply(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    outcomes, new_docs = mut.document_engagement_apply(t.post_docs, t.likes, t.comments, t.users)
    _write(new_docs, out_dir or scratch_path(spark, "document_engagement_apply"))
    return outcomes


def refresh_embedded_users(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    rewrites, new_docs = mut.refresh_embedded_users(t.post_docs, t.users, t.user_changes)
    _write(new_docs, out_dir or scratch_path(spark, "refresh_embedded_users"))
    return rewrites


def update_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    path = out_dir or scratch_path(spark, "update_rows")
    _write(mut.update_rows(t.posts, t.post_changes), path)
    return spark.read.parquet(path)


def user_profile_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    path = out_dir or scratch_path(spark, "user_profile_updates")
    _write(mut.user_profile_updates(t.users, t.user_changes), path)
    return spark.read.parquet(path)


def soft_delete_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mut.soft_delete_comments(t.comments, t.removals)


def cascade_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove hard-deleted rows and their dependents; write the four remaining tables."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "cascade_delete")
    res = mut.cascade_delete(t.removals, t.users, t.posts, t.comments, t.likes)
    for name in ("users", "posts", "comments", "likes"):
        _write(res[name], f"{out_dir}/{name}")
    _write(res["removed"], f"{out_dir}/removed")
    return spark.read.parquet(f"{out_dir}/removed")


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.post_history(t.posts, t.post_changes)


def account_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts with equal emails; write ``merged`` (old and new user id) and the four tables after it."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "account_merge")
    pairs = accounts.accounts_to_merge(t.users).transform(materialize)
    _write(pairs, f"{out_dir}/merged")
    merged = accounts.merge_accounts(pairs, t.users, t.posts, t.comments, t.likes)
    for name, table in merged.items():
        _write(table, f"{out_dir}/{name}")
    return accounts.merge_report(pairs, *[spark.read.parquet(f"{out_dir}/{k}") for k in ("posts", "comments", "likes")])


def account_erasure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write post_docs, activity, searches, user_changes and cache_ops without the removed accounts; count what each had left."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "account_erasure")
    gone = erasure.erased_accounts(t.removals).transform(materialize)
    for name, table in erasure.without_accounts(gone, t.post_docs, t.activity, t.searches, t.user_changes, t.cache_ops).items():
        _write(table, f"{out_dir}/{name}.parquet")
    return erasure.erasure_report(gone, t.post_docs, t.activity, t.searches, t.user_changes, t.cache_ops)
