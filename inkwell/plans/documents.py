"""Document jobs: building the collections and reading the document dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import documents as docs
from inkwell.operators import unpacking
from inkwell.operators.search import distinct_phrases
from inkwell.session import materialize, scratch_path
from inkwell.sources import Tables
from inkwell.sources.documents_io import read_documents, write_documents


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.user_documents(Tables(spark, data_dir).users)


def document_store_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write user and post documents as nested Parquet and JSON Lines; return the post summary.

    Folders under ``out_dir``: ``users`` and ``posts`` (Parquet),
    ``users_json`` and ``posts_json`` (JSON Lines).
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "document_store_build")
    post_docs, summary = docs.build_post_documents(t.users, t.posts, t.likes, t.comments)
    write_documents(docs.user_documents(t.users), f"{out_dir}/users")
    write_documents(post_docs, f"{out_dir}/posts")
    for name in ("users", "posts"):
        write_documents(read_documents(spark, f"{out_dir}/{name}", name), f"{out_dir}/{name}_json",
                        fmt="json")
    return summary


def doc_published_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.doc_published_feed(Tables(spark, data_dir).post_docs)


def doc_posts_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.doc_posts_by_author(Tables(spark, data_dir).post_docs)


def search_posts(spark: SparkSession, data_dir: str, literal: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    hits, _invalid = docs.search_posts(t.searches, t.post_docs, literal)
    return hits


def search_invalid_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of the title search: phrases that are not valid patterns."""
    return distinct_phrases(Tables(spark, data_dir).searches)[1]


def post_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return docs.post_lookup(t.activity, t.post_docs)


def doc_liked_by(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return docs.doc_liked_by(t.likes, t.post_docs)


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return docs.author_stats(t.users, t.post_docs)


def trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.trending_posts(Tables(spark, data_dir).post_docs)


def unnest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.unnest_documents(Tables(spark, data_dir).post_docs)


def stats_reconcile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report drifted counters and write a repaired snapshot to ``out_dir``."""
    out_dir = out_dir or scratch_path(spark, "stats_reconcile")
    report, repaired = docs.stats_reconcile(Tables(spark, data_dir).post_docs)
    repaired.write.parquet(out_dir)
    return report


def add_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the collection with a document for every post that had none; return the new documents.

    Existing documents are written unchanged, so a second run on the new
    collection adds nothing.
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "add_posts")
    added = docs.new_post_documents(t.post_docs, t.posts, t.users)
    t.post_docs.unionByName(added).write.parquet(out_dir)
    return added.drop("likes", "comments")


def docs_tables_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return docs.docs_tables_diff(t.post_docs, t.posts, t.likes)


def view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and the detail views, then scan post details with SQL."""
    from inkwell.sources.catalog import view_scan as scan
    return scan(spark, data_dir, "post_details")


def documents_to_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``likes`` and ``comments`` with the stored rows and those the documents embed; return the new rows."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "documents_to_tables")
    rows = unpacking.embedded_rows(t.post_docs, t.users, t.posts, t.likes, t.comments).transform(materialize)
    for name, table in (("likes", t.likes), ("comments", t.comments)):
        table.unionByName(unpacking.as_table(rows, name)).write.parquet(f"{out_dir}/{name}")
    return rows
