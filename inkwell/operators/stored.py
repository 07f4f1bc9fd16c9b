"""Stored tables with an index, so that a batch of changes reads only what it concerns.

``PostDocumentStore`` keeps post documents with an index from each user to the
documents that mention them; ``TakenValues`` keeps which values of unique
columns are taken.  Both number their batches like a stream does: a batch that
is repeated after a failure replaces its own rows and counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.integrity import duplicate_losers
from inkwell.operators.mutations import refresh_embedded_users
from inkwell.session import materialize
from inkwell.sources.tables import POST_DOCS
from inkwell.streaming.store import KeyedStore, latest_rows


def mentioned_users(docs: DataFrame) -> DataFrame:
    """``(user_id, _id)``: every user whom a document names as author, liker, commenter or replier, once."""
    users = F.concat(
        F.array("author.userId"), F.coalesce("likes.userId", F.array()), F.coalesce("comments.userId", F.array()),
        F.coalesce(F.flatten(F.transform("comments", lambda c: F.coalesce(c["replies"]["userId"], F.array()))), F.array()))
    return docs.select(F.explode(F.array_distinct(users)).alias("user_id"), "_id").where("user_id is not null")


class PostDocumentStore:
    """Post documents in hash buckets of their id, indexed by the users they mention."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16) -> None:
        self.documents = KeyedStore(spark, f"{root}/documents", POST_DOCS, ["_id"], latest_rows("_id"), buckets)
        self.mentions = KeyedStore(
            spark, f"{root}/mentions", "user_id bigint, _id bigint", ["user_id"],
            lambda rows: rows.groupBy("user_id", "_id").agg(F.max("batch_id").alias("batch_id")), buckets)

    def put(self, docs: DataFrame, batch_id: int) -> None:
        """Add documents, or replace those with the same ``_id``."""
        stored = self.documents.add(docs, batch_id)
        # An index entry may outlive its mention: the document is then read in vain, but none is missed.
        self.mentions.add(mentioned_users(stored), batch_id)

    def rows(self) -> DataFrame:
        """All documents as they stand."""
        return self.documents.rows().drop("batch_id")

    def mentioning(self, users: DataFrame, before: int | None = None) -> DataFrame:
        """The documents that mention one of ``users`` (column ``user_id``), read from their buckets only."""
        ids = self.mentions.rows_of(users, before).select("_id").distinct().transform(materialize)
        return self.documents.fold(self.documents.rows_of(ids, before)).drop("batch_id")

    def rename_users(self, users: DataFrame, user_changes: DataFrame, batch_id: int) -> DataFrame:
        """Carry changed names into the documents that mention those users; returns ``_id`` and ``rewritten`` names of each."""
        docs = self.mentioning(user_changes.select("user_id").distinct(), batch_id)
        rewrites, renamed = refresh_embedded_users(docs, users, user_changes)
        self.put(renamed.join(rewrites, "_id", "left_semi"), batch_id)
        return rewrites


class TakenValues:
    """Which values of a table's unique columns are taken, and by which row."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16) -> None:
        self.store = KeyedStore(
            spark, root, "name string, value string, row_id bigint", ["name", "value"], latest_rows("name", "value"), buckets)

    def check(self, rows: DataFrame, id_col: str, columns: Sequence[str], batch_id: int) -> DataFrame:
        """``(id, reason)`` for each new row: the first column on which it repeats a value, NULL if none.

        A value belongs to the row that brought it first; within a batch, to the
        earliest ``created_at`` (NULL last), then the lowest id.  If batches come in
        that order, the outcome is that of checking all rows at once.  The stored
        table is not read, and of the index only the buckets of the new values.
        """
        alive = rows.select(id_col, "created_at", *columns).transform(materialize)
        lost, taken = [], []
        for name in columns:
            named = alive.where(F.col(name).isNotNull()).select(F.lit(name).alias("name"), F.col(name).alias("value"), F.col(id_col).alias("row_id"))
            held = self.store.rows_of(named, batch_id).select("name", "value")
            repeats = named.join(held, ["name", "value"], "left_semi").select(F.col("row_id").alias(id_col))
            rejected = repeats.union(duplicate_losers(alive.join(repeats, id_col, "left_anti"), id_col, name)).transform(materialize)
            alive = alive.join(rejected, id_col, "left_anti").transform(materialize)
            lost.append(rejected.withColumn("reason", F.lit(f"duplicate:{name}")))
            taken.append(alive.where(F.col(name).isNotNull()).select(F.lit(name).alias("name"), F.col(name).alias("value"), F.col(id_col).alias("row_id")))
        for parts in (lost, taken):
            while len(parts) > 1:
                parts.append(parts.pop().unionByName(parts.pop()))
        self.store.add(taken[0], batch_id)
        return rows.select(id_col).join(lost[0], id_col, "left")
