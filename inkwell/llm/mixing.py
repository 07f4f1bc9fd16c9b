"""Mixing sources to target weights by systematic sampling.

Every source gets a share of all words by its weight, but no more than a
fixed number of passes over its own words.  Within a source the documents'
expected copies are added up in order of size; a document is emitted once for
each whole number that the running total, shifted by one random offset,
crosses.  So each source comes out near its target, long and short documents
alike, and a rerun gives the same mix.  Where a few long documents hold much of
a source, they are sampled first, and the expected copies of the short ones
follow from the words still open.  Of some offsets drawn, the one that comes
nearest is taken.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.ranking import positions
from inkwell.llm.columns import unused
from inkwell.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents with more than this share of their source's target are sampled first, and the shorter ones make up the rest.
LONG_SHARE = 0.05
#: Random offsets drawn; each source takes the one that brings it nearest its target.
OFFSETS = 32


def cyclic_weights(sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the cycle's values in turn over the sources in code-point order, NULL last.

    ``sources`` has one row per source, so the single ordered pass is short.
    """
    values = F.array(*[F.lit(float(x)) for x in cycle])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(values, F.pmod(place, F.lit(len(cycle)))))


def targets(sources: DataFrame, most_passes: float = 3) -> DataFrame:
    """Add ``target``: each source's words in the mix (columns source, source_size, weight).

    The targets add up to all words.  A source stops at ``most_passes`` times
    its size and what it leaves goes to the others by weight.  With sources
    ordered by how soon they fill up, the last level that fills no further
    source is the share per unit of weight.
    """
    room = F.col("source_size") * F.lit(float(most_passes))
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = sources.withColumn("_level", level).withColumn("_full", room / F.col("weight") <= F.col("_level"))
    share = F.first(F.when(~F.col("_full"), F.col("_level")), ignorenulls=True).over(whole)
    return leveled.withColumn("target", F.coalesce(F.least(room, share * F.col("weight")), room)).drop("_level", "_full")


def _copies(offset: Column) -> Column:
    """Whole numbers that the running total of expected copies crosses at a document."""
    return F.floor(F.col("_place") * F.col("_rate") + offset) - F.floor((F.col("_place") - 1) * F.col("_rate") + offset)


def mix_amounts(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), most_passes: float = 3,
                seed: int = 1) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs doc_id, source and text.  Returns one row per input row:
    doc_id, size (words; 0 for NULL), source_size, target (both of its
    source), taken (words the mix takes, repeats counted), source, copies and
    text_key (a hash of the text).  Documents with a NULL source form a source
    of their own.  Repeated rows are documents of their own.
    """
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = materialize(sizes, "mixing")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    aims = materialize(targets(cyclic_weights(per_source, cycle), most_passes), "mixing")
    placed = positions(sizes, [F.col("size"), F.col("doc_id"), F.col("text_key")], ["source"], "_place")
    aims = aims.select(F.col("source").alias("_source"), "source_size", "target")
    placed = placed.join(aims, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("_long", F.col("size") > F.col("target") * LONG_SHARE)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = random.Random(seed)
    offsets = [F.lit(drawn.random()) for _ in range(OFFSETS)]

    def sampled(rows: DataFrame, aim: Column) -> DataFrame:
        """Per source, the offset whose words (``words``) come nearest ``aim``, and the size of all its rows."""
        tried = F.array(*[F.struct(F.abs(F.sum(F.col("size") * _copies(offset)) - aim).alias("error"), offset.alias("offset"),
                                   F.sum(F.col("size") * _copies(offset)).alias("words")) for offset in offsets])
        return rows.groupBy("source").agg(F.array_min(tried).alias("_best"), F.sum("size").alias("_size")).select(
            F.col("source").alias("_source"), F.col("_best.offset").alias("_offset"), F.col("_best.words").alias("_words"), "_size")

    same = F.col("source").eqNullSafe(F.col("_source"))
    long = placed.where("_long").withColumn("_rate", rate)
    found = materialize(sampled(long, F.sum(F.col("size") * F.col("_rate"))), "mixing")
    long = long.join(found, same).drop("_source", "_size", "_words")
    # The short documents make up for what the long ones take too much or too little.
    open_words = F.col("target") - F.coalesce("_words", F.lit(0))
    short_size = F.col("source_size") - F.coalesce("_size", F.lit(0))
    short = placed.where("not _long").join(found, same, "left").withColumn("_open", open_words).withColumn("_rate", F.when(
        short_size > 0, F.least(F.greatest(F.col("_open") / short_size, F.lit(0.0)), F.lit(float(most_passes)))).otherwise(0.0)).drop(
        "_source", "_offset", "_words", "_size")
    short = short.join(sampled(short, F.first("_open")), same).drop("_source", "_size", "_words", "_open")
    placed = long.unionByName(short)
    return placed.withColumn("copies", _copies(F.col("_offset"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies", "text_key")


def mix_documents(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), most_passes: float = 3,
                  seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as ``mix_amounts`` says, with all its columns.

    Rows equal in doc_id, source and text are written as one row's copies.
    """
    keys = ["doc_id", "source", "text_key"]
    amounts = mix_amounts(docs, cycle, most_passes, seed).where("copies > 0").groupBy(*keys).agg(
        F.sum("copies").alias("copies"))
    key, copies, copy = unused(docs, "key", "copies", "copy")
    amounts = amounts.select(F.struct(*keys).alias(key), F.col("copies").alias(copies))
    keyed = docs.withColumn(key, F.struct("doc_id", "source", F.xxhash64("text").alias("text_key")))
    distinct = keyed.join(amounts, key).dropDuplicates([key])
    return distinct.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies)))).select(*docs.columns)
