"""Ranking and as-of helpers that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  A
viral post or a very active account can hold a large share of all rows, so
the helpers here sort globally with range partitioning (which splits a hot
key across many tasks), then stitch per-task results together with small
per-(key, task) summaries.  The sorted data is checkpointed once so that
both passes over it see the same rows in the same places, also after an
executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from inkwell.session import materialize

_RID, _PART = "_rank_rid", "_rank_part"


def _sorted_and_tagged(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    ordered = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys], *order)
    tagged = ordered.withColumn(_RID, F.monotonically_increasing_id())
    tagged = tagged.withColumn(_PART, F.shiftright(F.col(_RID), 33))
    return tagged.transform(materialize)


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rank_k{i}")
    cond = [left[_PART] == renamed[f"{_PART}_r"]]
    cond += [left[k].eqNullSafe(renamed[f"_rank_k{i}"]) for i, k in enumerate(keys)]
    joined = left.join(renamed, cond, "left")
    return joined.drop(f"{_PART}_r", *[f"_rank_k{i}" for i in range(len(keys))])


def positions(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
              name: str = "position") -> DataFrame:
    """Add a 1-based row number within ``partition_by`` following ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    result to be deterministic.  Equivalent to ``row_number()`` over a window,
    but no key is ever processed by a single task.
    """
    keys = list(partition_by)
    tagged = _sorted_and_tagged(df, keys, order)
    stats = tagged.groupBy(*keys, _PART).agg(
        F.min(_RID).alias("_rank_first"), F.count(F.lit(1)).alias("_rank_n"))
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.select(
        *keys, F.col(_PART).alias(f"{_PART}_r"),
        (F.col("_rank_first") - F.coalesce(F.sum("_rank_n").over(w), F.lit(0))).alias("_rank_base"))
    if not keys:
        # One row per task: bounded by the partition count, so broadcast it.
        stats = F.broadcast(stats)
    out = _key_join(tagged, stats, keys)
    out = out.withColumn(name, F.col(_RID) - F.col("_rank_base") + F.lit(1))
    return out.drop(_RID, _PART, "_rank_base")


def left_join(df: DataFrame, key: str, found: DataFrame, found_key: str) -> DataFrame:
    """Left join of ``found`` on a key that may be NULL.

    A plain left join sends all rows without a key to one task.  Here they are
    dealt out by the first column of ``df``, which should be its id.
    """
    dealt = F.coalesce(df[key], F.xxhash64(df[df.columns[0]]))
    return df.join(found, (df[key] == found[found_key]) & (dealt == found[found_key]), "left")


def carry_last(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
               value: Column, name: str, include_current: bool = False) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row within its key.

    With ``include_current`` false only strictly earlier rows count.  This is
    an as-of lookup (for example, the governing write of each read) that
    stays balanced when one key holds most rows.
    """
    return carry_each(df, partition_by, order, {name: value}, include_current)


def carry_each(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
               values: Mapping[str, Column], include_current: bool = False) -> DataFrame:
    """``carry_last`` for several values, each looked up on its own, with a single sort."""
    keys, names = list(partition_by), list(values)
    val, local, last, carried = ([f"_rank_{kind}{i}" for i in range(len(names))] for kind in ("val", "local", "last", "carry"))
    tagged = _sorted_and_tagged(df.withColumns(dict(zip(val, values.values()))), keys, order)
    w_local = Window.partitionBy(*keys, _PART).orderBy(_RID).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1)
    near = tagged.withColumns({to: F.last(v, ignorenulls=True).over(w_local) for to, v in zip(local, val)})
    per_task = tagged.groupBy(*keys, _PART).agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col(_RID))).alias(to) for to, v in zip(last, val)])
    w_carry = (Window.partitionBy(*keys) if keys else Window).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_task.select(*keys, F.col(_PART).alias(f"{_PART}_r"), *[
        F.last(v, ignorenulls=True).over(w_carry).alias(to) for to, v in zip(carried, last)])
    out = _key_join(near, carry, keys)
    out = out.withColumns({name: F.coalesce(a, b) for name, a, b in zip(names, local, carried)})
    return out.drop(_RID, _PART, *val, *local, *carried)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str]) -> DataFrame:
    """Keep, per key, the payload of the row that sorts first by ``order``.

    ``order`` is a list of ascending sort columns (use ``isNull()`` first to
    put NULLs last).  Implemented as a ``min`` over a struct, which Spark
    combines map-side, so a hot key never gathers its rows in one place.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p) for p in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def running_sum(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows at or before each row within its key.

    A balanced cumulative sum: used for rank and range counts (how many
    events precede a point in time) without pairing rows of a key.
    """
    return _running(df, partition_by, order, value, name, F.sum,
                    lambda own, earlier: own + F.coalesce(earlier, F.lit(0)))


def running_max(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` at or before each row within its key, balanced like ``running_sum``."""
    return _running(df, partition_by, order, value, name, F.max, F.greatest)


def _running(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], value: Column, name: str,
             aggregate: Callable[[str], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    keys = list(partition_by)
    tagged = _sorted_and_tagged(df.withColumn("_rank_val", value), keys, order)
    w_local = Window.partitionBy(*keys, _PART).orderBy(_RID).rowsBetween(
        Window.unboundedPreceding, 0)
    local = tagged.withColumn("_rank_local", aggregate("_rank_val").over(w_local))
    per_task = tagged.groupBy(*keys, _PART).agg(aggregate("_rank_val").alias("_rank_ptotal"))
    w_carry = (Window.partitionBy(*keys) if keys else Window).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_task.select(
        *keys, F.col(_PART).alias(f"{_PART}_r"),
        aggregate("_rank_ptotal").over(w_carry).alias("_rank_carry"))
    out = _key_join(local, carry, keys)
    out = out.withColumn(name, combine(F.col("_rank_local"), F.col("_rank_carry")))
    return out.drop(_RID, _PART, "_rank_val", "_rank_local", "_rank_carry")
