"""Near-duplicate embeddings: Euclidean p-stable hashing, then exact cosines.

Identical vectors form a class first.  One vector per class is scaled to unit
length, projected on random Gaussian directions and quantised; the quantised
values of one table name a bucket.  Vectors that share a bucket are compared
by their exact cosine, which gives the components.  Within a component every
pair of classes is compared once more to count links.  Large buckets and
components are compared in blocks, and no pair leaves the task that tests it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.graph import connected_components
from inkwell.llm.groups import BLOCK_KEYS, Forest, column, map_groups, paired_blocks, pairs
from inkwell.llm.text import mix
from inkwell.session import materialize

#: At a cosine of 0.98 a pair misses all tables with a probability of 2 in 10,000.
TABLES = 40
PROJECTIONS = 20
WIDTH = 2.0
BLOCK = 512


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least_cosine`` or more.

    ``vectors`` needs vec_id (bigint), embedding (array of numbers) and label.
    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable) and kept (vec_id =
    component_id).

    Vectors link with nothing if the embedding is NULL, empty or zero, holds
    a NULL or non-finite component, or if the label or vec_id is NULL.
    Vectors of different lengths do not link.  A row that repeats a vec_id
    counts as one more vector and shares the component of that id.  Rows with
    a NULL vec_id have a NULL component and are kept.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists(values, lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("key_a", F.xxhash64("label", "embedding")).withColumn(
        "key_b", F.xxhash64(F.lit(1), "embedding", "label"))
    classes = materialize(rows.where("usable").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first(values).alias("embedding")), "vectors")
    hashed = materialize(_hashed(classes), "vectors")
    components = materialize(_components(hashed, least_cosine), "vectors")
    links = _link_counts(hashed, components, least_cosine)
    found = classes.select("key_a", "key_b", "first_id", "copies").join(
        components.select(F.col("node").alias("first_id"), "component"), "first_id", "left").join(links, "first_id", "left")
    found = found.select("key_a", "key_b", F.coalesce("component", "first_id").alias("component_id"), (
        F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.lit(True).alias("usable"))
    return rows.select("vec_id", "key_a", "key_b", "usable").join(found, ["key_a", "key_b", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


@lru_cache(maxsize=8)
def _directions(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([11, length])
    return (rng.standard_normal((length, TABLES * PROJECTIONS)), rng.uniform(0, WIDTH, TABLES * PROJECTIONS),
            rng.integers(0, 1 << 63, (TABLES, PROJECTIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1))


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small components."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _hashed(classes: DataFrame) -> DataFrame:
    """One row per class: its bucket keys, and its unit vector as bytes of doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            flat, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy()
            begins = np.cumsum(lengths) - lengths
            labels = batch.column("label_key").to_numpy().view(np.uint64)
            for length in np.unique(lengths):
                for at in np.array_split(np.flatnonzero(lengths == length), -(-len(lengths) // 2048)):
                    if not len(at):
                        continue
                    unit = _unit(flat[begins[at, None] + np.arange(length)])
                    directions, shifts, factors = _directions(int(length))
                    cells = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
                    keys = (cells.reshape(-1, TABLES, PROJECTIONS) * factors).sum(axis=2, dtype=np.uint64)
                    keys = mix(keys ^ mix(labels[at, None] + np.uint64(length))).view(np.int64)
                    offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * TABLES)
                    taken = pa.array(at)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("first_id").take(taken), batch.column("copies").take(taken),
                         pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1))), _bytes(unit)],
                        names=["first_id", "copies", "buckets", "unit"])

    return classes.select("first_id", "copies", F.xxhash64("label").alias("label_key"), "embedding").mapInArrow(
        run, "first_id bigint, copies bigint, buckets array<bigint>, unit binary")


def _bytes(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _linked(table: pa.Table, starts: np.ndarray, least: float,
            forest: Forest | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within each group with a sufficient cosine; with ``forest``, only of rows not yet connected."""
    units = table.column("unit").combine_chunks()
    lengths = np.array([len(x.as_buffer()) for x in units]) // 8
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    for k, value in enumerate(units):
        matrix[k, :lengths[k]] = np.frombuffer(value.as_buffer())
    for a, b in pairs(starts, len(lengths), column(table, "_block")):
        if forest is not None:
            apart = forest.root[a] != forest.root[b]
            a, b = a[apart], b[apart]
        near = np.einsum("ij,ij->i", matrix[a], matrix[b]) >= least
        near &= lengths[a] == lengths[b]
        yield a[near], b[near]


def _components(hashed: DataFrame, least: float) -> DataFrame:
    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, forest = column(table, "first_id"), Forest(table.num_rows)
        for a, b in _linked(table, starts, least, forest):
            forest.link(a, b)
        a, b = forest.edges()
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    members = hashed.select("first_id", F.explode("buckets").alias("bucket"))
    rows = paired_blocks(members, ["bucket"], "first_id", BLOCK, hashed.select("first_id", "unit"))
    return connected_components(map_groups(rows, ["bucket", *BLOCK_KEYS], compare, "a bigint, b bigint"))


def _link_counts(hashed: DataFrame, components: DataFrame, least: float) -> DataFrame:
    """Per class the number of vectors in other classes that it links with."""

    def count(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, copies = column(table, "first_id"), column(table, "copies")
        links = np.zeros(table.num_rows, np.int64)
        for a, b in _linked(table, starts, least):
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["first_id", "links"])

    members = hashed.select("first_id", "copies", "unit").join(
        components.select(F.col("node").alias("first_id"), "component"), "first_id")
    rows = paired_blocks(members, ["component"], "first_id", BLOCK)
    counted = map_groups(rows, ["component", *BLOCK_KEYS], count, "first_id bigint, links bigint")
    return counted.groupBy("first_id").agg(F.sum("links").alias("links"))
