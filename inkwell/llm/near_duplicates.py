"""Near-duplicate documents: MinHash banding, verification and components.

1. Every text becomes a set of word shingles.  Documents with the same set
   form a class at once, so a text copied any number of times counts once.
2. One member per class gets universal-hash minima.  Bands of minima name
   buckets; members of a bucket are compared by their signatures, which gives
   families of probably similar documents.
3. Inside each family the full shingle sets are compared exactly.
4. Components of the confirmed links come from alternating star steps.

Buckets and families of any size are compared in blocks, and only spanning
forests leave a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import text as tx
from inkwell.llm.columns import unused
from inkwell.llm.graph import connected_components
from inkwell.llm.groups import BLOCK_KEYS, Forest, column, map_groups, paired_blocks, pairs
from inkwell.session import materialize

BANDS = 24
BAND_MINIMA = 5
MINIMA = BANDS * BAND_MINIMA
#: How far the signature's estimate may lie below the limit before a pair is given up:
#: over four standard deviations of an estimate from 120 minima.
ESTIMATE_MARGIN = 0.14
BUCKET_BLOCK = 1024
FAMILY_BLOCK = 128
CELLS_AT_ONCE = 1 << 22

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 63, (BANDS, BAND_MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (bigint) and ``text``.  Returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (doc_id = component_id).

    Texts without words, NULL included, have no shingles and link with
    nothing.  Rows that repeat a doc_id are one document and share a
    component.  Rows with a NULL doc_id link with nothing, have a NULL
    component and are kept.
    """
    docs = docs.select("doc_id", "text")
    sketched = materialize(_sketches(docs), "near-duplicates")
    classes = sketched.where("doc_id is not null and n_shingles > 0").groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("first_id"))
    member = sketched.where("doc_id is not null").join(classes, ["key_a", "key_b"], "left")
    signed = materialize(member.where("doc_id = first_id").select("doc_id", "bands", "signature").dropDuplicates(),
                         "near-duplicates")
    member = member.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    links = _confirmed_links(docs, _families(signed, percent), percent)
    repeated = member.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a <> b")
    repeated = member.join(repeated.select("doc_id", "a"), "doc_id").select("a", F.col("first_id").alias("b"))
    components = connected_components(links.union(repeated)).withColumnRenamed("node", "first_id")
    grouped = member.join(components, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    unnamed = sketched.where("doc_id is null").select(
        "doc_id", "n_shingles", F.lit(None).cast("bigint").alias("component_id"))
    return grouped.union(unnamed).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near-duplicate documents, with all its columns.

    The document with the group's smallest doc_id stays.  Rows that share a
    doc_id but not their text are documents of their own; of equal ones, one
    stays.  Rows with a NULL doc_id all stay.
    """
    key, = unused(docs, "row_key")
    named = docs.where("doc_id is not null").withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(named.select(F.col(key).alias("doc_id"), "text"), percent).select(
        F.col("doc_id").alias(key), "component_id").distinct()
    first = groups.join(named.select("doc_id", key), key).groupBy("component_id").agg(F.min(F.struct("doc_id", key)).alias("first"))
    kept = first.select(f"first.{key}")
    return named.join(kept, key, "left_semi").dropDuplicates(["doc_id", key]).select(*docs.columns).union(docs.where("doc_id is null"))


def _shingle_sets(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a slice, the rows that have any, and where each row's begin."""
    found = tx.words(texts)
    hashes, rows = tx.distinct_per_row(*tx.shingles(found, tx.word_hashes(texts, found)))
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return hashes, rows[starts], starts


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: its number of shingles, a 128-bit key of the set, band keys, and one byte of each minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column("text")):
                hashes, present, starts = _shingle_sets(texts)
                made = np.zeros((3, texts.rows), np.int64)
                minima = np.zeros((texts.rows, MINIMA), np.uint32)
                if len(present):
                    made[0, present] = np.diff(np.append(starts, len(hashes)))
                    for k, salt in ((1, 0x51ED27), (2, 0xA3C59AC3)):
                        made[k, present] = np.add.reduceat(tx.mix(hashes + np.uint64(salt)), starts).view(np.int64)
                    values = hashes.astype(np.uint32)
                    for k in range(MINIMA):
                        minima[present, k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
                wide = minima.astype(np.uint64).reshape(-1, BANDS, BAND_MINIMA)
                keys = tx.mix((wide * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)).view(np.int64)
                offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first_row, texts.rows), *map(pa.array, made),
                     pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1))),
                     tx.binary_column(tx.mix(minima.astype(np.uint64)).astype(np.uint8))],
                    names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "signature"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, "
                                "bands array<bigint>, signature binary")


def _families(signed: DataFrame, percent: int) -> DataFrame:
    """(doc_id, family) of documents whose signatures suggest enough similarity to another's."""
    # One byte of two different minima agrees by chance once in 256 times.
    least = MINIMA * (percent / 100 - ESTIMATE_MARGIN)

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, block = column(table, "doc_id"), column(table, "_block")
        packed = table.column("signature").combine_chunks()
        first = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset] if len(packed) else 0
        signs = np.frombuffer(packed.buffers()[2], np.uint8)[first:first + len(ids) * MINIMA].reshape(-1, MINIMA)
        forest = Forest(len(ids))
        for a, b in pairs(starts, len(ids), block):
            apart = forest.root[a] != forest.root[b]
            a, b = a[apart], b[apart]
            alike = (signs[a] == signs[b]).sum(axis=1) >= least
            forest.link(a[alike], b[alike])
        a, b = forest.edges()
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    members = signed.select("doc_id", F.explode("bands").alias("bucket"))
    rows = paired_blocks(members, ["bucket"], "doc_id", BUCKET_BLOCK, signed.select("doc_id", "signature"))
    found = map_groups(rows, ["bucket", *BLOCK_KEYS], compare, "a bigint, b bigint")
    return connected_components(found).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _confirmed_links(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """A spanning forest (a, b) of the pairs in each family whose full sets are similar enough."""

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column("text")):
                hashes, present, starts = _shingle_sets(texts)
                at = pa.array(present + texts.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("family").take(at),
                     tx.ragged_binary(hashes, np.append(starts, len(hashes)))], names=["doc_id", "family", "shingles"])

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, block = column(table, "doc_id"), column(table, "_block")
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]
        forest = Forest(len(ids))
        for low, high in zip(starts, np.append(starts[1:], len(ids))):
            linked = _similar(sets[low:high], percent)
            if (block[low:high] != block[low]).any():
                linked &= block[low:high, None] != block[None, low:high]
            a, b = np.nonzero(np.triu(linked, 1))
            forest.link(a + low, b + low)
        a, b = forest.edges()
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    members = docs.join(families, "doc_id").mapInArrow(
        collect_sets, "doc_id bigint, family bigint, shingles binary")
    members = materialize(members, "near-duplicates")
    rows = paired_blocks(members, ["family"], "doc_id", FAMILY_BLOCK)
    return materialize(map_groups(rows, ["family", *BLOCK_KEYS], compare, "a bigint, b bigint"), "near-duplicates")


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have a similarity of ``percent`` / 100 or more, by exact counts."""
    sizes = np.array([len(x) for x in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        shared = np.array([[sizes[0], common], [common, sizes[1]]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, item, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        many = uses > 1
        code = np.cumsum(many) - 1
        item, owner = code[item][many[item]], owner[many[item]]
        order = np.argsort(item, kind="stable")
        item, owner = item[order], owner[order]
        shared = np.zeros((len(sets), len(sets)), np.int64)
        width = max(1, CELLS_AT_ONCE // len(sets))
        for low in range(0, int(many.sum()), width):
            begin, end = np.searchsorted(item, [low, low + width])
            cells = np.zeros((len(sets), min(width, int(many.sum()) - low)), np.float32)
            cells[owner[begin:end], item[begin:end] - low] = 1
            shared += (cells @ cells.T).astype(np.int64)
        np.fill_diagonal(shared, sizes)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
