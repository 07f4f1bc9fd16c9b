"""Benchmark decontamination with spaced seeds, in DataFrame functions only.

A spaced seed hashes some of the words in a window and ignores the rest, so a
copy with a replaced word still shares seeds with the original.  Documents'
seeds are looked up among the benchmark's; around each hit the item and the
document are laid on top of each other word by word, and the overlap counts
if enough words agree.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.columns import unused
from inkwell.session import materialize

LEAST_WORDS = 5
#: Benchmark seeds looked up in one pass over the documents; about 30 MB to broadcast.
SEEDS_PER_PASS = 500_000


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_overlap: float = 0.8,
                       window: int = 30) -> DataFrame:
    """Benchmark passages found in documents, with some words replaced or none.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  Returns
    one row per (doc_id, item_id): at least ``least_overlap`` of the words
    agree within some ``window`` words in a row of the item (or within the
    whole item if it is shorter), and ``overlap`` is the largest such share.
    Words are compared in lower case.  Items of fewer than five words, NULL or
    empty texts give nothing; NULL ids are kept as they are; repeated rows
    give one row.
    """
    items = benchmark.select("item_id", _words("text").alias("item_words")).where(
        F.size("item_words") >= LEAST_WORDS).distinct()
    items = materialize(items.withColumn("item_key", F.xxhash64("item_id", "item_words")), "decontamination")
    seeds = _seeds(least_overlap, window)
    looked_up = materialize(_seeded(items.select("item_key", "item_words"), "item_words", seeds, "item_place", blocks=True)
                            .select("seed", "item_key", "item_place").distinct(), "decontamination")
    passes = max(1, -(-looked_up.count() // SEEDS_PER_PASS))
    read = docs.select("doc_id", _words("text").alias("doc_words"))
    found = []
    for k in range(passes):
        part = F.pmod("item_key", F.lit(passes)) == k
        hits = _seeded(read, "doc_words", seeds, "doc_place").join(F.broadcast(looked_up.where(part)), "seed")
        hits = hits.join(F.broadcast(items.where(part)), "item_key")
        found.append(hits.select("doc_id", "item_id", _overlap(window).alias("overlap")))
    return reduce(DataFrame.union, found).where(F.col("overlap") >= least_overlap).groupBy("doc_id", "item_id").agg(
        F.max("overlap").alias("overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage was found, with all their columns."""
    key, = unused(docs, "found")
    found = find_contamination(docs, benchmark).select(F.struct("doc_id").alias(key)).distinct()
    return docs.join(found, F.struct("doc_id") == F.col(key), "left_anti")


def _words(text: str) -> Column:
    """The hashes of a text's words in lower case; numbers are cheaper to look up and compare than strings."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(least_overlap: float, window: int) -> dict[tuple[int, ...], set[int]]:
    """Word offsets to hash, so that every overlap that counts has a seed without a replaced word.

    Items are cut into blocks of ``LEAST_WORDS``.  Of the whole blocks in an
    overlap, one has no more than the average number of replaced words,
    rounded down; the seeds leave out any so many words of a block.  Each
    comes with the places in a block where items need it.
    """
    def replaced(width: int) -> int:
        return width - next((k for k in range(width) if k / width >= least_overlap), width)

    # In a longer item an overlap may start inside a block; a short window then holds no whole one.
    whole = (window - LEAST_WORDS + 1) // LEAST_WORDS
    most = max([replaced(n) // (n // LEAST_WORDS) for n in range(LEAST_WORDS, max(window, LEAST_WORDS) + 1)]
               + [replaced(window) // whole if whole > 0 else 0])
    seeds: dict[tuple[int, ...], set[int]] = {}
    for kept in combinations(range(LEAST_WORDS), max(1, LEAST_WORDS - most)):
        starts = {kept[0]} if whole > 0 else set(range(LEAST_WORDS))
        seeds.setdefault(tuple(k - kept[0] for k in kept), set()).update(starts)
    return seeds


def _seeded(rows: DataFrame, words: str, seeds: Mapping[tuple[int, ...], set[int]], place: str, blocks: bool = False) -> DataFrame:
    """One row per seed and position; with ``blocks``, only at the seed's places in each block."""
    rows = rows.withColumn(place, F.explode(F.sequence(F.lit(0), F.size(words) - 1)))
    hashes = []
    for number, (offsets, starts) in enumerate(seeds.items()):
        fits = F.col(place) + offsets[-1] < F.size(words)
        if blocks:
            fits &= (F.col(place) % LEAST_WORDS).isin(*starts)
        hashes.append(F.when(fits, F.xxhash64(F.lit(number), *[F.get(F.col(words), F.col(place) + k) for k in offsets])))
    return rows.withColumn("seed", F.explode(F.array(*hashes))).where("seed is not null")


def _overlap(window: int) -> Column:
    """The largest share of agreeing words in a window of the item, laid over the document at the hit."""
    width = F.least(F.lit(window), F.size("item_words"))
    shift = F.col("doc_place") - F.col("item_place")
    agree = F.transform("item_words", lambda word, k: F.coalesce(
        (word == F.when(k + shift >= 0, F.get("doc_words", k + shift))).cast("int"), F.lit(0)))
    sums = F.transform(F.sequence(F.lit(1), F.size("item_words") - width + 1), lambda low: F.aggregate(
        F.slice(agree, low, width), F.lit(0), lambda total, x: total + x))
    return F.array_max(sums) / width
