"""Periodic runs: stretches of words that repeat with a fixed period, such as looping generated text.

A run is found by seeds that are extended along a diagonal, which is a
distance (lag) between two places of one text.  Two places of a run that are
one period apart agree for at least a period, and for half the least length of
a run.  So every run shows up as a pair of equal word k-grams, where k grows
with the lag: of lags from 2k to 4k only each k-th place has to be looked up in
the index of k-grams, which bounds the pairs of a text of n words by 2n for
each doubling of k, even if the text is one word repeated.  Seeds that follow
each other on a diagonal are covered by one stretch, which is extended once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
OUTPUT_BYTES = 8 << 20
HASH_FACTOR = 0x5851F42D4C957F2D
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Return (doc_id, runs, collapsed) for every row of ``docs``.

    ``runs`` lists the maximal stretches of at least ``least_words`` words and
    two periods, each with its smallest period, by start, then period; words are
    numbered from 0 and compared exactly.  ``collapsed`` holds the text's words
    without those that any run contains after its first period, joined by one
    space.  A NULL text reads as ''; texts without runs have an empty list.
    Rows with equal or NULL ids are handled on their own; other columns are not
    read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, size, found, kept = 0, 0, [], []
            for row, text in enumerate(batch.column("text"), 1):
                words = (text.as_py() or "").encode().split()
                runs = runs_of(words, least_words)
                if len(runs):
                    words = list(compress(words, _kept(runs, len(words))))
                found.append(runs)
                kept.append(b" ".join(words).decode())
                size += len(kept[-1])
                if size > OUTPUT_BYTES or row == batch.num_rows:
                    yield _output(batch.column("doc_id").slice(low, row - low), found, kept)
                    low, size, found, kept = row, 0, [], []

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, runs {RUN_TYPE}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per text of ``find_runs``: how many runs, the longest (then first, then shortest period), and digests.

    ``exponent_milli`` is how many thousandths of its period the longest run
    lasts; its columns are NULL if there is no run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period)), "")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.col3").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def runs_of(words: list[bytes], least_words: int = LEAST_WORDS) -> np.ndarray:
    """The runs of one text as rows of (start, length, period)."""
    count, seed = len(words), -(-least_words // 2)
    if count < least_words:
        return np.zeros((0, 3), np.int64)
    numbers: dict[bytes, int] = {}
    grams = {1: np.array([numbers.setdefault(word, len(numbers)) for word in words])}
    if not _may_repeat(grams[1], seed):
        return np.zeros((0, 3), np.int64)
    width = 1
    while width < seed:
        grams[min(2 * width, seed)] = _widen(grams[width], width, min(2 * width, seed))
        width = min(2 * width, seed)

    found = [_near_stretches(grams[seed], seed, lag) for lag in range(1, min(2 * seed, count // 2 + 1))]
    while 4 * width <= count and not _all_differ(grams[width]):
        found.append(_stretches(grams, width, count))
        grams[2 * width] = _widen(grams[width], width, 2 * width)
        width *= 2
    start, agreeing, lag = np.concatenate(found).T
    wanted = (agreeing >= lag) & (agreeing + lag >= least_words)
    runs = np.stack([start, agreeing + lag, lag], axis=1)[wanted]
    # A stretch also agrees with itself at multiples of its period: keep the smallest.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _widen(names: np.ndarray, width: int, wider: int) -> np.ndarray:
    """Number the distinct k-grams of ``wider`` words, given the numbers of those of ``width`` words."""
    left, right = names[:len(names) - (wider - width)], names[wider - width:]
    return np.unique(left * (len(names) + 1) + right, return_inverse=True)[1]


def _may_repeat(numbers: np.ndarray, width: int) -> bool:
    """Whether two k-grams have one hash; if none do, no k-gram occurs twice."""
    total = np.zeros(len(numbers) - width + 1, np.int64)
    for k in range(width):
        total = total * HASH_FACTOR + numbers[k:k + len(total)]
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def _all_differ(names: np.ndarray) -> bool:
    return len(names) == 0 or names.max() + 1 == len(names)


def _near_stretches(names: np.ndarray, width: int, lag: int) -> np.ndarray:
    """Stretches that agree with the words ``lag`` later: rows of (start, words that agree, lag)."""
    same = np.zeros(max(0, len(names) - lag) + 2, bool)
    same[1:-1] = names[:-lag] == names[lag:]
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, stop = edges[::2], edges[1::2]
    return np.stack([start, stop - start + width - 1, np.full(len(start), lag)], axis=1)


def _stretches(grams: dict[int, np.ndarray], width: int, count: int) -> np.ndarray:
    """As ``_near_stretches``, for all lags from 2 to 4 times ``width`` that a seed of ``width`` words shows."""
    names = grams[width]
    places = np.arange(len(names))
    index = np.sort(names * (count + 1) + places)
    sample = places[::width]
    base = names[sample] * (count + 1)
    low = np.searchsorted(index, base + np.minimum(sample + 2 * width, count))
    high = np.searchsorted(index, base + np.minimum(sample + 4 * width, count))
    pairs = high - low
    place = np.repeat(sample, pairs)
    nth = np.arange(len(place)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    lag = index[np.repeat(low, pairs) + nth] % (count + 1) - place
    order = np.lexsort((place, lag))
    place, lag = place[order], lag[order]
    new = np.ones(len(place) + 1, bool)
    new[1:-1] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + width)
    start, stop, lag = place[new[:-1]], place[new[1:]] + width, lag[new[:-1]]
    # What is left to extend at either end is shorter than a seed.
    for step in sorted((k for k in grams if k < width), reverse=True):
        shorter = grams[step]
        back = np.maximum(start - step, 0)
        start = np.where((start >= step) & (shorter[back] == shorter[back + lag]), back, start)
        fits = stop + lag + step <= count
        ahead = np.where(fits, stop, 0)
        stop = np.where(fits & (shorter[ahead] == shorter[ahead + lag]), stop + step, stop)
    return np.stack([start, stop - start, lag], axis=1)


def _kept(runs: np.ndarray, count: int) -> np.ndarray:
    """Which words no run contains after its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _output(ids: pa.Array, found: list[np.ndarray], kept: list[str]) -> pa.RecordBatch:
    columns = np.concatenate(found).T
    fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["start", "length", "period"])
    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(offsets), fields), pa.array(kept, pa.string())],
                                      names=["doc_id", "runs", "collapsed"])
