"""Removing byte strings that occur more than once, by a hash-compared suffix sort.

Sorting every suffix of a large corpus would shuffle many times its size, so
suffixes are first brought together by content.  Each window of ``length``
bytes picks the smallest hash among the shorter strings in it; equal windows
pick the same string at the same place.  Neighbouring windows that pick the
same string form a stretch.

* Stretches that are equal as a whole repeat; no more needs to be known.
* Stretches that picked the same string but differ somewhere are compared by
  sorting the suffixes at equal distance from it.  The merge sort compares
  two suffixes through prefix hashes: a binary search finds how far they
  agree, and the next byte decides.  Neighbours in sorted order that agree
  over the whole length are checked byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import text as tx
from inkwell.llm.groups import column, map_groups
from inkwell.session import materialize

PICKED_BYTES = 100
WINDOWS_AT_ONCE = 1 << 20
STRETCH = ["picked", "whole", "check", "before", "after"]


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs doc_id and text; NULL reads as an empty text.  Matches never
    cross documents; repeats within one document, overlapping ones included,
    count.  Everything is judged on the input, so all copies go.  Returns one
    row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept (the remaining bytes, as a cut may fall inside a character).  A
    repeated row is another place where its strings start.
    """
    if length <= PICKED_BYTES:
        raise ValueError(f"length must be over {PICKED_BYTES} bytes")
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row_key"), "text")
    spans = _repeated_spans(docs, length).groupBy("row_key").agg(F.collect_set("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("spans")
            for texts in tx.slices(batch.column("text")):
                numbers, kept = np.zeros((3, texts.rows), np.int64), []
                numbers[0] = np.diff(texts.offsets)
                for row in range(texts.rows):
                    data = texts.data[texts.offsets[row]:texts.offsets[row + 1]]
                    if found[texts.first_row + row].is_valid:
                        change = np.zeros(len(data) + 1, np.int64)
                        for span in found[texts.first_row + row].as_py():
                            change[span["start"]] += 1
                            change[span["stop"]] -= 1
                        gone = np.cumsum(change)[:-1] > 0
                        numbers[1:, row] = gone.sum(), (gone & ~np.insert(gone[:-1], 0, False)).sum()
                        data = data[~gone]
                    kept.append(data.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first_row, texts.rows), *map(pa.array, numbers),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.join(spans, "row_key", "left").select("row_key.doc_id", "text", "spans")
    made = rows.select("doc_id").withColumns({
        **{k: F.lit(0).cast("bigint") for k in ("n_bytes", "n_removed", "n_spans")}, "kept": F.lit(b"")})
    return rows.mapInArrow(cut, made.schema)


def _repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(row_key, span) of byte ranges in which every window repeats."""
    stretches = _stretches(docs, length)
    often = stretches.groupBy("picked").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("picked")
    stretches = materialize(stretches.join(often, "picked"), "repeats")
    kinds = materialize(stretches.groupBy(*STRETCH).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_key", "place")).alias("at")), "repeats")
    whole = kinds.where("copies > 1").select(*STRETCH, (-F.col("before")).alias("first"), (
        F.col("after") - length).alias("last"))
    mixed = kinds.groupBy("picked").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("picked")
    sought = kinds.join(mixed, "picked").select("at.row_key", F.struct("at.place", *STRETCH).alias("stretch"))
    parts = _sorted_matches(_contents(docs, sought), length)
    found = stretches.join(whole.union(parts), STRETCH)
    return found.select("row_key", F.struct(
        (F.col("place") + F.col("first")).alias("start"), (F.col("place") + F.col("last") + length).alias("stop")).alias("span"))


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows that pick the same string: where it is, and how far the run reaches around it."""
    high = np.uint64(0xFFFFFFFF << 32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column("text")):
                size = len(texts.data)
                if size < length:
                    continue
                total = tx.prefix_hashes(texts.data)
                at = np.arange(size - PICKED_BYTES + 1)
                hashes = tx.span_hashes(total, at, at + PICKED_BYTES)
                # The upper half orders the strings, the lower half says where each is; ties go to the left.
                picked = tx.sliding_minimum((hashes & high) | at.astype(np.uint64), length - PICKED_BYTES + 1) & ~high
                ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:len(picked)]
                first, last = tx.runs(at[:len(picked)] + length <= ends, picked)
                place, stop = picked[first].astype(np.int64), last + length
                row = np.searchsorted(texts.offsets, first, "right") - 1
                checks = tx.span_hashes(tx.prefix_hashes(texts.data, check=True), first, stop)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(pa.array(row + texts.first_row)), pa.array(place - texts.offsets[row]),
                     pa.array(hashes[place].view(np.int64)), pa.array(tx.span_hashes(total, first, stop).view(np.int64)),
                     pa.array(checks.view(np.int64)), pa.array(place - first), pa.array(stop - place)],
                    names=["row_key", "place", *STRETCH])

    schema = docs.select("row_key").withColumns({k: F.lit(0).cast("bigint") for k in ("place", *STRETCH)}).schema
    return docs.mapInArrow(run, schema)


def _contents(docs: DataFrame, sought: DataFrame) -> DataFrame:
    """The bytes of the stretches that have to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                piece = batch.slice(low, 256)
                stretches = pa.chunked_array([piece.column("stretches")]).combine_chunks()
                owner = np.repeat(np.arange(piece.num_rows), stretches.value_lengths().to_numpy())
                flat = stretches.flatten()
                texts = [x.as_buffer().to_pybytes() for x in piece.column("text").cast(pa.binary())]
                place, before, after = (flat.field(k).to_numpy() for k in ("place", "before", "after"))
                contents = [texts[o][p - b:p + a] for o, p, b, a in zip(owner, place, before, after)]
                yield pa.RecordBatch.from_arrays([*[flat.field(k) for k in STRETCH], pa.array(contents, pa.binary())],
                                                 names=[*STRETCH, "content"])

    wanted = sought.groupBy("row_key").agg(F.collect_list("stretch").alias("stretches"))
    return docs.join(wanted, "row_key").select("text", "stretches").mapInArrow(
        run, ", ".join(f"{k} bigint" for k in STRETCH) + ", content binary").dropDuplicates(STRETCH)


def _sorted_matches(contents: DataFrame, length: int) -> DataFrame:
    """Ranges of windows, relative to the picked string, that another stretch shares."""
    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        packed = table.column("content").combine_chunks()
        before, after = column(table, "before"), column(table, "after")
        offsets = np.concatenate([[0], np.cumsum(before + after)])
        data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
        suffixes = Suffixes(data, length)
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(before))))
        owner, first, last = [], [], []
        # Whole groups at a time, or a part of the distances if one group is large.
        windows = np.cumsum(before + after - length + 1)
        cut = np.unique(np.append(np.searchsorted(windows[np.append(starts[1:], len(before)) - 1],
                                                  np.arange(WINDOWS_AT_ONCE, windows[-1], WINDOWS_AT_ONCE)), [0, len(starts)]))
        bounds = np.append(starts, len(before))
        for low, high in zip(bounds[cut[:-1]], bounds[cut[1:]]):
            reach = int((before[low:high]).max()), int((after[low:high]).max()) - length
            step = max(1, WINDOWS_AT_ONCE // (high - low))
            for near in range(-reach[0], reach[1] + 1, step):
                begin = np.maximum(-before[low:high], near)
                count = np.maximum(np.minimum(after[low:high] - length, near + step - 1) - begin + 1, 0)
                row = np.repeat(np.arange(low, high), count)
                distance = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + begin[row - low]
                order = np.lexsort((distance, group[row]))
                row, distance = row[order], distance[order]
                shared = suffixes.repeated(offsets[row] + before[row] + distance, group[row], distance)
                row, distance = row[shared], distance[shared]
                order = np.lexsort((distance, row))
                row, distance = row[order], distance[order]
                a, b = tx.runs(np.ones(len(row), bool), row * (1 << 32) + distance - np.arange(len(row)))
                owner.append(row[a])
                first.append(distance[a])
                last.append(distance[b])
        rows = pa.array(np.concatenate(owner))
        return pa.RecordBatch.from_arrays(
            [*[table.column(k).combine_chunks().take(rows) for k in STRETCH], pa.array(np.concatenate(first)),
             pa.array(np.concatenate(last))], names=[*STRETCH, "first", "last"])

    return map_groups(contents, ["picked"], compare, ", ".join(f"{k} bigint" for k in (*STRETCH, "first", "last")))


class Suffixes:
    """Sorts suffixes of some bytes by their first ``length`` bytes, comparing them through prefix hashes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length = data, length
        self.total = tx.prefix_hashes(data)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, by binary search."""
        _, down = tx.powers(len(self.total))
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = ((self.total[a + middle] - self.total[a]) * down[a]) == ((self.total[b + middle] - self.total[b]) * down[b])
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def follows(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``a`` sorts after the one at ``b``, or is equal where that counts."""
        common = self.extension(a, b)
        inside = np.minimum(common, self.length - 1)
        return np.where(common == self.length, or_equal, self.data[a + inside] > self.data[b + inside])

    def sort(self, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Merge sort of many groups at once; the group of element i lies from ``low[i]`` to ``high[i]``."""
        places, width = places.copy(), 1
        while True:
            at = np.flatnonzero(high - low > width)
            if not len(at):
                return places
            own = at - low[at]
            run = own // width
            left = np.minimum(low[at] + (run ^ 1) * width, high[at])
            begin, end = left.copy(), np.minimum(left + width, high[at])
            while True:
                open_ = np.flatnonzero(begin < end)
                if not len(open_):
                    break
                middle = (begin[open_] + end[open_]) // 2
                after = self.follows(places[at[open_]], places[middle], run[open_] % 2 == 1)
                begin[open_] = np.where(after, middle + 1, begin[open_])
                end[open_] = np.where(after, end[open_], middle)
            moved = places[at]
            places[low[at] + (run // 2) * 2 * width + own % width + begin - left] = moved
            width *= 2

    def repeated(self, places: np.ndarray, group: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Which suffixes share their first ``length`` bytes with another of equal group and distance."""
        shared = np.zeros(len(places), bool)
        if not len(places):
            return shared
        new = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (distance[1:] != distance[:-1])))
        sizes = np.diff(np.append(new, len(places)))
        low, high = np.repeat(new, sizes), np.repeat(new + sizes, sizes)
        ranked = self.sort(places, low, high)
        pair = np.flatnonzero(low[1:] == low[:-1])
        pair = pair[self.extension(ranked[pair], ranked[pair + 1]) == self.length]
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        equal = np.zeros(len(places), bool)
        for k in range(0, len(pair), 4096):
            some = pair[k:k + 4096]
            same = (views[ranked[some]] == views[ranked[some + 1]]).all(axis=1)
            equal[some[same]] = equal[some[same] + 1] = True
        return np.isin(places, ranked[equal])
