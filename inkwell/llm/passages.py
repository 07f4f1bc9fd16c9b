"""Near-duplicate passages found through compact windows.

A passage is a run of word shingles.  Under one hash function all passages
that contain the same smallest shingle hash share their min-hash, and the
Cartesian tree of the hashes groups them: cut at the passage length, its nodes
are the compact windows, each one smallest shingle with the range of passages
it stands for.  The windows of each two functions are joined: passages meet if
they share both smallest shingles at one distance.  Documents that merely use
one of their phrases do not, however many there are.  Of those that meet, equal
windows are linked one after the other and count once from then on.  Different
ones are all compared by their shingles, large groups block by block, except
where links found before already connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import text as tx
from inkwell.llm.graph import connected_components
from inkwell.llm.groups import BLOCK_KEYS, Forest, column, map_groups, pair_up
from inkwell.session import materialize

FUNCTIONS = 4
#: Lower bits of a window's key that tell different contents apart.
CONTENT_BITS = 24
#: Different windows of one group that meet the same number of others in one task.
BLOCK = 1024
#: Bytes of each shingle's hash that are sent along; links found are checked again with longer ones.
SHORT_BYTES = 3
#: Bits of the maps that rule out most pairs with too few shingles in common.
MAP_BITS = 512
_SALTS = np.random.default_rng(3).integers(0, 1 << 63, FUNCTIONS, dtype=np.uint64)
_FUNCTION_PAIRS = list(combinations(range(FUNCTIONS), 2))
LINK = ["doc_id", "other_id", "first", "last", "shift"]
WINDOW = ["key", "doc_id", "first", "last", "centre", "_members"]
CANDIDATE = ["doc_id", "other_id", "start", "other_start", "size"]


def repeated_passages(docs: DataFrame, least_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of ``least_words`` or more that also occur, exactly or nearly, in another document.

    ``docs`` needs doc_id (bigint) and text.  Returns one row per passage and
    partner: doc_id, start and stop (words, stop exclusive), other_id,
    other_start, other_stop and similarity, the Jaccard similarity of the two
    passages' five-word shingles, ``percent`` / 100 or more.  doc_id is the
    smaller id.  A passage in many documents, copied or edited, links them all
    together, though not each with each.  Rows with a NULL id or text, short texts, and repeats inside one
    document (rows that repeat an id included) give nothing.
    """
    size = least_words - tx.SHINGLE_WORDS + 1
    if not 0 < size < 1 << 16:
        raise ValueError(f"least_words must be from {tx.SHINGLE_WORDS} to 65,000")
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    grouped = materialize(map_groups(_windows(docs, size), ["value"], partial(_classes, size=size), ", ".join(
        f"{k} bigint" for k in dict.fromkeys(LINK + WINDOW)), CONTENT_BITS), "passages")
    different = _compared(_contents(docs, grouped.where("key is not null").select(WINDOW), size), size, percent)
    paired = grouped.where("key is null").select(LINK).union(different)
    candidates = materialize(_overlapping(paired, size), "passages")
    return _verified(docs, candidates, size, percent)


def by_document(passages: DataFrame) -> DataFrame:
    """One row for each document that holds any of the ``repeated_passages``, whichever side they list it on.

    Returns doc_id, component_id (the smallest id reachable through shared
    passages), n_links (passages of other documents it is directly linked with)
    and passages, the different places (start and stop, in words) of its own.
    """
    passages = materialize(passages, "passages")
    sides = [F.struct(F.col(doc).alias("doc_id"), F.struct(F.col(start).alias("start"), F.col(stop).alias("stop")).alias("place"))
             for doc, start, stop in (("doc_id", "start", "stop"), ("other_id", "other_start", "other_stop"))]
    places = passages.select(F.inline(F.array(*sides))).groupBy("doc_id", "place").agg(F.count(F.lit(1)).alias("n"))
    held = places.groupBy("doc_id").agg(F.sum("n").alias("n_links"), F.sort_array(F.collect_list("place")).alias("passages"))
    components = connected_components(passages.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")).distinct())
    return held.join(components.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")), "doc_id").select(
        "doc_id", "component_id", "n_links", "passages")


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """Compact windows of two functions: a key of both smallest shingles and their distance, and a ``place``.

    The lower bits of the key are a hash of all shingles of the window's passages;
    the bit above them is set for the first two functions.
    The place packs the first start of the passages that share them (32 bits),
    how far behind it the first function's shingle stands, and how far the last
    start (16 bits each), as these rows are most of what is shuffled.
    """
    def made(batch: pa.RecordBatch, texts: tx.Texts, rows: np.ndarray, begin: np.ndarray, value: np.ndarray,
             centre: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        row = rows[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(value.view(np.int64)), batch.column("doc_id").take(pa.array(row + texts.first_row)),
             pa.array(((first - begin[row]) << 32) + ((centre - first) << 16) + last - first)],
            names=["value", "doc_id", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tx.slices(batch.column("text")):
                hashes, rows = _shingles(texts)
                if len(hashes) < size:
                    continue
                at = np.arange(len(hashes), dtype=np.uint64)
                begin = np.searchsorted(rows, np.arange(texts.rows))
                inside = rows[size - 1:] == rows[:len(rows) - size + 1]
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(hashes))])
                centres, values = [], []
                for salt in _SALTS:
                    mixed = tx.mix(hashes ^ salt)
                    smallest = tx.sliding_minimum((mixed & np.uint64(0xFFFFFFFF << 32)) | at, size)
                    centres.append((smallest & np.uint64(0xFFFFFFFF)).astype(np.int64))
                    values.append(mixed)
                for number, (one, two) in enumerate(_FUNCTION_PAIRS):
                    first, last = tx.runs(inside, (centres[one] << 32) + centres[two])
                    at_one, at_two = centres[one][first], centres[two][first]
                    key = tx.mix(tx.mix(values[one][at_one] + np.uint64(one)) ^ values[two][at_two]) + (at_two - at_one).view(np.uint64)
                    content = tx.mix(total[last + size] - total[first]) >> np.uint64(64 - CONTENT_BITS)
                    key = (tx.mix(key) >> np.uint64(CONTENT_BITS + 1) << np.uint64(1)) | np.uint64(number == 0)
                    value = (key << np.uint64(CONTENT_BITS)) | content
                    yield made(batch, texts, rows, begin, value, at_one, first, last)

    return docs.mapInArrow(run, "value bigint, doc_id bigint, place bigint")


def _shingles(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    found = tx.words(texts)
    return tx.shingles(found, tx.word_hashes(texts, found))


def _classes(table: pa.Table, starts: np.ndarray, size: int) -> pa.RecordBatch:
    """Link equal windows of each group, and return one of each kind where a group has several."""
    sizes = np.diff(np.append(starts, table.num_rows))
    table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
    value, ids, place = (column(table, k) for k in ("value", "doc_id", "place"))
    shape = place & 0xFFFFFFFF
    order = np.lexsort((place, ids, shape, value))
    value, ids, place, shape = (x[order] for x in (value, ids, place, shape))
    first, last = place >> 32, (place >> 32) + (place & 0xFFFF)
    centre, key = first + (shape >> 16), value >> CONTENT_BITS

    new_kind = _changes(value, shape)
    new_doc = new_kind | _changes(ids)
    begins = np.flatnonzero(new_doc)
    doc, kind = np.cumsum(new_doc) - 1, np.cumsum(new_kind)[begins]
    followed = np.append(kind[1:] == kind[:-1], False)[:len(begins)]
    follows = np.append(False, followed[:-1])[:len(begins)]
    # Each window is linked with the next document; further ones of the last document with the one before it.
    # Equal passages agree in all functions, so the windows of the first two suffice for them.
    # Where a text repeats itself in a loop, enough places are linked to cover all of it.
    linked = ((key & 1) == 1) & (new_doc | _changes(first // max(1, size // 2)))
    a = np.flatnonzero(linked & followed[doc])
    b = np.flatnonzero(linked & ~followed[doc] & follows[doc] & ~new_doc)
    a, b = np.concatenate([a, begins[doc[b] - 1]]), np.concatenate([begins[doc[a] + 1], b])

    # The second document of a kind stands for it too, as the first may also hold the windows that it is compared with.
    kept = np.sort(np.concatenate([np.flatnonzero(new_kind), begins[follows & ~np.append(False, follows[:-1])[:len(begins)]]]))
    group = np.cumsum(_changes(key[kept])) - 1
    kinds = np.bincount(group, new_kind[kept])
    again = np.zeros(len(kept), bool)
    by_id = np.lexsort((~new_kind[kept], ids[kept], group))
    same = ~_changes(group[by_id], ids[kept][by_id]) & new_kind[kept][by_id]
    again[by_id] = same
    wanted = (kinds > 1)[group] & (new_kind[kept] | (np.bincount(group, again) > 0)[group])
    kept, group = kept[wanted], group[wanted]
    if len(kept):
        begin = np.flatnonzero(_changes(group))
        several = np.minimum.reduceat(ids[kept], begin) != np.maximum.reduceat(ids[kept], begin)
        several = np.repeat(several, np.diff(np.append(begin, len(kept))))
        kept, group = kept[several], group[several]
    members = np.bincount(group)[group] if len(kept) else group
    made = {"doc_id": ids, "first": first, "last": last}
    columns = {k: np.concatenate([x[a], x[kept]]) for k, x in made.items()}
    columns |= {k: pa.concat_arrays([pa.array(x), pa.nulls(len(kept), pa.int64())]) for k, x in (
        ("other_id", ids[b]), ("shift", centre[b] - centre[a]))}
    columns |= {k: pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(x)]) for k, x in (
        ("key", key[kept]), ("centre", centre[kept]), ("_members", members))}
    names = list(dict.fromkeys(LINK + WINDOW))
    return pa.RecordBatch.from_arrays([pa.array(columns[k]) for k in names], names=names)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return new


def _contents(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Add the shingles of each window's passages."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            for texts in tx.slices(batch.column("text")):
                hashes, rows = _shingles(texts)
                begin = np.searchsorted(rows, np.arange(texts.rows + 1))
                part = wanted.slice(texts.first_row, texts.rows)
                flat, row = part.flatten(), np.repeat(np.arange(texts.rows), part.value_lengths().to_numpy())
                start = begin[row] + flat.field("first").to_numpy()
                length = flat.field("last").to_numpy() - flat.field("first").to_numpy() + size
                # Another text with the same id may be shorter.
                inside = np.flatnonzero(start + length <= begin[row + 1])
                for low in range(0, len(inside), 1 << 14):
                    some = inside[low:low + (1 << 14)]
                    bounds = np.concatenate([[0], np.cumsum(length[some])])
                    at = np.arange(bounds[-1]) + np.repeat(start[some] - bounds[:-1], length[some])
                    found = flat.take(pa.array(some))
                    short = hashes[at].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :SHORT_BYTES]
                    yield pa.RecordBatch.from_arrays([*[found.field(k) for k in WINDOW], tx.ragged_binary(
                        short.ravel(), bounds * SHORT_BYTES)], names=[*WINDOW, "shingles"])

    wanted = windows.groupBy("doc_id").agg(F.collect_list(F.struct(*WINDOW)).alias("wanted"))
    return docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        cut, ", ".join(f"{k} bigint" for k in WINDOW) + ", shingles binary")


def _compared(windows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all windows of a group with a passage that is nearly contained in another's."""
    least = -(-size * 2 * percent // (100 + percent))

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
        order = np.lexsort((column(table, "first"), column(table, "doc_id"), group))
        table = table.take(pa.array(order))
        ids, first, last, centre, block = (column(table, k) for k in ("doc_id", "first", "last", "centre", "_block"))
        length = last - first + size
        begin = np.cumsum(length) - length
        short = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint8).reshape(-1, SHORT_BYTES)
        shingles = np.pad(short, ((0, 0), (0, 4 - SHORT_BYTES))).view("<u4").ravel()
        marks = np.zeros((len(ids), MAP_BITS), bool)
        marks[np.repeat(np.arange(len(ids)), length), shingles % MAP_BITS] = True
        spare, marks = length - marks.sum(axis=1), np.packbits(marks, axis=1).view(np.uint64)
        forest, found = Forest(len(ids)), [np.zeros((2, 0), np.int64)]
        mixed = (np.minimum.reduceat(block, starts) != np.maximum.reduceat(block, starts))[group]
        later, step = np.arange(len(ids)), 0
        # The first of each group with all others, then the second: mostly the same documents are paired in all groups.
        while len(later := later[later > starts[group[later]] + step]):
            a, b = starts[group[later]] + step, later
            step += 1
            # Each block is compared with itself elsewhere.
            apart = (forest.root[a] != forest.root[b]) & (ids[a] != ids[b]) & (~mixed[a] | (block[a] != block[b]))
            a, b = a[apart], b[apart]
            near = np.bitwise_count(marks[a] & marks[b]).sum(axis=1) + spare[a] >= least
            a, b = a[near], b[near]
            alike = _contained(shingles, begin[a], length[a], begin[b], length[b], (centre - first)[b] - (centre - first)[a], size, least)
            forest.link(a[alike], b[alike])
            found.append(np.stack([a[alike], b[alike]]))
        a, b = np.concatenate(found, axis=1)
        shift = centre[b] - centre[a]
        low, high = np.minimum(first[a], first[b] - shift), np.maximum(last[a], last[b] - shift)
        made = [ids[a], ids[b], np.maximum(low, np.maximum(0, -shift)), high, shift]
        return pa.RecordBatch.from_arrays([*map(pa.array, made)], names=LINK)

    return map_groups(pair_up(windows, "doc_id", BLOCK), ["key", *BLOCK_KEYS], compare, ", ".join(f"{k} bigint" for k in LINK))


def _contained(shingles: np.ndarray, a: np.ndarray, a_count: np.ndarray, b: np.ndarray, b_count: np.ndarray,
               shift: np.ndarray, size: int, least: int) -> np.ndarray:
    """Whether ``size`` in a row of the shingles from ``a`` on have ``least`` among those from ``b`` on."""
    good = np.zeros(len(a), bool)
    # Most copies have their shingles at the same places, ``shift`` apart, which is quickly seen.
    for aligned in (True, False):
        some = np.flatnonzero(~good)
        if not len(some):
            break
        sizes = a_count[some]
        pair, within = _places(sizes)
        one = shingles[a[some][pair] + within]
        if aligned:
            at = within + shift[some][pair]
            inside = (at >= 0) & (at < b_count[some][pair])
            shared = inside & (one == shingles[np.where(inside, b[some][pair] + at, 0)])
        else:
            other, at = _places(b_count[some])
            shared = np.isin((pair << 32) + one, (other << 32) + shingles[b[some][other] + at])
        total = np.concatenate([[0], np.cumsum(shared)])
        start = np.flatnonzero(within <= sizes[pair] - size)
        good[some[pair[start[total[start + size] - total[start] >= least]]]] = True
    return good


def _places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these sizes, one after the other: the list of each item, and its place there."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]


def _overlapping(paired: DataFrame, size: int) -> DataFrame:
    """Join overlapping ranges of each pair of documents that lie at one distance."""
    def run(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
        ids, others, first, last, shift = (column(table, k) for k in ("doc_id", "other_id", "first", "last", "shift"))
        order = np.lexsort((first, shift, group))
        group, first, last, shift = (x[order] for x in (group, first, last, shift))
        line = np.cumsum(np.append(True, (group[1:] != group[:-1]) | (shift[1:] != shift[:-1])))
        reach = np.maximum.accumulate(line * (1 << 40) + last)
        new = np.flatnonzero(np.append(True, line[1:] * (1 << 40) + first[1:] > reach[:-1] + size))
        stop = reach[np.append(new[1:], len(reach)) - 1] - line[new] * (1 << 40) + size
        made = [ids[order][new], others[order][new], first[new], first[new] + shift[new], stop - first[new]]
        return pa.RecordBatch.from_arrays([*map(pa.array, made)], names=CANDIDATE)

    return map_groups(paired.where("first <= last"), ["doc_id", "other_id"], run, ", ".join(f"{k} bigint" for k in CANDIDATE))


def _verified(docs: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            for texts in tx.slices(batch.column("text")):
                hashes, rows = _shingles(texts)
                begin = np.searchsorted(rows, np.arange(texts.rows + 1))
                for row in range(texts.rows):
                    own = hashes[begin[row]:begin[row + 1]].astype(np.uint32)
                    asked = wanted[texts.first_row + row].values
                    start, length = asked.field("start").to_numpy(), asked.field("size").to_numpy()
                    parts = [own[max(0, a):a + n].tobytes() for a, n in zip(start, length)]
                    yield pa.RecordBatch.from_arrays([*[asked.field(k) for k in ("key", "side")], pa.array(parts, pa.binary())],
                                                     names=["key", "side", "shingles"])

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        keys, sides = column(table, "key"), column(table, "side")
        parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("shingles").combine_chunks()]
        found = []
        for low, high in zip(starts, np.append(starts[1:], len(keys))):
            if high - low >= 2:
                a, b = (next(parts[k] for k in range(low, high) if sides[k] == side) for side in (0, 1))
                found += [(int(keys[low]), *x) for x in _common(a, b, size, percent)]
        columns = list(zip(*found)) or [[]] * 6
        return pa.RecordBatch.from_arrays(
            [*[pa.array(x, pa.int64()) for x in columns[:5]], pa.array(columns[5], pa.float64())],
            names=["key", "a", "b", "c", "d", "similarity"])

    keyed = candidates.withColumn("key", F.xxhash64(*CANDIDATE))
    sides = [keyed.select(F.col(owner).alias("doc_id"), F.struct("key", F.lit(side).alias("side"), F.col(start).alias(
        "start"), "size").alias("part")) for side, (owner, start) in enumerate((("doc_id", "start"), ("other_id", "other_start")))]
    wanted = sides[0].union(sides[1]).groupBy("doc_id").agg(F.collect_list("part").alias("wanted"))
    parts = docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(cut, "key bigint, side int, shingles binary")
    similar = map_groups(parts, ["key"], compare, "key bigint, a bigint, b bigint, c bigint, d bigint, similarity double")
    extra = tx.SHINGLE_WORDS - 1
    return keyed.join(similar, "key").select(
        "doc_id", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b") + extra).alias("stop"), "other_id",
        (F.col("other_start") + F.col("c")).alias("other_start"), (F.col("other_start") + F.col("d") + extra).alias("other_stop"),
        "similarity").distinct()


def _common(a: np.ndarray, b: np.ndarray, size: int, percent: int) -> Iterator[tuple[int, int, int, int, float]]:
    """Parts of ``a`` in which every passage is nearly contained in ``b``, with their counterparts and similarity."""
    if min(len(a), len(b)) < size:
        return
    shared = np.isin(a, b)
    total = np.concatenate([[0], np.cumsum(shared)])
    held = total[size:] - total[:-size]
    # Sets of equal size with a similarity of p share 2p / (1 + p) of their members.
    good = held >= size * 2 * percent / (100 + percent)
    for first, last in zip(*tx.runs(good, good)):
        best = first + int(held[first:last + 1].argmax())
        # A run of good passages may fall short as a whole; its best passage then stands for it.
        for low, high in ((first, last + size), (best, best + size)):
            inside = np.flatnonzero(shared[low:high]) + low
            low, high = int(inside[0]), int(inside[-1]) + 1
            near = max(0, low - tx.SHINGLE_WORDS)
            other = np.flatnonzero(np.isin(b[near:high + tx.SHINGLE_WORDS], a[low:high])) + near
            if len(other):
                start, stop = int(other[0]), int(other[-1]) + 1
                one, two = np.unique(a[low:high]), np.unique(b[start:stop])
                both = len(np.intersect1d(one, two, assume_unique=True))
                similarity = both / (len(one) + len(two) - both)
                if similarity * 100 >= percent:
                    yield low, high, start, stop, similarity
                    break
