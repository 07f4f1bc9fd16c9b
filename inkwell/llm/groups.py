"""Comparing the members of groups without gathering a large group in one task.

``paired_blocks`` cuts each group into blocks of bounded size and sends every
pair of blocks to a task of its own; ``map_groups`` hands whole (blocks of)
groups to a numpy function.  Pairs live only inside that function: what
leaves it is a count per member or a spanning forest of the links it found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUFFER_BYTES = 8 << 20
PAIRS_AT_ONCE = 1 << 16
BLOCK_KEYS = ("_low", "_high")


def paired_blocks(members: DataFrame, group: list[str], member: str, block_rows: int,
                  payload: DataFrame | None = None) -> DataFrame:
    """Add ``_block``, ``_low`` and ``_high``: rows of one (group, _low, _high) meet in one task.

    Groups of one member are dropped, as they hold no pair.  ``payload`` is
    joined on ``member`` afterwards, so it is only carried for members that
    have a partner.
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
    rows = members.join(sizes, group)
    if payload is not None:
        rows = rows.join(payload, member)
    return pair_up(rows, member, block_rows)


def pair_up(rows: DataFrame, member: str, block_rows: int) -> DataFrame:
    """The same for rows that have the size of their group in ``_members``."""
    blocks = F.ceil(F.col("_members") / F.lit(block_rows)).cast("int")
    rows = rows.withColumn("_blocks", blocks).withColumn(
        "_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return rows.withColumn("_low", F.least("_block", "_other")).withColumn(
        "_high", F.greatest("_block", "_other")).drop("_other", "_blocks", "_members")


def map_groups(rows: DataFrame, keys: list[str], kernel: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
               schema: str, lower_bits: int = 0) -> DataFrame:
    """Apply ``kernel(table, starts)`` to runs of whole groups; ``starts`` are the groups' first rows.

    Keys that differ only in their ``lower_bits`` belong to one group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, limit = 0, BUFFER_BYTES
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                piece = batch.slice(low, 1024)
                held.append(piece)
                size += piece.nbytes
                if size >= limit:
                    table = pa.Table.from_batches(held).combine_chunks()
                    last = int(_starts(table, keys, lower_bits)[-1])
                    if last:
                        yield _apply(table.slice(0, last))
                        table = table.slice(last)
                    held, size = table.to_batches(), table.nbytes
                    limit = max(BUFFER_BYTES, 2 * size)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            if table.num_rows:
                yield _apply(table)

    def _apply(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        return kernel(table, _starts(table, keys, lower_bits))

    return rows.repartition(*[F.shiftright(k, lower_bits) if lower_bits else k for k in keys]).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _starts(table: pa.Table, keys: list[str], lower_bits: int = 0) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = column(table, key)
        if lower_bits:
            values = values >> lower_bits
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def column(table: pa.Table, name: str) -> np.ndarray:
    """A column without NULLs as a numpy array."""
    return table.column(name).combine_chunks().to_numpy(zero_copy_only=False)


def pairs(starts: np.ndarray, count: int, block: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows inside each group, a bounded number at a time.

    With ``block``, a group that holds two blocks gives only the pairs
    between them, as each block is compared with itself elsewhere.
    """
    ends = np.repeat(np.append(starts[1:], count), np.diff(np.append(starts, count)))
    mixed = None
    if block is not None:
        differs = np.minimum.reduceat(block, starts) != np.maximum.reduceat(block, starts)
        mixed = np.repeat(differs, np.diff(np.append(starts, count)))
    left, step = np.arange(count), 1
    while len(left):
        left = left[left + step < ends[left]]
        for low in range(0, len(left), PAIRS_AT_ONCE):
            a = left[low:low + PAIRS_AT_ONCE]
            b = a + step
            if mixed is not None:
                wanted = ~mixed[a] | (block[a] != block[b])
                a, b = a[wanted], b[wanted]
            if len(a):
                yield a, b
        step += 1


class Forest:
    """Components of a bounded number of rows, merged link by link."""

    def __init__(self, count: int) -> None:
        self.root = np.arange(count)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = self.root[self.root]
                if np.array_equal(up, self.root):
                    break
                self.root = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked row with the first row of its component."""
        linked = np.flatnonzero(self.root != np.arange(len(self.root)))
        return linked, self.root[linked]
