"""Merkle manifests: one root digest for a dataset, and for every row a proof that it belongs to it.

Rows are leaves, ranked within their group.  Each node of a group's tree
covers an interval of leaf ranks, and the groups' roots are the leaves of one
more tree.  The levels are built in buckets: a block of consecutive nodes is
hashed up several levels at once, and what it ends in is one node of the next
bucket.  Proofs are then attached from the top: a node joins the one block that
contains its interval, and at each level its siblings are what its parent's
interval covers besides the node's own.  A leaf so takes part in one join,
whatever the height of the tree, and no task holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.ranking import positions
from inkwell.session import materialize

FANOUT = 2
#: Levels that one block is hashed up; with two children a node it holds 256 nodes.
BLOCK_LEVELS = 8
ADDED = ("subroot", "root", "proof")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row as lowercase hex; NULL, '' and values that run into each other all differ."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """Add the group's ``subroot``, the ``root`` of all rows and each row's ``proof``.

    Leaves ascend by ``order``, NULLs first, then by digest, so equal rows may
    stand in any order.  While a tree has several nodes, every ``fanout`` of them
    (the last ones: fewer, even one) become the digest of their joined digests.
    Groups ascend by name, NULL first.  ``proof`` lists for every level up to the
    root the digests ``left`` and ``right`` of the node, each joined, or ''.
    Columns of ``leaves`` with the names of added ones are replaced; an empty
    table gives an empty result.
    """
    rows = leaves.drop(*ADDED)
    rows = materialize(rows.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("sort_key"), F.col(leaf).alias("digest"), F.struct("*").alias("row")), "manifest")
    trees = _build(positions(rows, [F.col("sort_key").asc_nulls_first(), F.col("digest")], ["tree"]), fanout)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.expr("levels[size(levels) - 1][0]").alias("digest"),
                                F.struct("tree").alias("row"))
    top = _build(positions(subroots, [F.col("row.tree")], ["tree"]), fanout)
    root = top[-1].select("tree", F.lit(0).cast("bigint").alias("place"), F.array().cast(
        "array<struct<left: string, right: string>>").alias("proof"), F.expr("levels[size(levels) - 1][0]").alias("root"))
    above = _attach(top, root.withColumn("subroot", F.lit("")), fanout).select(
        "row.tree", F.lit(0).cast("bigint").alias("place"), "proof", "root", F.col("digest").alias("subroot"))
    return _attach(trees, above, fanout).select("row.*", *ADDED)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level.left, node, level.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.left, level.right)), ""), 256)


def _build(ranked: DataFrame, fanout: int) -> list[DataFrame]:
    """Hash nodes up to one per tree; return the blocks of each bucket of levels, lowest first.

    A block holds its nodes in order (``members``) and the digests of all its
    ``levels``, its own nodes' first.
    """
    width = fanout ** BLOCK_LEVELS
    nodes = ranked.select("tree", (F.col("position") - 1).alias("place"), "digest", "row")
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes"))
    left = sizes.agg(F.max("nodes")).first()[0] or 0
    buckets = []
    while True:
        blocks = nodes.groupBy("tree", F.expr(f"place div {width}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
        # A tree whose nodes all fit in one block stops as soon as one is left.
        steps = [F.when(F.col("nodes") > fanout ** k, F.lit(k)) for k in range(BLOCK_LEVELS)]
        levels = F.aggregate(F.array_compact(F.array(*steps)), F.array(F.col("members.digest")),
                             lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), fanout))))
        buckets.append(materialize(blocks.join(sizes, "tree").select("tree", "block", "members", levels.alias("levels")), "manifest"))
        if left <= width:
            return buckets
        left = -(-left // width)
        sizes = sizes.withColumn("nodes", F.expr(f"(nodes + {width - 1}) div {width}"))
        nodes = buckets[-1].select("tree", F.col("block").alias("place"), F.expr("levels[size(levels) - 1][0]").alias("digest"),
                                   F.lit(None).cast("string").alias("row"))


def _parents(level: Column, fanout: int) -> Column:
    """Digests of every ``fanout`` consecutive nodes."""
    starts = F.sequence(F.lit(1), F.size(level), F.lit(fanout))
    return F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(level, at, F.lit(fanout)), ""), 256))


def _attach(buckets: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """Give every node of the lowest bucket its proof, the root and the subroot, given those of the trees' tops."""
    for blocks in reversed(buckets):
        upper = above.select("tree", F.col("place").alias("block"), F.col("proof").alias("upper"), "root", "subroot")
        nodes = blocks.join(upper, ["tree", "block"]).select(
            "*", F.posexplode("members").alias("at", "member")).select(
            "tree", "member.*", F.concat(_siblings(F.col("at"), F.col("levels"), fanout), "upper").alias("proof"), "root", "subroot")
        above = nodes
    return nodes


def _siblings(at: Column, levels: Column, fanout: int) -> Column:
    """For each level but the top: the nodes of the parent's interval before and after the node's own."""

    def of(level: Column, height: Column) -> Column:
        node = F.floor(at / F.pow(F.lit(fanout), height)).cast("int")
        first = node - node % fanout
        return F.struct(F.array_join(F.slice(level, first + 1, node - first), "").alias("left"),
                        F.array_join(F.slice(level, node + 2, first + fanout - 1 - node), "").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), of)
