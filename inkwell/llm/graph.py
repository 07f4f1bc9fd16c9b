"""Connected components by alternating large-star and small-star steps.

Edges live in DataFrames throughout: each step is one aggregate and one join,
written to the shared checkpoint folder, so no component is ever gathered in
one place and a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a, b).

    ``component`` is the smallest node reachable, so it is also a node of its
    own component.  Loops and repeated edges are allowed; edges with a NULL
    end are ignored.
    """
    links = materialize(_forest(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                                .where("a is not null and b is not null")), "components")
    while _unfinished(links):
        links = materialize(_small_star(_large_star(links)), "components")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).union(roots)


def _forest(links: DataFrame) -> DataFrame:
    return links.where("node <> low").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("node", F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("first"))
    return _forest(both.where("other > node").join(smallest, "node").select(
        F.col("other").alias("node"), F.least("node", "first").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("first"))
    moved = links.join(smallest, "node").select(F.col("low").alias("node"), F.col("first").alias("low"))
    return _forest(moved.union(smallest.select("node", F.col("first").alias("low"))))


def _unfinished(links: DataFrame) -> bool:
    """Whether some node has two links or is both an end and a centre."""
    seen = links.select("node", F.lit(1).alias("end"), F.lit(0).alias("centre")).union(
        links.select("low", F.lit(0), F.lit(1)))
    seen = seen.groupBy("node").agg(F.sum("end").alias("ends"), F.max("centre").alias("centre"))
    return not seen.where("ends > 1 or (ends = 1 and centre = 1)").isEmpty()
