"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorkit.session import stage


def connected_components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Label every node with the smallest node it can reach.

    ``edges`` has two columns of one orderable type. Returns ``node,
    component`` for the nodes of all edges; an edge from a node to itself
    keeps that node as its own component, and an edge with a null end is
    ignored.

    Alternates two rewrites until nothing changes: hang the larger
    neighbours of each node on its smallest neighbour, then the smaller
    ones. Every table is as large as the edges, a node with very many
    neighbours is only ever reduced by ``min``, which is combined before
    the shuffle, and the joins read written tables, so that AQE can split a
    frequent key. Each step is written to the checkpoint folder.
    """
    ends = edges.select(F.col(first).alias("x"), F.col(second).alias("y")).dropna()
    nodes = stage(
        ends.select(F.greatest("x", "y").alias("node"), F.least("x", "y").alias("near")).distinct(),
        "component-edges",
    )
    links = nodes.where("node != near")
    before = None
    while (now := _digest(links)) != before:
        before = now
        if not now[0]:
            break
        links = _hang_smaller(_hang_larger(links))
    labels = links.groupBy("node").agg(F.min("near").alias("component"))
    alone = nodes.select("near").union(nodes.select("node")).distinct().toDF("node")
    return alone.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("near", "node"))
    lowest = both.groupBy(F.col("node").alias("near")).agg(F.min("near").alias("other"))
    lowest = stage(lowest.select("near", F.least("near", "other").alias("lowest")), "component-lowest")
    return stage(links.join(lowest, "near").select("node", F.col("lowest").alias("near")).distinct(), "component-edges")


def _hang_smaller(links: DataFrame) -> DataFrame:
    lowest = stage(links.groupBy("node").agg(F.min("near").alias("lowest")), "component-lowest")
    moved = links.join(lowest, "node").where("near != lowest").select(F.col("near").alias("node"), F.col("lowest").alias("near"))
    return stage(moved.union(lowest.select("node", "lowest")).distinct(), "component-edges")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())
