"""Connected components of an edge table, entirely on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two columns of one orderable type; null ends and self-loops are ignored.
    Returns ``(node, component)`` with one row per node that has an edge to another node.

    Large-star and small-star steps alternate until the edge set no longer changes: the
    first hangs every larger neighbour of a node on the node's smallest neighbour, the
    second does the same for the smaller ones. Paths shrink geometrically, so a long chain
    needs a number of rounds near the logarithm of its length, and there is no round limit.
    Each round is checkpointed, so a lost executor costs one round at most.
    """
    a, b = edges.columns
    graph = _settled(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                          .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))))
    state = _state(graph)
    while state[0]:
        graph = _settled(_star(_star(graph, large=True), large=False))
        before, state = state, _state(graph)
        if state == before:
            break
    return (graph.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
                 .union(graph.select("v", "v").distinct()))


def _settled(graph: DataFrame) -> DataFrame:
    return checkpoint(graph.distinct())


def _state(graph: DataFrame) -> tuple:
    """Row count and two order-free checksums: equal states mean equal edge sets."""
    h = F.xxhash64("u", "v")
    return tuple(graph.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftrightunsigned(h, 20))).head())


def _star(graph: DataFrame, large: bool) -> DataFrame:
    """One step; ``graph`` holds each edge once, larger end first, and so does the result."""
    links = graph.union(graph.select("v", "u")).toDF("n", "m") if large else graph.toDF("n", "m")
    low = links.groupBy("n").agg(F.min("m").alias("low"))
    joined = links.join(low, "n").select("n", "m", F.least("n", "low").alias("low"))
    if large:
        return joined.where("m > n").select("m", "low").toDF("u", "v")
    return (joined.where("m > low").select("m", "low")
                  .union(low.select("n", "low")).toDF("u", "v"))
