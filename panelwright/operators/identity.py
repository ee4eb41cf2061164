"""Identity clusters: season-table ids and play-by-play ids that name the same person.

Nodes are ``pfr:<pfr_id>`` and ``gsis:<passer_player_id>``; two nodes are joined when a
season row and a passer season share a season and a name key. Every pfr node and every
gsis node of one (season, key) group are joined to each other, so instead of emitting
all those pairs the graph links each node to one hub per group (only groups that hold
both kinds of node). Edges therefore grow with the rows, not with the square of a
group's size, and connectivity is the same.

Components come from :mod:`panelwright.operators.components`. Hub labels sort after every
real node, so a component's label is its smallest real node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.components import connected_components
from panelwright.operators.link import with_name_key
from panelwright.session import checkpoint

# Hub labels start with this character, which sorts after the real node prefixes.
_HUB = "\uffff"


def identity_members(passing: DataFrame, passers: DataFrame) -> DataFrame:
    """Every node with the (season, name key) groups it belongs to: ``node, season,
    name_key, side`` (side 0 for season-table ids, 1 for passer ids; null keys kept)."""
    s = (with_name_key(passing, "player").where(F.col("pfr_id").isNotNull())
         .select(F.concat(F.lit("pfr:"), "pfr_id").alias("node"), "season", "name_key", F.lit(0).alias("side")))
    p = (with_name_key(passers, "passer_player_name")
         .select(F.concat(F.lit("gsis:"), "passer_player_id").alias("node"), "season", "name_key",
                 F.lit(1).alias("side")))
    return s.unionByName(p).distinct()


def identity_graph(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` from the member table: real nodes plus one hub per group that
    holds both kinds of node; edges run both ways between a node and its group's hub."""
    keyed = members.where(F.col("name_key").isNotNull())
    groups = (keyed.groupBy("season", "name_key").agg(F.count_distinct("side").alias("sides"))
                   .where("sides = 2").select("season", "name_key"))
    hub = F.concat(F.lit(_HUB), F.col("season").cast("string"), F.lit("|"), F.col("name_key"))
    links = keyed.join(groups, ["season", "name_key"], "left_semi").select("node", hub.alias("hub"))
    edges = links.select(F.col("node").alias("src"), F.col("hub").alias("dst")).unionByName(
        links.select(F.col("hub").alias("src"), F.col("node").alias("dst")))
    nodes = members.select("node").unionByName(links.select(F.col("hub").alias("node"))).distinct()
    return nodes, edges


def identity_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` of every node, component being the smallest node it can reach."""
    linked = connected_components(edges).withColumnRenamed("node", "linked")
    return nodes.join(linked, nodes["node"] == linked["linked"], "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def resolve_player_identities(passing: DataFrame, passers: DataFrame) -> DataFrame:
    """Every real node with its component and the component's size (hubs excluded).

    The member table is checkpointed once, so the cleaning and the passer roll-up behind
    it run once however many times the graph is read.
    """
    nodes, edges = identity_graph(checkpoint(identity_members(passing, passers)))
    comp = checkpoint(identity_components(nodes, edges)).where(~F.col("node").startswith(_HUB))
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(size, "component").select("node", "component", "component_size")
