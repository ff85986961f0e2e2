"""Connected components by alternating star contractions.

A large-star step hangs every node's larger neighbours on the smallest node
it knows; a small-star step does the same with the smaller neighbours.
Repeating both turns each component into one star around its smallest node
in a number of rounds that grows with the logarithm of its size, so a long
chain needs no more than a few. Every round is a grouped minimum and a join,
and a reliable checkpoint in the shared folder cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcurate.sources.tables import shared_dir


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each ``(u, v)`` with ``m``, the smallest of ``u`` and its neighbours.

    The minimum is aggregated before it is joined, so a node with very many
    neighbours is reduced inside the tasks that hold them.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    down = large.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    joined = _with_smallest(down)
    small = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        joined.select("u", F.col("m").alias("v")))
    return small.where("u <> v").distinct()


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Both columns must have one orderable type. Edges with a null end are
    ignored; an edge from a node to itself only lists the node.
    """
    shared_dir(edges.sparkSession)
    given = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna().checkpoint()
    stars, before = given.where("u <> v").distinct().checkpoint(), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        stars, before = _round(stars).checkpoint(), state
    nodes = given.select("u").union(given.select("v")).distinct()
    return nodes.join(stars, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)``: the smallest ``left`` value reachable through shared ``right`` values.

    ``left`` values must be orderable; every left value of ``edges`` appears.
    Right values with a null are ignored as links but their left node keeps
    a component of its own.
    """
    pairs = edges.select(F.col(left).alias("__l"), F.col(right).alias("__r")).distinct()
    first = pairs.where(F.col("__r").isNotNull()).groupBy("__r").agg(F.min("__l").alias("__m"))
    links = pairs.join(first, "__r", "left").select("__l", F.coalesce("__m", "__l").alias("__m"))
    return components(links, "__l", "__m").select(F.col("node").alias(left), "component")
