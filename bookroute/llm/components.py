"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookroute.llm.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; direction
    and repeats do not matter. Returns ``node``, ``root`` for every node that a
    link names, apart from roots themselves. Nodes without a link do not appear.

    Alternates two steps that hang each node's neighbours onto its smallest
    neighbour, until every component is a star. A node's minimum is a partial
    aggregate joined back on the node, so a node with very many neighbours is
    never gathered in one task. The number of rounds grows with the logarithm
    of a component's diameter. Each round is staged on shared storage."""
    edges = stage(_downward(links), "components")
    state = None
    while (now := _state(edges)) != state:
        state = now
        edges = stage(_hang_smaller(_hang_larger(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where(F.col("b") > F.col("a")).join(lowest, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (others.where(F.col("a") != F.col("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum; equal only if the edges are (but for chance)."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())
