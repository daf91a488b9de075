"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (null ends and self links are ignored); the result has one row
    ``(node, component)`` per node that is not its own component. An empty table gives an empty table.

    Alternates two steps until the links no longer change: every node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour. Each step is an aggregate and an equi-join, so a
    node with very many neighbours is combined before the shuffle and its join can be split.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.least(F.min("lo"), F.first("hi")).alias("root"))
        outward = both.join(nearest, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        outward = outward.distinct()
        smallest = outward.groupBy("hi").agg(F.min("lo").alias("root"))
        inward = outward.join(smallest, "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        edges = cut_lineage(inward.unionByName(smallest.select("hi", F.col("root").alias("lo"))).distinct())
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal link tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
