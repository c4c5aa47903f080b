"""Connected components of a large graph, with every step a shuffle and nothing on the driver but counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to) for every node of ``edges`` (``a``, ``b``).

    Alternates the large-star and small-star steps, which hang each node's
    neighbours on its smallest neighbour. Long chains shrink in a logarithmic
    number of rounds, and a hub with very many links is only ever aggregated
    or joined, never gathered in one group. Rows with a null end and links of
    a node to itself are ignored; repeated links count once. No links: no rows.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links)
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(_centres(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        centres = _centres(large)
        small = large.join(centres, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(small.union(centres.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _centres(links: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
