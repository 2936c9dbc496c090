"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces links by links to the smallest neighbour.  Neighbourhood minima are
grouped aggregates, joined back to the links, so no neighbourhood is gathered in one task
and a node with very many links is no hot spot.  The number of steps grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.sources.workspace import save


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (a, b), a > b.  large: larger neighbours move to the minimum; else the smaller ones do."""
    around = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        around = around.union(links.select("b", "a"))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = around.join(lowest, "u").filter(F.col("v") > F.col("u") if large else F.col("v") != F.col("m"))
    out = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        out = out.union(lowest.select("u", "m"))
    return out.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) but each component's smallest.

    Nodes are numbers or texts; the component is its smallest node.  Links may repeat, point
    either way or join a node to itself; links with a null end are ignored.
    """
    links = save(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "components")
    state = None
    while True:
        digest = lambda seed: F.sum(F.xxhash64("a", "b", F.lit(seed)).cast("decimal(38,0)"))
        new = links.agg(F.count("*"), digest(0), digest(1)).first()
        if new == state or not new[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new
        links = save(_star(_star(links, True), False), "components")
