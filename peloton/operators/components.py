"""Connected components of a graph given as an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.session import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Give every node of the edges the smallest node it can reach: columns node, component.

    Each round first ties the larger neighbours of every node to its smallest
    neighbour (large star), then the node itself and its smaller neighbours
    (small star). Chains of any order shrink by a constant factor a round, so
    the rounds grow with the logarithm of the longest chain, and they end when
    nothing changes. Every round is written to the shared folder. Edges with a
    null end are left out; a node with an edge to itself is a component of its own.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    links = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        loose = links.where("u <> v")
        both = loose.unionAll(loose.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionAll(smallest.select("u", F.col("m").alias("v"))).distinct()
        joined = stored(small, "links")
        state = joined.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links, before = joined, state
    alone = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    found = joined.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return alone.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
