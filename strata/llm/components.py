"""Connected components of a graph of any size, by alternating large and small stars.

Each round moves a node's larger neighbours to the smallest node around it, first over all its
neighbours, then over the smaller ones. The edges end as one star per component, after a number of
rounds that grows with the logarithm of the node count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest of u and its neighbours added as m."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, comparable and not null):
    the component is its smallest node. Repeated edges and loops are allowed; the node of a loop
    alone is its own component. No edges give an empty table."""
    ends = F.least("a", "b").alias("v"), F.greatest("a", "b").alias("u")
    edges = stored(edges.select(*ends).distinct(), "components")
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = edges.where("u != v")
    while True:
        roles = links.select("u", F.lit(1).alias("below"), F.lit(0).alias("above")).union(
            links.select("v", F.lit(0), F.lit(1)))
        roles = roles.groupBy("u").agg(F.sum("below").alias("below"), F.sum("above").alias("above"))
        if roles.where("below > 1 OR (below > 0 AND above > 0)").isEmpty():
            break
        both = links.select("u", "v").union(links.select("v", "u"))
        large = _towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _towards_smallest(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = stored(small.where("u != v").distinct(), "components")
    links = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
