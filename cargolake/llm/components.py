"""Connected components of a link table, for links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached.  Each pass turns
    the links of every node towards the smallest neighbour, first among larger
    neighbours and then among smaller ones, until each component is a star
    around its smallest node; passes grow with the logarithm of its size.
    Aggregates run before every shuffle, so a node with very many links ships
    one row per task.  Links that join a node to itself keep it in the result.
    """
    own = links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("node"))
    nodes = settle(own, "component-nodes")
    edges = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "component-links",
    )
    while True:
        # Larger neighbours of a node link to the smallest of its neighbourhood.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Then its smaller neighbours do, and so does the node itself.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        after = settle(small.distinct(), "component-links")
        changed = after.exceptAll(edges).limit(1).count() + edges.exceptAll(after).limit(1).count()
        edges = after
        if not changed:
            break
    return nodes.join(edges.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
