"""The lane network: cities as nodes, lanes actually used as edges.

Both algorithms iterate DataFrame joins until nothing changes.  Each round
joins the current labels (one row per city) with the distinct lane list and
cuts the lineage with a reliable checkpoint, so the plan does not grow with
the number of rounds and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.session import checkpoint_root

# Hops after which the cities reached so far are written as one table again.
FOLD_EVERY = 50


def lane_edges(shipments: DataFrame) -> DataFrame:
    """Distinct directed lanes (src, dst) with both cities set."""
    return (
        shipments.where(F.col("origin_city").isNotNull() & F.col("destination_city").isNotNull())
        .select(F.col("origin_city").alias("src"), F.col("destination_city").alias("dst"))
        .distinct()
    )


def lane_nodes(shipments: DataFrame) -> DataFrame:
    """Distinct non-null origin and destination cities (a city seen only next
    to a missing partner is still a node)."""
    return (
        shipments.select(F.explode(F.array("origin_city", "destination_city")).alias("city"))
        .where(F.col("city").isNotNull())
        .distinct()
    )


def connected_components(shipments: DataFrame) -> DataFrame:
    """(city, component, component_size): the component is the smallest name
    (code point order) among the cities connected to it.

    Min-label propagation with pointer jumping: every round each city takes
    the smallest of its own label, its neighbours' labels and its label's
    label, until no label changes.  Jumping lets labels travel along long
    chains in a logarithmic number of rounds.
    """
    checkpoint_root(shipments.sparkSession)
    directed = lane_edges(shipments).where(F.col("src") != F.col("dst"))
    edges = directed.union(directed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.checkpoint()
    labels = lane_nodes(shipments).withColumn("label", F.col("city")).checkpoint()
    while True:
        from_neighbours = edges.join(labels.withColumnRenamed("city", "src"), "src").select(
            F.col("dst").alias("city"), "label"
        )
        from_label = (
            labels.alias("a")
            .join(labels.alias("b"), F.col("a.label") == F.col("b.city"))
            .select(F.col("a.city").alias("city"), F.col("b.label").alias("label"))
        )
        offers = from_neighbours.unionByName(from_label).withColumn("own", F.lit(None).cast("string"))
        updated = (
            labels.withColumn("own", F.col("label"))
            .unionByName(offers)
            .groupBy("city")
            .agg(F.min("label").alias("label"), F.max("own").alias("own"))
            .checkpoint()
        )
        changed = updated.where(F.col("label") < F.col("own")).limit(1).count()
        labels = updated.select("city", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("city", F.col("label").alias("component"), "component_size")


def busiest_origin(shipments: DataFrame) -> DataFrame:
    """One row: the origin city with most rows, ties by smallest name."""
    return (
        shipments.where(F.col("origin_city").isNotNull())
        .groupBy("origin_city")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("origin_city"))
        .limit(1)
        .select(F.col("origin_city").alias("city"))
    )


def hop_distances(shipments: DataFrame, source: str | None = None) -> DataFrame:
    """(city, hops): fewest directed lane hops from ``source`` (default: the
    busiest origin) to every reachable city.  Breadth-first: each round
    expands the frontier by one hop and drops cities already reached."""
    spark = shipments.sparkSession
    checkpoint_root(spark)
    edges = lane_edges(shipments).checkpoint()
    start = busiest_origin(shipments) if source is None else spark.createDataFrame([(source,)], "city string")
    reached = start.select("city", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for hop in count(1):
        nxt = (
            frontier.join(edges.withColumnRenamed("src", "city"), "city")
            .select(F.col("dst").alias("city"))
            .distinct()
            .join(reached.select("city"), "city", "left_anti")
            .withColumn("hops", F.lit(hop))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        if hop % FOLD_EVERY == 0:
            reached = reached.checkpoint()
        frontier = nxt
    return reached.select("city", F.col("hops").cast("int").alias("hops"))


LANE_HOP_DISTANCE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT origin_city AS src, destination_city AS dst FROM shipment_history
  WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
),
src AS (
  SELECT origin_city AS city FROM shipment_history WHERE origin_city IS NOT NULL
  GROUP BY origin_city ORDER BY count(*) DESC, origin_city LIMIT 1
),
walk(city, hops) AS (
  SELECT city, 0 FROM src
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.city
  WHERE w.hops < (SELECT count(*) FROM edges)
)
SELECT city, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY city
"""
