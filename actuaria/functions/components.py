"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actuaria.sources.sinks import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest id m among u and its neighbours.

    The minimum is aggregated before it is shuffled and joined back, so a node
    with very many links never gathers in one task.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").withColumn("m", F.least("u", "m"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (u, v): the smallest id reachable.

    Links may repeat, point either way or join a node to itself; links with a null
    end are ignored, and nodes without other links are left out.
    """
    links = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .where("u <> v and u is not null and v is not null").distinct())
    before = None
    while True:
        # Larger neighbours of a node move to its smallest neighbour ...
        large = _smallest_neighbour(_both_ways(links)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # ... then a node and its smaller neighbours do.
        small = _smallest_neighbour(large.distinct())
        links = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        now = links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.sum(F.hash("v", "u").cast("long"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
