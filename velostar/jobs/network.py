"""The station network: stations linked by the rides between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.jobs.models import STAR_CTES, star
from velostar.operators.graph import connected_components, weighted_pagerank


def ride_edges(rides: DataFrame) -> DataFrame:
    """(src, dst, weight): rides from one station to another, self-loops included."""
    return (rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def station_pagerank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weighted PageRank of stations over the ride flow network."""
    ranks = weighted_pagerank(ride_edges(star(spark, raw_dir).rides))
    return ranks.select(F.col("node").alias("station_id"), "score")


def station_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected components of stations linked by rides in either direction."""
    comps = connected_components(ride_edges(star(spark, raw_dir).rides))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"), "component_size")


# The same result stated as SQL over the raw tables, for checking on another
# engine: components by recursive label spreading.
STATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {STAR_CTES},
e AS (SELECT DISTINCT start_station_id AS a, end_station_id AS b FROM rides_d
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, label) AS (
  SELECT a, a FROM u
  UNION
  SELECT u.b, reach.label FROM reach JOIN u ON u.a = reach.node),
comp AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)
SELECT node AS station_id, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
