"""Zone graphs built from trips: service areas per fleet and zone importance in the flow.

Trips are reduced to their distinct (or counted) zone pairs first, so the iterative graph
steps work on at most one row per zone pair, a size bounded by the zone ids, whatever the
number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.graph import connected_components, pagerank
from tripmart.plans.zones import routed_trips
from tripmart.sources.feeds import DEFAULT_PERIOD, Period


def zone_components_by_fleet(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Connected groups of zones that each fleet's trips link, with each group's size."""
    edges = routed_trips(spark, data_dir, period).select("fleet", "pu_location_id", "do_location_id").distinct()
    comps = connected_components(edges, "fleet", "pu_location_id", "do_location_id")
    sizes = comps.groupBy("fleet", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, ["fleet", "component"]).select(
        "fleet",
        F.col("node").alias("location_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )


def zone_flow_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """PageRank of zones over the trip flow, each route weighted by its trips."""
    flows = routed_trips(spark, data_dir, period).groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    ranks = pagerank(flows, "pu_location_id", "do_location_id", "trips", damping=damping)
    return ranks.select(F.col("node").alias("location_id"), F.col("rank").alias("rank_score"))
