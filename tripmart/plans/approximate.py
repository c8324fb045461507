"""Approximate summaries, sampling and clustering of trips.

- ``approx_distinct_trips_per_region_day`` counts distinct fingerprints with
  HyperLogLog++ sketches per group, which merge map-side, so the business keys
  are never shuffled.
- ``approx_top_routes`` counts routes over distinct trips. Exact counts are
  within any error bound, and the plan (a distinct, a partial aggregate and a
  per-partition top-k) is no dearer than a sketch at this group count.
- ``approx_lag_quantiles`` uses ``percentile_approx`` with a rank error of
  1/10000.
- ``sample_trips_per_region`` keeps each distinct trip when a seeded hash of
  its business key falls below the fraction: independent, repeatable for a
  seed, and the same however the data is partitioned.
- ``cluster_similar_trips`` runs k-means per region on origin, destination
  and time of day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import grid_cell, hours_between
from tripmart.operators.cluster import kmeans_by_group
from tripmart.operators.trips import distinct_trips
from tripmart.plans.reports import DEFAULT_CELL
from tripmart.plans.trip_queries import landing_trips

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_trips_per_region_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trips per region member and trip date."""
    return (
        landing_trips(spark, folder)
        .groupBy(F.col("region_member").alias("region"), F.col("trip_date").alias("date"))
        .agg(F.approx_count_distinct("md5", rsd=DISTINCT_RSD).cast("long").alias("trips_estimate"))
    )


def approx_top_routes(spark: SparkSession, folder: str, k: int = 20, cell: float = DEFAULT_CELL) -> DataFrame:
    """The ``k`` grid-cell routes with the most distinct trips."""
    trips = distinct_trips(landing_trips(spark, folder), "origin_lon", "origin_lat", "destination_lon", "destination_lat")
    route = [
        grid_cell(F.col("origin_lon"), cell).alias("origin_cell_x"),
        grid_cell(F.col("origin_lat"), cell).alias("origin_cell_y"),
        grid_cell(F.col("destination_lon"), cell).alias("destination_cell_x"),
        grid_cell(F.col("destination_lat"), cell).alias("destination_cell_y"),
    ]
    counts = trips.groupBy(*route).agg(F.count(F.lit(1)).cast("long").alias("trips_estimate"))
    return counts.orderBy(
        F.desc("trips_estimate"), "origin_cell_x", "origin_cell_y", "destination_cell_x", "destination_cell_y"
    ).limit(k)


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile landing lag (hours) per datasource."""
    lags = landing_trips(spark, folder).select(
        "datasource_member", hours_between(F.col("landed_at"), F.col("ts")).alias("lag_hours")
    )
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lags.groupBy(F.col("datasource_member").alias("datasource"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q"))
        .select(
            "datasource",
            "rows",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
            F.col("_q")[2].alias("p99_hours"),
        )
    )


def hash_fraction(key: str, seed: int):
    """A number in [0, 1) from a seeded 64-bit hash of ``key``."""
    return F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))


def sample_trips_per_region(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of each region's distinct trips, each kept independently."""
    # The draw is an output of the distinct, not a filter on its key: a filter
    # on the key alone would be pushed below the distinct and re-derive the key
    # (parsing and hashing) inside the filter for every landing row.
    trips = (
        landing_trips(spark, folder)
        .groupBy("business_key", "region_member", "trip_date", "datasource_member")
        .agg(F.max(hash_fraction("business_key", seed)).alias("_draw"))
    )
    return trips.where(F.col("_draw") < F.lit(fraction)).select(
        "business_key",
        F.col("region_member").alias("region"),
        F.col("trip_date").alias("date"),
        F.col("datasource_member").alias("datasource"),
    )


def cluster_similar_trips(
    spark: SparkSession, folder: str, k: int = 8, time_weight: float = 0.05, max_iterations: int = 200
) -> DataFrame:
    """K-means clusters of each region's distinct trips.

    Features are the origin and destination coordinates (degrees) and the
    start time of day as a point on a circle of radius ``time_weight``
    degrees, so 23:50 and 00:10 are close. One row per region and cluster:
    its trips, centroid coordinates, mean start time (hours, circular) and
    whether the clustering had settled when it stopped.
    """
    trips = distinct_trips(
        landing_trips(spark, folder),
        "region_member",
        "origin_lon",
        "origin_lat",
        "destination_lon",
        "destination_lat",
        "ts",
    )
    angle = (F.hour("ts") + F.minute("ts") / 60.0 + F.second("ts") / 3600.0) * F.lit(2 * math.pi / 24)
    points = trips.select(
        "business_key",
        F.col("region_member").alias("region"),
        "origin_lon",
        "origin_lat",
        "destination_lon",
        "destination_lat",
        (F.cos(angle) * F.lit(time_weight)).alias("time_cos"),
        (F.sin(angle) * F.lit(time_weight)).alias("time_sin"),
    )
    features = ["origin_lon", "origin_lat", "destination_lon", "destination_lat", "time_cos", "time_sin"]
    result = kmeans_by_group(points, "business_key", "region", features, k=k, max_iterations=max_iterations)
    mean_hour = F.pmod(F.degrees(F.atan2("time_sin", "time_cos")) / F.lit(15.0), F.lit(24.0))
    return result.centroids.select(
        "region",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("size").alias("trips"),
        F.col("origin_lon").alias("origin_x"),
        F.col("origin_lat").alias("origin_y"),
        F.col("destination_lon").alias("destination_x"),
        F.col("destination_lat").alias("destination_y"),
        mean_hour.alias("mean_start_hour"),
        F.lit(result.converged).alias("converged"),
    )
