"""Rides that could have shared a vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import wall_clock_epoch_seconds
from tripmart.operators.trips import distinct_trips
from tripmart.plans.trip_queries import landing_trips
from tripmart.plans.trip_sql import with_trips
from tripmart.session import checkpointed

PLACES = ["origin_lon", "origin_lat", "destination_lon", "destination_lat"]

# Width of a search cell, in multiples of the allowed difference. Wider cells
# mean fewer copies of a ride, but more rides to compare in each.
CELL_WIDTH = 4


def shareable_rides(rides: DataFrame, degrees: float, minutes: int) -> DataFrame:
    """``rides`` (region, places, ``start`` in seconds; no repeats) with ``partners``, for those that have any.

    Partners are other rides of the region whose places each differ by at most
    ``degrees`` and whose starts differ by at most ``minutes``. Each ride lies in
    one cell of a grid over all five measures and is looked up from every cell
    within reach, at most two a measure. So rides only meet their
    surroundings, and a busy region or station is spread over many cells.
    """
    reach = dict.fromkeys(PLACES, degrees) | {"start": minutes * 60}
    key = ["region", *reach]
    cells = [f"_{c}" for c in reach]

    def cell(column: str, shift: float = 0.0):
        # The extra millionth outweighs the rounding of the division.
        return F.floor((F.col(column) + F.lit(shift * 1.000001)) / F.lit(float(reach[column] * CELL_WIDTH)))

    home = rides.select(*key, *[cell(c).alias(f"_{c}") for c in reach])
    near = rides.select("region", *[F.col(c).alias(f"other_{c}") for c in reach], *reach)
    for c, distance in reach.items():
        near = near.withColumn(f"_{c}", F.explode(F.sequence(cell(c, -distance), cell(c, distance))))
    met = home.join(near.drop(*reach), ["region", *cells])
    close, same = F.lit(True), F.lit(True)
    for c, distance in reach.items():
        close &= F.abs(F.col(c) - F.col(f"other_{c}")) <= F.lit(distance)
        same &= F.col(c) == F.col(f"other_{c}")
    return met.where(close & ~same).groupBy(*key).agg(F.count(F.lit(1)).alias("partners"))


def shareable_trips(spark: SparkSession, folder: str, degrees: float = 0.02, minutes: int = 15) -> DataFrame:
    """Trips that other rides could have shared, with the number of those rides.

    Trips of the same region, places and start are one ride, whatever their source.
    """
    key = ["region", *PLACES, "start"]
    trips = landing_trips(spark, folder).withColumn("start", wall_clock_epoch_seconds(F.col("ts")))
    trips = checkpointed(distinct_trips(trips.drop("region").withColumnRenamed("region_member", "region"), *key))
    partners = shareable_rides(trips.select(*key).distinct(), degrees, minutes)
    return trips.join(partners, key).select("business_key", "region", "partners")


SHAREABLE_TRIPS_SQL = with_trips(
    """, keyed AS (
  SELECT DISTINCT business_key, region_member AS region, origin_lon, origin_lat, destination_lon, destination_lat, ts
  FROM trips
),
rides AS (
  SELECT *, row_number() OVER () AS ride
  FROM (SELECT DISTINCT region, origin_lon, origin_lat, destination_lon, destination_lat, ts FROM keyed)
),
shared AS (
  SELECT a.ride, count(*) AS partners
  FROM rides a JOIN rides b ON a.region = b.region AND a.ride <> b.ride
    AND abs(a.origin_lon - b.origin_lon) <= CAST(0.02 AS DOUBLE) AND abs(a.origin_lat - b.origin_lat) <= CAST(0.02 AS DOUBLE)
    AND abs(a.destination_lon - b.destination_lon) <= CAST(0.02 AS DOUBLE)
    AND abs(a.destination_lat - b.destination_lat) <= CAST(0.02 AS DOUBLE)
    AND abs(epoch(a.ts) - epoch(b.ts)) <= 900
  GROUP BY a.ride
)
SELECT business_key, region, partners
FROM keyed JOIN rides USING (region, origin_lon, origin_lat, destination_lon, destination_lat, ts) JOIN shared USING (ride)"""
)
