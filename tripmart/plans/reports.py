"""Named reports over all landing data.

A trip is a distinct business key, so repeats and files delivered twice count
once. Every report first reduces the accepted rows to what it needs (usually
one row per business key, which a partial aggregate deduplicates before the
shuffle) and then aggregates again, so a hot region or a heavily repeated
trip is combined inside the map tasks. Windows only run over such small
aggregated rows, partitioned by region. The ``*_SQL`` constants state the
same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import grid_cell, hours_between
from tripmart.operators.trips import classified, distinct_trips, enrich, keys_by_ingest_date, staged
from tripmart.plans.trip_queries import landing_trips
from tripmart.plans.trip_sql import with_trips
from tripmart.session import broadcast_if_small, checkpointed
from tripmart.sources import tables

# Grid cell size for route and similar-trip reports, in degrees.
DEFAULT_CELL = 0.01


def _count(name: str = "trips"):
    return F.count(F.lit(1)).cast("long").alias(name)


def trips_per_region_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips per region member and trip date."""
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "trip_date")
    return trips.groupBy(F.col("region_member").alias("region"), F.col("trip_date").alias("date")).agg(_count())


TRIPS_PER_REGION_DAY_SQL = with_trips(
    """SELECT region_member AS region, trip_date AS date, count(DISTINCT business_key) AS trips
FROM trips GROUP BY ALL"""
)


def trips_per_datasource_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips per datasource member and trip date."""
    trips = distinct_trips(landing_trips(spark, folder), "datasource_member", "trip_date")
    return trips.groupBy(F.col("datasource_member").alias("datasource"), F.col("trip_date").alias("date")).agg(
        _count()
    )


TRIPS_PER_DATASOURCE_DAY_SQL = with_trips(
    """SELECT datasource_member AS datasource, trip_date AS date, count(DISTINCT business_key) AS trips
FROM trips GROUP BY ALL"""
)


def _with_share(counts: DataFrame, group: str) -> DataFrame:
    """Add ``share``: trips over the group's total (a window over aggregated rows only)."""
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy(group)))


def trips_by_hour_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's distinct trips per start hour, with the hour's share of the region's trips."""
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "hour")
    counts = trips.groupBy(F.col("region_member").alias("region"), "hour").agg(_count())
    return _with_share(counts, "region")


TRIPS_BY_HOUR_REGION_SQL = with_trips(
    """, counts AS (SELECT region_member AS region, hour, count(DISTINCT business_key) AS trips FROM trips GROUP BY ALL)
SELECT region, hour, trips, trips / sum(trips) OVER (PARTITION BY region) AS share FROM counts"""
)


def _monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def _region_days(spark: SparkSession, folder: str) -> DataFrame:
    """``region, date, trips`` per region member and trip date, checkpointed.

    It is small (regions times days) and several steps read it, including
    the global date span, so it is computed once.
    """
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "trip_date")
    counts = trips.groupBy(F.col("region_member").alias("region"), F.col("trip_date").alias("date")).agg(_count())
    return checkpointed(counts)


def _span(region_days: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = region_days.agg(F.min("date"), F.max("date")).first()
    return row[0], row[1]


def weekly_avg_trips_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's distinct trips per Monday-to-Sunday week over the whole span of the data."""
    region_days = _region_days(spark, folder)
    first, last = _span(region_days)
    weeks = 0 if first is None else (_monday(last) - _monday(first)).days // 7 + 1
    counts = region_days.groupBy("region").agg(F.sum("trips").cast("long").alias("trips"))
    return counts.select(
        "region",
        F.lit(weeks).cast("long").alias("weeks"),
        "trips",
        (F.col("trips") / F.lit(float(weeks) if weeks else None)).alias("weekly_avg"),
    )


WEEKLY_AVG_TRIPS_PER_REGION_SQL = with_trips(
    """, span AS (SELECT CAST(date_diff('week', date_trunc('week', min(trip_date)), date_trunc('week', max(trip_date))) + 1 AS BIGINT) AS weeks FROM trips),
counts AS (SELECT region_member AS region, count(DISTINCT business_key) AS trips FROM trips GROUP BY 1)
SELECT region, weeks, trips, trips / weeks AS weekly_avg FROM counts, span"""
)


def group_similar_trips(spark: SparkSession, folder: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """Trips grouped by region, origin and destination grid cells and start hour."""
    trips = distinct_trips(
        landing_trips(spark, folder),
        "region_member",
        "origin_lon",
        "origin_lat",
        "destination_lon",
        "destination_lat",
        "hour",
        "trip_date",
    )
    return trips.groupBy(
        F.col("region_member").alias("region"),
        grid_cell(F.col("origin_lon"), cell).alias("origin_cell_x"),
        grid_cell(F.col("origin_lat"), cell).alias("origin_cell_y"),
        grid_cell(F.col("destination_lon"), cell).alias("destination_cell_x"),
        grid_cell(F.col("destination_lat"), cell).alias("destination_cell_y"),
        "hour",
    ).agg(_count(), F.min("trip_date").alias("first_date"), F.max("trip_date").alias("last_date"))


GROUP_SIMILAR_TRIPS_SQL = with_trips(
    """, keys AS (SELECT DISTINCT business_key, region_member, origin_lon, origin_lat, destination_lon, destination_lat,
                    hour, trip_date FROM trips)
SELECT region_member AS region,
       CAST(floor(origin_lon / 0.01) AS BIGINT) AS origin_cell_x, CAST(floor(origin_lat / 0.01) AS BIGINT) AS origin_cell_y,
       CAST(floor(destination_lon / 0.01) AS BIGINT) AS destination_cell_x,
       CAST(floor(destination_lat / 0.01) AS BIGINT) AS destination_cell_y,
       hour, count(*) AS trips, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM keys GROUP BY ALL"""
)


ROUTE = ["origin_cell_x", "origin_cell_y", "destination_cell_x", "destination_cell_y"]


def route_hourly_profile(spark: SparkSession, folder: str, cell: float = DEFAULT_CELL) -> DataFrame:
    """When each route is used: its trips per region and start hour, ranked within the hour.

    A route joins two grid cells. ``hour_share`` is the hour's part of the
    route's trips in the region. Ranks come from the numbers of routes with equally
    many trips, of which an hour has few, so no task sorts all routes of a region.
    """
    whole = Window.partitionBy("region", *ROUTE)
    trips = checkpointed(
        group_similar_trips(spark, folder, cell)
        .select("region", "hour", *ROUTE, "trips")
        .withColumn("route_trips", F.sum("trips").over(whole))
    )
    busier = Window.partitionBy("region", "hour").orderBy(F.desc("trips")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        trips.groupBy("region", "hour", "trips")
        .agg(F.count("*").alias("routes"))
        .select("region", "hour", "trips", (F.coalesce(F.sum("routes").over(busier), F.lit(0)) + 1).cast("int").alias("rank"))
    )
    return trips.join(broadcast_if_small(ranks), ["region", "hour", "trips"]).select(
        *("region", "hour", *ROUTE, "trips", "rank", "route_trips"), (F.col("trips") / F.col("route_trips")).alias("hour_share")
    )


ROUTE_HOURLY_PROFILE_SQL = f"""WITH grouped AS ({GROUP_SIMILAR_TRIPS_SQL})
SELECT region, hour, {", ".join(ROUTE)}, trips,
       CAST(rank() OVER (PARTITION BY region, hour ORDER BY trips DESC) AS INTEGER) AS rank,
       CAST(sum(trips) OVER (PARTITION BY region, {", ".join(ROUTE)}) AS BIGINT) AS route_trips,
       trips / sum(trips) OVER (PARTITION BY region, {", ".join(ROUTE)}) AS hour_share
FROM grouped"""


def duplicate_rate_per_ingest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest date: rows, accepted rows, distinct trips, trips new to the history, and the repeat share.

    One scan: rows are counted per (ingest date, business key); a window over
    the business key (at most one row per ingest date) marks each key's first
    ingest date; one aggregation per date then gives every figure.
    """
    keyed = keys_by_ingest_date(staged(tables.landing(spark, folder)))
    has_key = F.col("business_key").isNotNull()
    first_seen = F.min("ingest_date").over(Window.partitionBy("business_key"))
    marked = keyed.withColumn("_first", first_seen)
    per_day = marked.groupBy("ingest_date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.when(has_key, F.col("rows")).otherwise(0)).cast("long").alias("accepted"),
        F.count("business_key").cast("long").alias("distinct_trips"),
        F.count(F.when(has_key & (F.col("ingest_date") == F.col("_first")), 1)).cast("long").alias("new_trips"),
    )
    return per_day.select(
        "ingest_date",
        "rows",
        "accepted",
        "distinct_trips",
        "new_trips",
        F.when(F.col("accepted") > 0, F.lit(1.0) - F.col("distinct_trips") / F.col("accepted")).alias("repeat_share"),
    )


DUPLICATE_RATE_PER_INGEST_DAY_SQL = with_trips(
    """, per_day AS (SELECT ingest_date, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS accepted
                FROM classified GROUP BY 1),
keys AS (SELECT DISTINCT ingest_date, business_key FROM trips),
dist AS (SELECT ingest_date, count(*) AS distinct_trips FROM keys GROUP BY 1),
first_seen AS (SELECT business_key, min(ingest_date) AS ingest_date FROM keys GROUP BY 1),
fresh AS (SELECT ingest_date, count(*) AS new_trips FROM first_seen GROUP BY 1)
SELECT p.ingest_date, p.rows, p.accepted, coalesce(d.distinct_trips, 0) AS distinct_trips,
       coalesce(f.new_trips, 0) AS new_trips,
       CASE WHEN p.accepted > 0 THEN 1 - coalesce(d.distinct_trips, 0) / p.accepted END AS repeat_share
FROM per_day p LEFT JOIN dist d USING (ingest_date) LEFT JOIN fresh f USING (ingest_date)"""
)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per ingest date and reason, with their share of that date's rows.

    One aggregation by (ingest date, reason), accepted rows under a NULL
    reason; each date's total is a window over those few aggregated rows.
    """
    checked = classified(staged(tables.landing(spark, folder)))
    counts = checked.groupBy("ingest_date", "reason").agg(_count("rejected"))
    with_total = counts.withColumn("_all", F.sum("rejected").over(Window.partitionBy("ingest_date")))
    return with_total.where(F.col("reason").isNotNull()).select(
        "ingest_date", "reason", "rejected", (F.col("rejected") / F.col("_all")).alias("share")
    )


REJECT_SUMMARY_SQL = with_trips(
    """, totals AS (SELECT ingest_date, count(*) AS n FROM classified GROUP BY 1)
SELECT c.ingest_date, c.reason, count(*) AS rejected, count(*) / any_value(t.n) AS share
FROM classified c JOIN totals t USING (ingest_date)
WHERE c.reason IS NOT NULL GROUP BY c.ingest_date, c.reason"""
)


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows with ``lag_hours``: upload time minus trip start read as UTC."""
    return landing_trips(spark, folder).select(
        "datasource_member", hours_between(F.col("landed_at"), F.col("ts")).alias("lag_hours")
    )


def landing_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per datasource: accepted rows, rows landing over a day late, mean and maximum lag in hours."""
    return (
        _lags(spark, folder)
        .groupBy(F.col("datasource_member").alias("datasource"))
        .agg(
            _count("rows"),
            F.count(F.when(F.col("lag_hours") > 24, 1)).cast("long").alias("late_rows"),
            F.avg("lag_hours").alias("mean_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )


_LAG_SQL = "(epoch(landed_at) - epoch(CAST(ts AS TIMESTAMP))) / 3600.0"

LANDING_LAG_REPORT_SQL = with_trips(
    f"""SELECT datasource_member AS datasource, count(*) AS rows,
       count(*) FILTER (WHERE {_LAG_SQL} > 24) AS late_rows,
       avg({_LAG_SQL}) AS mean_lag_hours, max({_LAG_SQL}) AS max_lag_hours
FROM trips GROUP BY 1"""
)


def cross_region_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips (points, start time, datasource) reported under two or more region members."""
    key = ["origin_x", "origin_y", "destination_x", "destination_y", "datetime", "datasource_member"]
    pairs = landing_trips(spark, folder).select(*key, "region_member").distinct()
    return (
        pairs.groupBy(*key)
        .agg(F.sort_array(F.collect_list("region_member")).alias("regions"), F.count(F.lit(1)).alias("n_regions"))
        .where(F.col("n_regions") >= 2)
        .select(
            *key[:-1],
            F.col("datasource_member").alias("datasource"),
            "regions",
            F.col("n_regions").cast("int").alias("n_regions"),
        )
    )


CROSS_REGION_TRIPS_SQL = with_trips(
    """SELECT origin_x, origin_y, destination_x, destination_y, datetime, datasource_member AS datasource,
       list_sort(list(DISTINCT region_member)) AS regions, CAST(count(DISTINCT region_member) AS INTEGER) AS n_regions
FROM trips GROUP BY origin_x, origin_y, destination_x, destination_y, datetime, datasource_member
HAVING count(DISTINCT region_member) >= 2"""
)


def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: upload time, rows, accepted and rejected rows, distinct trips, trip date range.

    One aggregation by (file, business key), rejected rows under a NULL key,
    then one per file.
    """
    rows = enrich(classified(staged(tables.landing(spark, folder))), keep_rejected=True)
    keyed = rows.groupBy("source_file", "business_key").agg(
        _count("rows"), F.min("landed_at").alias("landed_at"), F.min("trip_date").alias("trip_date")
    )
    has_key = F.col("business_key").isNotNull()
    return keyed.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.when(has_key, F.col("rows")).otherwise(0)).cast("long").alias("accepted"),
        F.sum(F.when(~has_key, F.col("rows")).otherwise(0)).cast("long").alias("rejected"),
        F.count("business_key").cast("long").alias("distinct_trips"),
        F.min(F.when(has_key, F.col("trip_date"))).alias("first_trip_date"),
        F.max(F.when(has_key, F.col("trip_date"))).alias("last_trip_date"),
    )


LANDING_FILE_SUMMARY_SQL = with_trips(
    """, per_file AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
                        count(*) FILTER (WHERE reason IS NULL) AS accepted,
                        count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
                 FROM classified GROUP BY 1),
per_trip AS (SELECT source_file, count(DISTINCT business_key) AS distinct_trips,
                    min(trip_date) AS first_trip_date, max(trip_date) AS last_trip_date
             FROM trips GROUP BY 1)
SELECT p.source_file, p.landed_at, p.rows, p.accepted, p.rejected, coalesce(t.distinct_trips, 0) AS distinct_trips,
       t.first_trip_date, t.last_trip_date
FROM per_file p LEFT JOIN per_trip t USING (source_file)"""
)


def datasource_share_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """For each region, its distinct trips per datasource and their share of the region's trips."""
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "datasource_member")
    counts = trips.groupBy(
        F.col("region_member").alias("region"), F.col("datasource_member").alias("datasource")
    ).agg(_count())
    return _with_share(counts, "region")


DATASOURCE_SHARE_PER_REGION_SQL = with_trips(
    """, counts AS (SELECT region_member AS region, datasource_member AS datasource,
                       count(DISTINCT business_key) AS trips FROM trips GROUP BY ALL)
SELECT region, datasource, trips, trips / sum(trips) OVER (PARTITION BY region) AS share FROM counts"""
)


def datasource_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per datasource: first and last trip date, active days, distinct trips and regions served."""
    trips = distinct_trips(landing_trips(spark, folder), "datasource_member", "region_member", "trip_date")
    return trips.groupBy(F.col("datasource_member").alias("datasource")).agg(
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        F.countDistinct("trip_date").cast("long").alias("active_days"),
        _count(),
        F.countDistinct("region_member").cast("long").alias("regions"),
    )


DATASOURCE_ACTIVITY_SPAN_SQL = with_trips(
    """SELECT datasource_member AS datasource, min(trip_date) AS first_date, max(trip_date) AS last_date,
       count(DISTINCT trip_date) AS active_days, count(DISTINCT business_key) AS trips,
       count(DISTINCT region_member) AS regions
FROM trips GROUP BY 1"""
)


def missing_trip_days(spark: SparkSession, folder: str) -> DataFrame:
    """For each region with trips, the days inside the data's span on which it has none."""
    present = _region_days(spark, folder).select("region", "date")
    first, last = _span(present)
    if first is None:
        return present.limit(0)
    calendar = present.select("region").distinct().select(
        "region", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    )
    return calendar.join(present, ["region", "date"], "left_anti")


MISSING_TRIP_DAYS_SQL = with_trips(
    """, present AS (SELECT DISTINCT region_member AS region, trip_date AS date FROM trips),
calendar AS (SELECT r.region, CAST(d.date AS DATE) AS date
             FROM (SELECT DISTINCT region FROM present) r,
                  (SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS date FROM trips) d)
SELECT c.region, c.date FROM calendar c
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.region = c.region AND p.date = c.date)"""
)


def region_coordinate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: distinct trips, coordinate bounds over origins and destinations, mean origin and destination."""
    trips = distinct_trips(
        landing_trips(spark, folder), "region_member", "origin_lon", "origin_lat", "destination_lon", "destination_lat"
    )
    return trips.groupBy(F.col("region_member").alias("region")).agg(
        _count(),
        F.least(F.min("origin_lon"), F.min("destination_lon")).alias("min_x"),
        F.greatest(F.max("origin_lon"), F.max("destination_lon")).alias("max_x"),
        F.least(F.min("origin_lat"), F.min("destination_lat")).alias("min_y"),
        F.greatest(F.max("origin_lat"), F.max("destination_lat")).alias("max_y"),
        F.avg("origin_lon").alias("origin_mean_x"),
        F.avg("origin_lat").alias("origin_mean_y"),
        F.avg("destination_lon").alias("destination_mean_x"),
        F.avg("destination_lat").alias("destination_mean_y"),
    )


REGION_COORDINATE_RANGES_SQL = with_trips(
    """, keys AS (SELECT DISTINCT business_key, region_member, origin_lon, origin_lat, destination_lon, destination_lat
             FROM trips)
SELECT region_member AS region, count(*) AS trips,
       least(min(origin_lon), min(destination_lon)) AS min_x, greatest(max(origin_lon), max(destination_lon)) AS max_x,
       least(min(origin_lat), min(destination_lat)) AS min_y, greatest(max(origin_lat), max(destination_lat)) AS max_y,
       avg(origin_lon) AS origin_mean_x, avg(origin_lat) AS origin_mean_y,
       avg(destination_lon) AS destination_mean_x, avg(destination_lat) AS destination_mean_y
FROM keys GROUP BY 1"""
)


def daily_trips_moving_avg(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Distinct trips per calendar day of the span (0 on empty days) with a trailing ``days``-day mean.

    The trailing window is computed by sending each day's count to itself
    and the next ``days - 1`` days and summing per target day, which needs
    no single-partition window. Days before the span's start are not counted.
    """
    trips = distinct_trips(landing_trips(spark, folder), "trip_date")
    per_day = checkpointed(trips.groupBy(F.col("trip_date").alias("date")).agg(_count()))
    first, last = _span(per_day)
    if first is None:
        return per_day.select("date", "trips", F.lit(None).cast("double").alias("avg_7d"))
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    daily = calendar.join(per_day, "date", "left").select("date", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"))
    spread = (
        daily.select("date", "trips", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_ahead"))
        .select(F.date_add("date", F.col("_ahead")).alias("target"), "trips")
        .where(F.col("target") <= F.lit(last))
    )
    window_sum = spread.groupBy("target").agg(F.sum("trips").alias("_sum"), F.count(F.lit(1)).alias("_days"))
    return daily.join(window_sum, daily["date"] == window_sum["target"]).select(
        "date", "trips", (F.col("_sum") / F.col("_days")).alias("avg_7d")
    )


DAILY_TRIPS_MOVING_AVG_SQL = with_trips(
    """, per_day AS (SELECT trip_date AS date, count(DISTINCT business_key) AS trips FROM trips GROUP BY 1),
calendar AS (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS date
             FROM trips),
daily AS (SELECT c.date, coalesce(p.trips, 0) AS trips FROM calendar c LEFT JOIN per_day p USING (date))
SELECT date, trips, avg(trips) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d FROM daily"""
)


def top_datasources_per_region(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per region, the datasources with the most distinct trips; ties share a rank, ranks up to ``k``."""
    trips = distinct_trips(landing_trips(spark, folder), "region_member", "datasource_member")
    counts = trips.groupBy(
        F.col("region_member").alias("region"), F.col("datasource_member").alias("datasource")
    ).agg(_count())
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("region").orderBy(F.desc("trips"))))
    return ranked.where(F.col("rank") <= k).select("region", "datasource", "trips", F.col("rank").cast("int"))


TOP_DATASOURCES_PER_REGION_SQL = with_trips(
    """, counts AS (SELECT region_member AS region, datasource_member AS datasource,
                       count(DISTINCT business_key) AS trips FROM trips GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY trips DESC) AS INTEGER) AS rank FROM counts)
SELECT region, datasource, trips, rank FROM ranked WHERE rank <= 3"""
)


def trip_delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trips delivered in more than one landing row: deliveries, files, ingest date range, first upload."""
    rows = landing_trips(spark, folder)
    return (
        rows.groupBy("business_key")
        .agg(
            _count("deliveries"),
            F.countDistinct("source_file").cast("long").alias("files"),
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .where(F.col("deliveries") > 1)
    )


TRIP_DELIVERY_HISTORY_SQL = with_trips(
    """SELECT business_key, count(*) AS deliveries, count(DISTINCT source_file) AS files,
       min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date, min(landed_at) AS first_landed_at
FROM trips GROUP BY 1 HAVING count(*) > 1"""
)


def late_trip_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest date: trips first seen that day, how many start in an earlier
    Monday-to-Sunday week than the ingest date (so they change weekly figures
    already reported), and the oldest trip date among those.

    Each trip's first ingest date is a per-key minimum (a partial aggregate),
    so repeats and later redeliveries never count as new.
    """
    keys = landing_trips(spark, folder).groupBy("business_key").agg(
        F.min("ingest_date").alias("ingest_date"), F.first("trip_date").alias("trip_date")
    )
    late = F.date_trunc("week", F.col("trip_date")) < F.date_trunc("week", F.col("ingest_date"))
    return keys.groupBy("ingest_date").agg(
        _count("new_trips"),
        F.count(F.when(late, 1)).cast("long").alias("late_trips"),
        F.min(F.when(late, F.col("trip_date"))).alias("oldest_late_trip_date"),
    )


LATE_TRIP_IMPACT_SQL = with_trips(
    """, keys AS (SELECT business_key, min(ingest_date) AS ingest_date, any_value(trip_date) AS trip_date
             FROM trips GROUP BY 1)
SELECT ingest_date, count(*) AS new_trips,
       count(*) FILTER (WHERE date_trunc('week', trip_date) < date_trunc('week', ingest_date)) AS late_trips,
       min(trip_date) FILTER (WHERE date_trunc('week', trip_date) < date_trunc('week', ingest_date))
         AS oldest_late_trip_date
FROM keys GROUP BY 1"""
)
