"""Named queries over landing rows: parsing, acceptance, fingerprints, dimensions.

Each function takes ``(spark, folder)`` and reads ``landing_trips`` from the
folder. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import number_value, parse_datetime, point_text_parts
from tripmart.operators import star
from tripmart.operators.trips import TRIP_IDENTITY, accepted_trips, distinct_trips, rejected, staged
from tripmart.plans.jobs import build_mart
from tripmart.plans.trip_sql import ACCEPTED_TRIPS_CTE, POINT_SQL, with_trips
from tripmart.session import checkpointed
from tripmart.sources import tables


def landing_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, fingerprinted trips of every landing row (repeats kept)."""
    return accepted_trips(staged(tables.landing(spark, folder)))


def parse_trip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct WKT point text, with its number texts and values, or valid = false."""
    texts = (
        staged(tables.landing(spark, folder))
        .select(F.explode(F.array("origin_coord", "destination_coord")).alias("coord"))
        .where(F.col("coord").isNotNull())
        .distinct()
    )
    x_text, y_text = point_text_parts(F.col("coord"))
    parsed = texts.select("coord", x_text.alias("x_text"), y_text.alias("y_text"))
    return parsed.select(
        "coord",
        F.col("x_text").isNotNull().alias("valid"),
        "x_text",
        "y_text",
        number_value(F.col("x_text")).alias("x"),
        number_value(F.col("y_text")).alias("y"),
    )


PARSE_TRIP_POINTS_SQL = f"""WITH {ACCEPTED_TRIPS_CTE},
texts AS (
  SELECT DISTINCT coord FROM (
    SELECT origin_coord AS coord FROM staged UNION ALL SELECT destination_coord FROM staged
  ) WHERE coord IS NOT NULL
),
parts AS (
  SELECT coord,
         NULLIF(regexp_extract(coord, {POINT_SQL}, 1), '') AS x_text,
         NULLIF(regexp_extract(coord, {POINT_SQL}, 2), '') AS y_text
  FROM texts
)
SELECT coord, x_text IS NOT NULL AS valid, x_text, y_text,
       CAST(x_text AS DOUBLE) AS x, CAST(y_text AS DOUBLE) AS y
FROM parts
"""


def parse_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct datetime text: valid or not, and its wall-clock time and parts."""
    texts = staged(tables.landing(spark, folder)).select("datetime").where(F.col("datetime").isNotNull()).distinct()
    with_ts = texts.select("datetime", parse_datetime(F.col("datetime")).alias("ts"))
    valid = F.col("ts").isNotNull()
    return with_ts.select(
        "datetime",
        valid.alias("valid"),
        "ts",
        F.when(valid, F.substring_index("datetime", " ", 1)).alias("date"),
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"),
    )


PARSE_TRIP_TIMES_SQL = f"""WITH {ACCEPTED_TRIPS_CTE}
SELECT DISTINCT datetime, ts IS NOT NULL AS valid, ts,
       CASE WHEN ts IS NOT NULL THEN split_part(datetime, ' ', 1) END AS date,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour
FROM parsed
WHERE datetime IS NOT NULL
"""


def trip_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct accepted trip with its MD5 fingerprint and business key."""
    return (
        landing_trips(spark, folder)
        .select(*TRIP_IDENTITY, "md5", "business_key")
        .distinct()
    )


TRIP_FINGERPRINT_SQL = with_trips(
    """SELECT DISTINCT region, origin_x, origin_y, destination_x, destination_y, datetime, datasource,
       md5, business_key
FROM trips"""
)


def quarantine_bad_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing row that cannot be loaded, with the first reason it fails."""
    return rejected(staged(tables.landing(spark, folder))).select(
        "region",
        "origin_coord",
        "destination_coord",
        "datetime",
        "datasource",
        "source_file",
        "ingest_date",
        "reason",
    )


QUARANTINE_BAD_TRIPS_SQL = f"""WITH {ACCEPTED_TRIPS_CTE}
SELECT region, origin_coord, destination_coord, datetime, datasource, source_file, ingest_date, reason
FROM classified WHERE reason IS NOT NULL
"""


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region members of all accepted trips, numbered by name."""
    return star.dim_region(landing_trips(spark, folder))


DIM_REGION_SQL = with_trips(
    """SELECT CAST(row_number() OVER (ORDER BY region_member) AS INTEGER) AS id, region_member AS region_name
FROM (SELECT DISTINCT region_member FROM trips)"""
)


def dim_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Datasource members of all accepted trips, numbered by name."""
    return star.dim_datasource(landing_trips(spark, folder))


DIM_DATASOURCE_SQL = with_trips(
    """SELECT CAST(row_number() OVER (ORDER BY datasource_member) AS INTEGER) AS id, datasource_member AS datasource
FROM (SELECT DISTINCT datasource_member FROM trips)"""
)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Trip dates of all accepted trips with their parts, numbered by date."""
    return star.dim_date(landing_trips(spark, folder))


DIM_DATE_SQL = with_trips(
    """SELECT CAST(row_number() OVER (ORDER BY trip_date) AS INTEGER) AS id, trip_date AS date,
       CAST(year(trip_date) AS INTEGER) AS year, CAST(month(trip_date) AS INTEGER) AS month,
       CAST(day(trip_date) AS INTEGER) AS day
FROM (SELECT DISTINCT trip_date FROM trips)"""
)


def fact_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging fact rows: one per distinct trip, numbered by business key."""
    rows = checkpointed(star.staging_rows(landing_trips(spark, folder)))
    return star.fact_staging(rows, count=rows.count())


FACT_STAGING_SQL = with_trips(
    """SELECT row_number() OVER (ORDER BY business_key) AS id,
       origin_lon AS origin_coord_x, origin_lat AS origin_coord_y,
       {'x': origin_lon, 'y': origin_lat} AS origin_coord_point,
       destination_lon AS destination_coord_x, destination_lat AS destination_coord_y,
       {'x': destination_lon, 'y': destination_lat} AS destination_coord_point,
       trip_date AS date, region_member AS region, datasource_member AS datasource, business_key
FROM (SELECT DISTINCT business_key, origin_lon, origin_lat, destination_lon, destination_lat,
                      trip_date, region_member, datasource_member FROM trips)"""
)


def mart_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table a full load of every landing row produces, computed without writing zones.

    Parses, validates and fingerprints the rows, deduplicates trips, numbers
    the three dimensions and the facts, and resolves every fact's keys.
    """
    return build_mart(landing_trips(spark, folder)).f_trips


def preview_trips(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` distinct accepted trips with the smallest business keys, for a person to read.

    Each task hands on only the rows with its smallest keys. If repeats of a few
    trips fill that selection, all distinct trips are compared instead.
    """
    trips = landing_trips(spark, folder).select("business_key", *PREVIEW_COLUMNS)
    most = PREVIEW_MARGIN * n
    first = checkpointed(trips.orderBy("business_key").limit(most))
    found = checkpointed(_preview(first).orderBy("business_key").limit(n))
    if found.count() < n and first.count() == most:
        found = checkpointed(_preview(trips).orderBy("business_key").limit(n))
    return found.orderBy("business_key")


# Rows that are looked at first, for each trip wanted: many are repeats.
PREVIEW_MARGIN = 50

PREVIEW_COLUMNS = ["region", "datetime", "datasource", "origin_x", "origin_y", "destination_x", "destination_y"]


def _preview(trips: DataFrame) -> DataFrame:
    return distinct_trips(trips, *PREVIEW_COLUMNS).select(
        "business_key",
        "region",
        "datetime",
        "datasource",
        F.concat_ws(" ", "origin_x", "origin_y").alias("origin_coord"),
        F.concat_ws(" ", "destination_x", "destination_y").alias("destination_coord"),
    )


PREVIEW_TRIPS_SQL = with_trips(
    """SELECT DISTINCT business_key, region, datetime, datasource,
       origin_x || ' ' || origin_y AS origin_coord, destination_x || ' ' || destination_y AS destination_coord
FROM trips
ORDER BY business_key
LIMIT 20"""
)
