"""Schemas and fixed values of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The five text fields of a landing CSV file, in header order.
RAW_COLUMNS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# A landing row as stored in the landing table: the CSV fields plus where and
# when the file arrived.
LANDING_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

STAGING_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingest_date", T.DateType(), True),
    ]
)

# Whole-value tokens that a landing parser reads as a missing value
# (the defaults of the pandas CSV reader).
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
]

# Longest region or datasource name the mart accepts, after trimming spaces.
MAX_NAME_LENGTH = 50

# Processed-zone columns. The fingerprint hashes the first fourteen, in this
# order; ingest_date is the partition of the run that produced the row.
PROCESSED_COLUMNS = [
    "region",
    "origin_coord",
    "destination_coord",
    "datetime",
    "datasource",
    "date",
    "year",
    "month",
    "day",
    "hour",
    "origin_coord_x",
    "origin_coord_y",
    "destination_coord_x",
    "destination_coord_y",
    "md5",
]

PROCESSED_SCHEMA = T.StructType(
    [T.StructField("ingest_date", T.DateType(), True)]
    + [
        T.StructField(c, T.IntegerType() if c in ("year", "month", "day", "hour") else T.StringType(), True)
        for c in PROCESSED_COLUMNS
    ]
)

# Layout of the processed zone below each ingest date.
PROCESSED_PARTITIONS = ["date", "region", "datasource"]

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType(), True), T.StructField("y", T.DoubleType(), True)])

D_REGION_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("region_name", T.StringType(), True)]
)
D_DATASOURCE_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("datasource", T.StringType(), True)]
)
D_DATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
    ]
)
F_TRIPS_STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("origin_coord_x", T.DoubleType(), True),
        T.StructField("origin_coord_y", T.DoubleType(), True),
        T.StructField("origin_coord_point", POINT_TYPE, True),
        T.StructField("destination_coord_x", T.DoubleType(), True),
        T.StructField("destination_coord_y", T.DoubleType(), True),
        T.StructField("destination_coord_point", POINT_TYPE, True),
        T.StructField("date", T.DateType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("datasource", T.StringType(), True),
        T.StructField("business_key", T.StringType(), True),
    ]
)
F_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("origin", POINT_TYPE, True),
        T.StructField("destination", POINT_TYPE, True),
        T.StructField("sk_region", T.IntegerType(), True),
        T.StructField("sk_datasource", T.IntegerType(), True),
        T.StructField("sk_date", T.IntegerType(), True),
        T.StructField("sk_business", T.StringType(), True),
    ]
)

# Mart table names and schemas, in the order they are written: dimensions
# first, then staging facts, then facts.
MART_TABLES = {
    "d_region": D_REGION_SCHEMA,
    "d_datasource": D_DATASOURCE_SCHEMA,
    "d_date": D_DATE_SCHEMA,
    "f_trips_staging": F_TRIPS_STAGING_SCHEMA,
    "f_trips": F_TRIPS_SCHEMA,
}

TRIP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.StringType(), True),
        T.StructField("shard_id", T.StringType(), True),
        T.StructField("partition_key", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)
