"""Named input tables inside a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import read_table

LANDING = "landing_trips"
RECORDS = "trip_records"
MART_REGIONS = "mart_regions"
MART_DATASOURCES = "mart_datasources"
MART_DATES = "mart_dates"
MART_TRIPS = "mart_trips"


def landing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of landing CSV files: the five text fields, source_file and landed_at."""
    return read_table(spark, folder, LANDING)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Records read from the trip message stream."""
    return read_table(spark, folder, RECORDS)


def mart_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MART_REGIONS)


def mart_datasources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MART_DATASOURCES)


def mart_dates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MART_DATES)


def mart_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MART_TRIPS)
