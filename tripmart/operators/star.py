"""Star-schema construction: dimensions, staging facts, facts and key lookups.

Members are the trimmed names of accepted trips (NULL as ''), numbered by
name in code-point order; dates are the trip dates, numbered by date. Facts
carry one row per business key and are numbered by business key, so the ids
of a load do not depend on file order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.ids import number_by_hex_key, number_rows
from tripmart.session import BROADCAST_MAX_ROWS, broadcast_if_small


def _point(x: str, y: str):
    """A stored point; NULL when either part is NULL."""
    return F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.struct(F.col(x).alias("x"), F.col(y).alias("y")))


def number_members(members: DataFrame, name: str, start: int = 0) -> DataFrame:
    """``id INT, <name>``: the distinct values of ``members.<name>`` numbered in ascending order."""
    numbered = number_rows(members.select(name).distinct(), [name], start=start)
    return numbered.select(F.col("id").cast("int").alias("id"), name)


def dim_region(trips: DataFrame, start: int = 0) -> DataFrame:
    """``id INT, region_name`` for every region member of the trips."""
    return number_members(trips.select(F.col("region_member").alias("region_name")), "region_name", start)


def dim_datasource(trips: DataFrame, start: int = 0) -> DataFrame:
    """``id INT, datasource`` for every datasource member of the trips."""
    return number_members(trips.select(F.col("datasource_member").alias("datasource")), "datasource", start)


def with_date_parts(dates: DataFrame) -> DataFrame:
    return dates.select(
        "id",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def dim_date(trips: DataFrame, start: int = 0) -> DataFrame:
    """``id INT, date, year, month, day`` for every trip date; gaps are not filled."""
    return with_date_parts(number_members(trips.select(F.col("trip_date").alias("date")), "date", start))


def staging_rows(trips: DataFrame) -> DataFrame:
    """One row per business key with typed coordinates, trip date and member names.

    The key joins its parts without a separator, so on rare occasions two trips
    share one. The trip that sorts first by these columns then stands for both.
    """
    columns = [
        "origin_lon",
        "origin_lat",
        "destination_lon",
        "destination_lat",
        "trip_date",
        "region_member",
        "datasource_member",
    ]
    first = trips.groupBy("business_key").agg(F.min(F.struct(*columns)).alias("trip"))
    return first.select("business_key", "trip.*").select(
        F.col("origin_lon").alias("origin_coord_x"),
        F.col("origin_lat").alias("origin_coord_y"),
        F.col("destination_lon").alias("destination_coord_x"),
        F.col("destination_lat").alias("destination_coord_y"),
        F.col("trip_date").alias("date"),
        F.col("region_member").alias("region"),
        F.col("datasource_member").alias("datasource"),
        "business_key",
    )


def fact_staging(rows: DataFrame, start: int = 0, count: int | None = None) -> DataFrame:
    """The staging fact table: ``staging_rows`` numbered by business key, with stored points."""
    numbered = number_by_hex_key(rows, "business_key", start=start, rows=count)
    return numbered.select(
        "id",
        "origin_coord_x",
        "origin_coord_y",
        _point("origin_coord_x", "origin_coord_y").alias("origin_coord_point"),
        "destination_coord_x",
        "destination_coord_y",
        _point("destination_coord_x", "destination_coord_y").alias("destination_coord_point"),
        "date",
        "region",
        "datasource",
        "business_key",
    )


@dataclass
class Lookups:
    """Natural key to surrogate id, one row per natural key."""

    region: DataFrame  # region_name -> sk_region
    datasource: DataFrame  # datasource -> sk_datasource
    date: DataFrame  # date -> sk_date


def lookups_from_dimensions(d_region: DataFrame, d_datasource: DataFrame, d_date: DataFrame) -> Lookups:
    """Lookups over existing dimensions, which may hold twins.

    A name matches a member whose stored name, with spaces trimmed, is equal
    (case-sensitive); when several do, the smallest id wins. Dates likewise.
    Each lookup is pre-aggregated, so it has exactly one row per key.
    """
    return Lookups(
        region=d_region.where(F.col("id").isNotNull())
        .groupBy(F.trim("region_name").alias("region_name"))
        .agg(F.min("id").cast("int").alias("sk_region"))
        .where(F.col("region_name").isNotNull()),
        datasource=d_datasource.where(F.col("id").isNotNull())
        .groupBy(F.trim("datasource").alias("datasource"))
        .agg(F.min("id").cast("int").alias("sk_datasource"))
        .where(F.col("datasource").isNotNull()),
        date=d_date.where(F.col("id").isNotNull() & F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.min("id").cast("int").alias("sk_date")),
    )


def resolve_keys(staging: DataFrame, lookups: Lookups, how: str = "inner") -> DataFrame:
    """Staging rows with ``sk_region``, ``sk_datasource`` and ``sk_date``.

    The lookups are dimensions: they are broadcast after a size check, so the
    hot region of a skewed feed never meets a shuffle here.
    """
    return (
        staging.join(broadcast_if_small(lookups.region), staging["region"] == F.col("region_name"), how)
        .drop("region_name")
        .join(broadcast_if_small(lookups.datasource), "datasource", how)
        .join(broadcast_if_small(lookups.date), "date", how)
    )


def fact_rows(staging_with_keys: DataFrame) -> DataFrame:
    """The fact table's columns from keyed staging rows (the staging id is kept)."""
    return staging_with_keys.select(
        F.col("id").cast("long").alias("id"),
        F.col("origin_coord_point").alias("origin"),
        F.col("destination_coord_point").alias("destination"),
        "sk_region",
        "sk_datasource",
        "sk_date",
        F.col("business_key").alias("sk_business"),
    )


def unseen(
    trips_by_key: DataFrame, existing_facts: DataFrame, key: str = "business_key", rows: int | None = None
) -> DataFrame:
    """Rows whose business key no existing fact holds (exact text; NULL keys match nothing).

    The fact table grows with all history, so it is never broadcast. When
    the caller knows the batch is small enough to broadcast (``rows``, e.g.
    the count of a checkpointed batch), the fact table is first semi-joined
    with the batch keys: a map-side filter over its key column, no shuffle
    of facts. Only the few facts that match come back for the anti join.
    Otherwise it is a plain shuffle anti join.
    """
    known = existing_facts.select(F.col("sk_business").alias("_known")).where(F.col("_known").isNotNull())
    if rows is not None and rows <= BROADCAST_MAX_ROWS:
        batch_keys = trips_by_key.select(F.col(key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
        known = known.join(F.broadcast(batch_keys), "_known", "left_semi").distinct()
    return trips_by_key.join(known, trips_by_key[key] == known["_known"], "left_anti")
