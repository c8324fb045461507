"""From landing rows to accepted, fingerprinted trips.

``staged`` applies null tokens and derives the ingest date. ``classified``
parses both points and the datetime and gives each failing row the first
reason it fails. ``accepted_trips`` adds everything downstream steps use: the
calendar parts, the fingerprint and business key, the member names and the
coordinates as doubles. All columns are lazy expressions, so each query only
computes the ones it selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import (
    business_key,
    member_name,
    name_too_long,
    null_tokens_to_null,
    number_value,
    parse_datetime,
    point_text_parts,
    trip_md5,
    utc_date,
)
from tripmart.schemas import NULL_TOKENS, RAW_COLUMNS

# Why a landing row cannot be loaded, in the order the checks apply.
REJECT_REASONS = ["bad_origin", "bad_destination", "bad_datetime", "region_too_long", "datasource_too_long"]

# The columns that identify a trip: equal values, equal fingerprint.
TRIP_IDENTITY = ["region", "origin_x", "origin_y", "destination_x", "destination_y", "datetime", "datasource"]


def staged(landing: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Landing rows with null tokens turned to NULL and the UTC ingest date.

    Keeps every other landing column (``source_file``, ``landed_at``), so
    reports about files and delays can use them.
    """
    others = [c for c in landing.columns if c not in RAW_COLUMNS and c != "ingest_date"]
    ingest = [utc_date(F.col("landed_at")).alias("ingest_date")] if "landed_at" in landing.columns else []
    if "ingest_date" in landing.columns:
        ingest = [F.col("ingest_date")]
    return landing.select(
        *[null_tokens_to_null(F.col(c), null_tokens).alias(c) for c in RAW_COLUMNS],
        *others,
        *ingest,
    )


def classified(staged_rows: DataFrame) -> DataFrame:
    """Staged rows with the parsed point texts, the wall-clock time and a reject ``reason``.

    ``reason`` is NULL for a row that can be loaded.
    """
    ox, oy = point_text_parts(F.col("origin_coord"))
    dx, dy = point_text_parts(F.col("destination_coord"))
    parsed = staged_rows.select(
        "*",
        ox.alias("origin_x"),
        oy.alias("origin_y"),
        dx.alias("destination_x"),
        dy.alias("destination_y"),
        parse_datetime(F.col("datetime")).alias("ts"),
    )
    reason = (
        F.when(F.col("origin_x").isNull(), F.lit("bad_origin"))
        .when(F.col("destination_x").isNull(), F.lit("bad_destination"))
        .when(F.col("ts").isNull(), F.lit("bad_datetime"))
        .when(name_too_long(F.col("region")), F.lit("region_too_long"))
        .when(name_too_long(F.col("datasource")), F.lit("datasource_too_long"))
    )
    return parsed.withColumn("reason", reason)


def rejected(staged_rows: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, each with the first reason it fails."""
    return classified(staged_rows).where(F.col("reason").isNotNull())


def accepted_trips(staged_rows: DataFrame) -> DataFrame:
    """Accepted rows with every derived trip column.

    Added columns: ``origin_x``/``origin_y``/``destination_x``/``destination_y``
    (number texts), ``ts`` (TIMESTAMP_NTZ), ``date_text``, ``year``,
    ``month``, ``day``, ``hour``, ``trip_date`` (DATE), ``md5``,
    ``business_key``, ``region_member``, ``datasource_member`` and the
    coordinates as doubles, ``origin_lon``, ``origin_lat``,
    ``destination_lon``, ``destination_lat``.
    """
    return enrich(classified(staged_rows))


def enrich(classified_rows: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """The accepted rows of ``classified`` output, with every derived trip column.

    With ``keep_rejected`` every row is kept, ``reason`` stays, and the
    fingerprint columns (``md5``, ``business_key``) are NULL on rejected rows,
    so one pass can count both kinds.
    """
    if keep_rejected:
        keyed = enrich(classified_rows.withColumnRenamed("reason", "_reason").withColumn("reason", F.lit(None)))
        ok = F.col("_reason").isNull()
        return keyed.withColumn("md5", F.when(ok, F.col("md5"))).withColumn(
            "business_key", F.when(ok, F.col("business_key"))
        ).withColumnRenamed("_reason", "reason")
    ok = classified_rows.where(F.col("reason").isNull()).drop("reason")
    with_parts = ok.select(
        "*",
        F.substring_index(F.col("datetime"), " ", 1).alias("date_text"),
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"),
        F.to_date("ts").alias("trip_date"),
    )
    md5 = trip_md5(
        F.col("region"),
        F.col("origin_x"),
        F.col("origin_y"),
        F.col("destination_x"),
        F.col("destination_y"),
        F.col("datetime"),
        F.col("datasource"),
        F.col("date_text"),
        F.col("year"),
        F.col("month"),
        F.col("day"),
        F.col("hour"),
    )
    # The fingerprint gets its own projection: the business key reads the
    # md5 column instead of repeating the hash expression once per group.
    hashed = with_parts.select("*", md5.alias("md5"))
    return hashed.select(
        "*",
        business_key(F.col("md5")).alias("business_key"),
        member_name(F.col("region")).alias("region_member"),
        member_name(F.col("datasource")).alias("datasource_member"),
        number_value(F.col("origin_x")).alias("origin_lon"),
        number_value(F.col("origin_y")).alias("origin_lat"),
        number_value(F.col("destination_x")).alias("destination_lon"),
        number_value(F.col("destination_y")).alias("destination_lat"),
    )


def trips_from_processed(processed: DataFrame) -> DataFrame:
    """Processed-zone rows in the shape of ``accepted_trips`` (the columns loads need)."""
    return processed.select(
        "ingest_date",
        "region",
        "datetime",
        "datasource",
        F.col("origin_coord_x").alias("origin_x"),
        F.col("origin_coord_y").alias("origin_y"),
        F.col("destination_coord_x").alias("destination_x"),
        F.col("destination_coord_y").alias("destination_y"),
        F.col("date").alias("date_text"),
        "year",
        "month",
        "day",
        "hour",
        F.to_date("date").alias("trip_date"),
        "md5",
        business_key(F.col("md5")).alias("business_key"),
        member_name(F.col("region")).alias("region_member"),
        member_name(F.col("datasource")).alias("datasource_member"),
        number_value(F.col("origin_coord_x")).alias("origin_lon"),
        number_value(F.col("origin_coord_y")).alias("origin_lat"),
        number_value(F.col("destination_coord_x")).alias("destination_lon"),
        number_value(F.col("destination_coord_y")).alias("destination_lat"),
    )


def keys_by_ingest_date(staged_rows: DataFrame) -> DataFrame:
    """``ingest_date, business_key, rows``: rows per ingest date and trip, rejected rows under a NULL key.

    One scan and one shuffle give the row, accepted and distinct-trip counts
    of every ingest date; reports that need several of them share it.
    """
    rows = enrich(classified(staged_rows), keep_rejected=True)
    return rows.groupBy("ingest_date", "business_key").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def distinct_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per business key, carrying ``columns``.

    Every trip column is a function of the business key, so a plain
    ``distinct`` over the key and the columns is exact. It plans as a partial
    hash aggregate before the shuffle: repeated rows, however many, collapse
    inside each map task, so a heavily repeated trip cannot overload one
    reducer.
    """
    return trips.select("business_key", *columns).distinct()


def processed_rows(trips: DataFrame) -> DataFrame:
    """The processed-zone view of accepted trips, one row per ingest date and trip.

    ``origin_coord`` and ``destination_coord`` become the 'x y' number texts.
    """
    return trips.select(
        "ingest_date",
        "region",
        F.concat_ws(" ", "origin_x", "origin_y").alias("origin_coord"),
        F.concat_ws(" ", "destination_x", "destination_y").alias("destination_coord"),
        "datetime",
        "datasource",
        F.col("date_text").alias("date"),
        "year",
        "month",
        "day",
        "hour",
        F.col("origin_x").alias("origin_coord_x"),
        F.col("origin_y").alias("origin_coord_y"),
        F.col("destination_x").alias("destination_coord_x"),
        F.col("destination_y").alias("destination_coord_y"),
        "md5",
    ).distinct()
