"""Small landing tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from tripmart.schemas import LANDING_SCHEMA, MART_TABLES
from tripmart.sources import mart_store

UTC = dt.timezone.utc


def landing_rows(spark, rows, source_file="landing/2024-03-06/trips_1.csv", landed_at=None):
    """A landing DataFrame from 5-tuples of text (or full 7-tuples)."""
    landed_at = landed_at or dt.datetime(2024, 3, 6, 12, 0, tzinfo=UTC)
    full = [r if len(r) == 7 else (*r, source_file, landed_at) for r in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


# Two overlapping batches of made-up trips. A has one exact repeat and two
# trips that differ only in the time of day; B has a known trip, the same trip
# under a new region that sorts first, and a late trip.
BATCH_A = [
    ("Lisbon", "POINT (-9.15 38.72)", "POINT (-9.10 38.75)", "2024-03-05 07:08:09", "app"),
    ("Lisbon", "POINT (-9.15 38.72)", "POINT (-9.10 38.75)", "2024-03-05 07:08:09", "app"),
    ("Lisbon", "POINT (-9.15 38.72)", "POINT (-9.10 38.75)", "2024-03-05 18:00:00", "app"),
    ("Quito", "POINT (-78.50 -0.22)", "POINT (-78.48 -0.18)", "2024-03-28 23:59:59", "fleet"),
]
BATCH_B = [
    ("Lisbon", "POINT (-9.15 38.72)", "POINT (-9.10 38.75)", "2024-03-05 07:08:09", "app"),
    ("Accra", "POINT (-9.15 38.72)", "POINT (-9.10 38.75)", "2024-03-05 07:08:09", "app"),
    ("Quito", "POINT (-78.50 -0.22)", "POINT (-78.48 -0.18)", "2024-02-29 00:00:00", "kiosk"),
]


def broken_mart(spark):
    """A made-up mart with twin members, a doubled trip and incomplete facts."""
    here, there, half = Row(x=1.0, y=2.0), Row(x=3.0, y=4.0), Row(x=1.0, y=None)
    day = dt.date(2024, 3, 5)
    facts = [
        (9, here, there, 2, 1, 1, "b"),  # names a twin of region 1
        (7, here, there, 1, 1, 3, "b"),  # the same trip, with a smaller id and a twin date
        (4, there, here, 3, 1, 1, "a"),
        (5, here, there, 1, 1, 2, "c"),  # a date that is no date
        (6, half, there, 1, 1, 1, "d"),
        (6, here, there, 8, 1, 1, "e"),  # an unknown region
        (8, here, there, 1, 1, 1, None),
    ]
    return mart_store.existing_mart(
        spark.createDataFrame([(1, "Lisbon "), (2, "Lisbon"), (3, None), (4, "")], MART_TABLES["d_region"]),
        spark.createDataFrame([(1, "app")], MART_TABLES["d_datasource"]),
        spark.createDataFrame([(1, day, 2024, 3, 5), (2, None, None, None, None), (3, day, 2024, 3, 5)], MART_TABLES["d_date"]),
        spark.createDataFrame(facts, MART_TABLES["f_trips"]),
        spark,
    )
