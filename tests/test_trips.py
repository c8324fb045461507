from pyspark.sql import functions as F

from tripmart.operators.trips import accepted_trips, classified, distinct_trips, rejected, staged
from tests.helpers import landing_rows

# Made-up rows, one per reject reason, plus rows that must pass.
ODD_ROWS = [
    ("Lisbon", "POINT EMPTY", "junk", "junk", "app"),
    ("Lisbon", "POINT (1 2)", None, "2024-03-05 07:08:09", "app"),
    ("Lisbon", "POINT (1 2)", "POINT (3 4)", "2024-03-05", "app"),
    ("L" * 51, "POINT (1 2)", "POINT (3 4)", "2024-03-05 07:08:09", "app"),
    ("Lisbon", "POINT (1 2)", "POINT (3 4)", "2024-03-05 07:08:09", "d" * 51),
    ("NA", "POINT (1 2)", "POINT (3 4)", "2024-03-05 07:08:09", None),
    ("Lisbon ", "POINT (1 2)", "POINT (3 4)", "2024-03-05 07:08:09", "app"),
    ("007", "POINT(1 2)", "POINT  (3 4)", "2024-03-05 07:08:09", "app"),
]


def test_first_reason_and_partition_of_rows(spark):
    rows = staged(landing_rows(spark, ODD_ROWS))
    reasons = [r.reason for r in classified(rows).collect()]
    assert reasons[:5] == ["bad_origin", "bad_destination", "bad_datetime", "region_too_long", "datasource_too_long"]
    assert reasons[5:] == [None, None, None]
    assert rejected(rows).count() + accepted_trips(rows).count() == rows.count()


def test_members_are_trimmed_and_null_is_empty(spark):
    trips = accepted_trips(staged(landing_rows(spark, ODD_ROWS)))
    members = sorted(r.region_member for r in trips.collect())
    assert members == ["", "007", "Lisbon"]
    # The untrimmed region is part of the fingerprint: two trips, one member name.
    assert trips.select("md5").distinct().count() == 3


def test_distinct_trips_collapse_repeats(spark):
    from tests.helpers import BATCH_A

    trips = accepted_trips(staged(landing_rows(spark, BATCH_A)))
    assert trips.count() == 4
    assert distinct_trips(trips, "region_member").count() == 3
    per_region = {r[0]: r[1] for r in distinct_trips(trips, "region_member").groupBy("region_member").count().collect()}
    assert per_region == {"Lisbon": 2, "Quito": 1}


def test_calendar_parts_and_trip_date(spark):
    trips = accepted_trips(
        staged(landing_rows(spark, [("A", "POINT (1 2)", "POINT (3 4)", "2024-02-29 23:59:59", "x")]))
    )
    r = trips.select("date_text", "year", "month", "day", "hour", F.col("trip_date").cast("string")).first()
    assert tuple(r) == ("2024-02-29", 2024, 2, 29, 23, "2024-02-29")
