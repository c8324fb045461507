"""Reports and mart checks on a few made-up rows, with the results worked out by hand."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.helpers import UTC, broken_mart, landing_rows
from tripmart.plans import mart_queries, reports, trip_queries
from tripmart.session import table_path, work_dir

MON, TUE = dt.date(2024, 3, 4), dt.date(2024, 3, 12)
FIRST, SECOND = dt.date(2024, 3, 5), dt.date(2024, 3, 13)
NORTH = ("North", "POINT (1 2)", "POINT (3 4)", "2024-03-04 08:00:00", "app")
# The first file repeats a trip, spells a region with a space and has a trip of two regions.
FIRST_FILE = [
    NORTH,
    NORTH,
    ("North ", "POINT (1 2)", "POINT (3 4)", "2024-03-04 08:30:00", "web"),
    ("South", "POINT (1 2)", "POINT (3 4)", "2024-03-04 08:00:00", "app"),
]
# The second has a trip without names, a bad point and a trip that is known.
SECOND_FILE = [
    (None, "POINT (5 6)", "POINT (5 6)", "2024-03-12 23:59:59", "NA"),
    ("North", "nowhere", "POINT (3 4)", "2024-03-04 08:00:00", "app"),
    NORTH,
]
ROUTE, OTHER_ROUTE = (100, 200, 300, 400), (500, 600, 500, 600)


def days(first, last):
    return [MON + dt.timedelta(days=k) for k in range(first, last)]


EXPECTED = {
    "trips_per_region_day": [("North", MON, 2), ("South", MON, 1), ("", TUE, 1)],
    "trips_per_datasource_day": [("app", MON, 2), ("web", MON, 1), ("", TUE, 1)],
    "trips_by_hour_region": [("North", 8, 2, 1.0), ("South", 8, 1, 1.0), ("", 23, 1, 1.0)],
    "weekly_avg_trips_per_region": [("North", 2, 2, 1.0), ("South", 2, 1, 0.5), ("", 2, 1, 0.5)],
    "group_similar_trips": [
        ("North", *ROUTE, 8, 2, MON, MON),
        ("South", *ROUTE, 8, 1, MON, MON),
        ("", *OTHER_ROUTE, 23, 1, TUE, TUE),
    ],
    "duplicate_rate_per_ingest_day": [(FIRST, 4, 4, 3, 3, 0.25), (SECOND, 3, 2, 2, 1, 0.0)],
    "reject_summary": [(SECOND, "bad_origin", 1, 1 / 3)],
    "landing_lag_report": [("app", 4, 4, 76.0, 220.0), ("web", 1, 1, 27.5, 27.5), ("", 1, 0, 12 + 1 / 3600, 12 + 1 / 3600)],
    "cross_region_trips": [("1", "2", "3", "4", "2024-03-04 08:00:00", "app", ["North", "South"], 2)],
    "landing_file_summary": [("first.csv", 4, 4, 0, 3, MON, MON), ("second.csv", 3, 2, 1, 2, MON, TUE)],
    "datasource_share_per_region": [("North", "app", 1, 0.5), ("North", "web", 1, 0.5), ("South", "app", 1, 1.0), ("", "", 1, 1.0)],
    "datasource_activity_span": [("app", MON, MON, 1, 2, 2), ("web", MON, MON, 1, 1, 1), ("", TUE, TUE, 1, 1, 1)],
    "missing_trip_days": [(r, d) for r in ("North", "South") for d in days(1, 9)] + [("", d) for d in days(0, 8)],
    "region_coordinate_ranges": [
        ("North", 2, 1.0, 3.0, 2.0, 4.0, 1.0, 2.0, 3.0, 4.0),
        ("South", 1, 1.0, 3.0, 2.0, 4.0, 1.0, 2.0, 3.0, 4.0),
        ("", 1, 5.0, 5.0, 6.0, 6.0, 5.0, 6.0, 5.0, 6.0),
    ],
    "daily_trips_moving_avg": list(
        zip(days(0, 9), [3, 0, 0, 0, 0, 0, 0, 0, 1], [3.0, 1.5, 1.0, 0.75, 0.6, 0.5, 3 / 7, 0.0, 1 / 7], strict=True)
    ),
    "top_datasources_per_region": [("North", "app", 1, 1), ("North", "web", 1, 1), ("South", "app", 1, 1), ("", "", 1, 1)],
    "trip_delivery_history": [(3, 2, FIRST, SECOND)],
    "late_trip_impact": [(FIRST, 3, 0, None), (SECOND, 1, 0, None)],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "test-reports")
    files = [(FIRST_FILE, "first.csv", FIRST), (SECOND_FILE, "second.csv", SECOND)]
    for rows, name, day in files:
        landed = dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)
        landing_rows(spark, rows, name, landed).write.mode("append").parquet(table_path(path, "landing_trips"))
    mart = broken_mart(spark)
    for name, df in (("regions", mart.d_region), ("datasources", mart.d_datasource), ("dates", mart.d_date), ("trips", mart.f_trips)):
        df.write.parquet(table_path(path, f"mart_{name}"))
    return path


@pytest.mark.parametrize("report", EXPECTED)
def test_report(spark, folder, report):
    found = getattr(reports, report)(spark, folder).drop("landed_at", "first_landed_at")
    if report == "trip_delivery_history":
        found = found.drop("business_key")
    assert_same_rows(spark_rows(found), EXPECTED[report], report)


@pytest.mark.parametrize(
    "check,expected",
    [
        ("primary_key_check", [("mart_trips", 6, 2, 2)]),
        ("foreign_key_check", [("sk_region", 8, 1)]),
        (
            "duplicate_member_check",
            [("mart_regions", "Lisbon", [1, 2]), ("mart_regions", "", [3, 4]), ("mart_dates", "2024-03-05", [1, 3])],
        ),
        ("doubled_fact_check", [("b", [7, 9], 2)]),
        ("mart_member_fact_counts", [(1, "Lisbon ", 4, 3), (2, "Lisbon", 1, 1), (3, None, 1, 1), (8, None, 1, 1)]),
    ],
)
def test_mart_check(spark, folder, check, expected):
    assert_same_rows(spark_rows(getattr(mart_queries, check)(spark, folder)), expected, check)


def test_mart_facts(spark, folder):
    facts = sorted(trip_queries.mart_facts(spark, folder).collect(), key=lambda f: f.sk_business)
    assert [f.id for f in facts] == [1, 2, 3, 4]
    found = sorted((f.origin.x, f.destination.y, f.sk_region, f.sk_datasource, f.sk_date) for f in facts)
    # Members are numbered by name, the empty one first.
    assert found == [(1.0, 4.0, 2, 2, 1), (1.0, 4.0, 2, 3, 1), (1.0, 4.0, 3, 2, 1), (5.0, 6.0, 1, 1, 2)]
