import datetime as dt
import threading

import pytest

from tripmart.operators.trips import accepted_trips, staged
from tripmart.plans import jobs
from tripmart.plans.jobs import RejectedRowsError, Zones
from tripmart.session import work_dir
from tripmart.sources import mart_store
from tests.helpers import BATCH_A, BATCH_B, UTC, landing_rows


def _trips(spark, rows):
    return accepted_trips(staged(landing_rows(spark, rows)))


def _members(spark, mart):
    m = mart_store.read_mart(spark, mart)
    return (
        {r.region_name: r.id for r in m.d_region.collect()},
        m.d_datasource.count(),
        m.d_date.count(),
        m.f_trips.count(),
    )


def test_replace_then_merge_and_replace(spark):
    mart = work_dir(spark, "test-mart") + "/mart"
    jobs.load_replace(_trips(spark, BATCH_A), mart)
    assert _members(spark, mart) == ({"Lisbon": 1, "Quito": 2}, 2, 2, 3)
    jobs.load_merge(spark, _trips(spark, BATCH_A), mart)
    assert _members(spark, mart) == ({"Lisbon": 1, "Quito": 2}, 2, 2, 3)
    added = jobs.load_merge(spark, _trips(spark, BATCH_B), mart)
    assert added.count() == 2
    assert _members(spark, mart) == ({"Lisbon": 1, "Quito": 2, "Accra": 3}, 3, 3, 5)
    ids = [r.id for r in mart_store.read_mart_table(spark, mart, "f_trips").collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5]
    jobs.load_replace(_trips(spark, BATCH_B), mart)
    assert _members(spark, mart) == ({"Accra": 1, "Lisbon": 2, "Quito": 3}, 2, 2, 3)


def test_merge_matches_trimmed_twins_with_smallest_id(spark):
    mart = work_dir(spark, "test-twins") + "/mart"
    existing = mart_store.MartTables(
        d_region=spark.createDataFrame([(7, "Lisbon "), (3, "Lisbon"), (9, "lisbon")], "id INT, region_name STRING"),
        d_datasource=spark.createDataFrame([(1, "app")], "id INT, datasource STRING"),
        d_date=spark.createDataFrame([(5, dt.date(2024, 3, 5), 2024, 3, 5)], mart_store.MART_TABLES["d_date"]),
        f_trips_staging=spark.createDataFrame([], mart_store.MART_TABLES["f_trips_staging"]),
        f_trips=spark.createDataFrame([], mart_store.MART_TABLES["f_trips"]),
    )
    mart_store.replace_mart(existing, mart)
    added = jobs.load_merge(spark, _trips(spark, BATCH_A[:1]), mart)
    row = added.first()
    assert (row.sk_region, row.sk_datasource, row.sk_date, row.id) == (3, 1, 5, 1)


def test_rebuild_is_independent_of_file_split(spark):
    all_rows = BATCH_A + BATCH_B
    split = landing_rows(spark, BATCH_A, "landing/a.csv", dt.datetime(2024, 3, 1, tzinfo=UTC)).unionByName(
        landing_rows(spark, BATCH_B, "landing/b.csv", dt.datetime(2024, 3, 9, tzinfo=UTC))
    )
    one = landing_rows(spark, all_rows)
    results = []
    for landing in (split, one):
        zone = Zones.under(work_dir(spark, "test-rebuild"))
        jobs.rebuild(spark, landing, zone)
        results.append(sorted(map(tuple, mart_store.read_mart_table(spark, zone.mart, "f_trips").collect())))
    assert results[0] == results[1]
    assert len(results[0]) == 5


def test_mart_tables_can_be_queried_by_name(spark):
    mart = work_dir(spark, "test-catalog") + "/mart"
    jobs.load_replace(_trips(spark, BATCH_A), mart)
    names = mart_store.register_catalog(spark, mart, "trip_catalog_test")
    assert names[-1] == "trip_catalog_test.f_trips"
    rows = spark.sql(
        "SELECT r.region_name, count(*) AS n FROM trip_catalog_test.f_trips f "
        "JOIN trip_catalog_test.d_region r ON r.id = f.sk_region GROUP BY r.region_name"
    ).collect()
    assert {r.region_name: r.n for r in rows} == {"Lisbon": 2, "Quito": 1}
