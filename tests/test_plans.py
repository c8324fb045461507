"""Physical plans: built-in expressions only, partition filters, broadcast dimensions."""

from tripmart.operators import star
from tripmart.operators.trips import accepted_trips
from tripmart.plans import reports, trip_queries
from tests.helpers import BATCH_A, landing_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_pipeline_has_no_python_udf(spark, sf_small):
    for df in (trip_queries.trip_fingerprint(spark, sf_small), reports.trips_per_region_day(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(reports.trips_per_region_day(spark, sf_small))
    assert "ReadSchema: struct<region:string,origin_coord:string,destination_coord:string,datetime:string,datasource:string>" in plan
    assert "landed_at" not in plan.split("ReadSchema")[1].split(">")[0]


def test_dimension_joins_are_broadcast(spark):
    trips = accepted_trips(landing_rows(spark, BATCH_A))
    d_region = spark.createDataFrame([(1, "Lisbon"), (2, "Quito")], "id INT, region_name STRING")
    d_source = spark.createDataFrame([(1, "app"), (2, "fleet")], "id INT, datasource STRING")
    d_date = spark.createDataFrame([], "id INT, date DATE, year INT, month INT, day INT")
    lookups = star.lookups_from_dimensions(d_region, d_source, d_date)
    plan = _plan(star.resolve_keys(star.staging_rows(trips), lookups))
    assert plan.count("BroadcastHashJoin") == 3


def test_fact_ids_are_numbered_per_bucket(spark, sf_small):
    plan = _plan(trip_queries.fact_staging(spark, sf_small))
    # Fact rows are spread by key prefix; only the per-bucket count table
    # (one row per bucket) is ordered in one partition.
    assert "hashpartitioning(_bucket" in plan
    assert plan.count("SinglePartition") <= 1


def test_trip_dedup_combines_before_the_shuffle(spark, sf_small):
    plan = _plan(reports.trips_per_region_day(spark, sf_small))
    first_exchange = plan.rfind("Exchange hashpartitioning")
    # Below the first exchange over trip keys sits a partial aggregate, so
    # repeated rows collapse inside each map task.
    assert "HashAggregate" in plan[first_exchange:]


def test_preview_parses_each_row_once_and_survives_repeats(spark, tmp_path, monkeypatch):
    """Made-up trips, each repeated so often that the first selection holds fewer than are wanted."""
    trips = [("Lisbon", "POINT (-9.15 38.72)", "POINT (-9.10 38.75)", f"2024-03-05 07:08:{second:02}", "app") for second in range(9)]
    landing_rows(spark, trips * 60).write.parquet(f"{tmp_path}/landing_trips.parquet")
    keys = sorted(row.business_key for row in trip_queries.landing_trips(spark, str(tmp_path)).select("business_key").distinct().collect())
    plans = []
    kept = trip_queries.checkpointed
    monkeypatch.setattr(trip_queries, "checkpointed", lambda df: plans.append(_plan(df)) or kept(df))
    for n in (1, 5, 20):
        assert [row.business_key for row in trip_queries.preview_trips(spark, str(tmp_path), n).collect()] == keys[:n]
    # A condition on the key would parse and hash each row many times over.
    assert not any("md5" in line for plan in plans for line in plan.splitlines() if "Filter" in line)
