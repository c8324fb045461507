"""Versions of the mart, and the index of its facts. All trips are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.helpers import BATCH_A, BATCH_B, landing_rows
from tripmart.operators.trips import accepted_trips, staged
from tripmart.plans import jobs
from tripmart.session import session_settings, work_dir
from tripmart.sources import mart_store
from tripmart.sources.key_index import LOOKUP_SETTINGS, MOST_KEYS, rows_with_keys


def _trips(spark, rows):
    return accepted_trips(staged(landing_rows(spark, rows)))


def _contents(spark, mart):
    return {name: sorted(map(str, df.collect())) for name, df in mart_store.read_mart(spark, mart).as_dict().items()}


def _uuid(number):
    digits = hashlib.md5(str(number).encode()).hexdigest()
    return "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]))


def _facts(spark, numbers):
    rows = [(n, (0.0, 0.0), (1.0, 1.0), 1, 1, 1, _uuid(n)) for n in numbers]
    return spark.createDataFrame(rows, mart_store.MART_TABLES["f_trips"])


def _scanned_rows(df):
    """Rows that the scans of an executed plan handed on."""

    def walk(plan):
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            return walk(plan.executedPlan())
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        own = plan.metrics().apply("numOutputRows").value() if "FileSourceScan" in plan.getClass().getSimpleName() else 0
        return own + sum(map(walk, children))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("table", [*mart_store.MART_TABLES, "check"])
def test_a_replacement_that_stops_leaves_the_old_mart_in_use(spark, monkeypatch, table):
    mart = work_dir(spark, "test-versions") + "/mart"
    jobs.load_replace(_trips(spark, BATCH_A), mart)
    before, write = _contents(spark, mart), mart_store._write

    def stop(df, version, name, mode):
        if name == table:
            raise InterruptedError
        write(df, version, name, mode)

    def fail(spark, version):
        raise InterruptedError

    monkeypatch.setattr(mart_store, "_write", stop)
    if table == "check":
        monkeypatch.setattr(jobs, "check_mart", fail)
    with pytest.raises(InterruptedError):
        jobs.load_replace(_trips(spark, BATCH_B), mart)
    assert _contents(spark, mart) == before
    monkeypatch.undo()
    jobs.load_replace(_trips(spark, BATCH_B), mart)
    assert _contents(spark, mart) != before
    stopped_before_writing = table == next(iter(mart_store.MART_TABLES))
    assert len(mart_store.old_versions(spark, mart)) == (1 if stopped_before_writing else 2)


def test_a_lookup_reads_only_row_groups_that_may_hold_its_keys(spark):
    mart = work_dir(spark, "test-index") + "/mart"
    mart_store.create_mart(spark, mart)
    mart_store.write_table(_facts(spark, range(60_000)).repartitionByRange(4, "sk_business"), mart, "f_trips", "append")
    facts = mart_store.read_mart_table(spark, mart, "f_trips")
    with session_settings(spark, LOOKUP_SETTINGS):
        unknown = rows_with_keys(facts, "sk_business", [_uuid(n) for n in range(100_000, 100_005)])
        assert (_scanned_rows(unknown), unknown.count()) == (0, 0)
        one = rows_with_keys(facts, "sk_business", [_uuid(77)])
        assert [r.id for r in one.collect()] == [77]
        assert _scanned_rows(one) <= 20_000
        many = rows_with_keys(facts, "sk_business", [_uuid(n) for n in range(59_000, 59_000 + MOST_KEYS)])
        assert many.count() == 1000
        assert rows_with_keys(facts, "sk_business", []).count() == 0
    assert mart_store.largest_fact_id(spark, mart) == 59_999


def test_merges_recognise_a_trip_under_a_wrong_date_and_after_compaction(spark):
    mart = work_dir(spark, "test-merge-index") + "/mart"
    jobs.load_replace(_trips(spark, BATCH_A), mart)
    current = mart_store.read_mart(spark, mart)
    wrong = current.f_trips.withColumn("sk_date", F.lit(None).cast("int"))
    mart_store.write_table(jobs.checkpointed(wrong), mart, "f_trips", "overwrite")
    assert jobs.load_merge(spark, _trips(spark, BATCH_A), mart).count() == 0
    assert jobs.load_merge(spark, _trips(spark, BATCH_B), mart).count() == 2
    before = _contents(spark, mart)
    jobs.compact(spark, mart)
    assert _contents(spark, mart) == before
    assert len(mart_store.read_mart_table(spark, mart, "f_trips").inputFiles()) == 1
    assert jobs.load_merge(spark, _trips(spark, BATCH_A + BATCH_B), mart).count() == 0


def test_a_merge_with_unfit_facts_fails_and_adds_none(spark, monkeypatch):
    mart = work_dir(spark, "test-merge-checks") + "/mart"
    jobs.load_replace(_trips(spark, BATCH_A), mart)
    before = _contents(spark, mart)["f_trips"]
    resolve, trips = jobs.star.resolve_keys, _trips(spark, BATCH_B)
    faults = {
        "repeat an id": lambda facts: facts.withColumn("id", F.lit(9)),
        "all keys": lambda facts: facts.where(F.col("region") != "Accra"),
        "of 2 new facts": lambda facts: facts.withColumn("sk_date", F.lit(None).cast("int")),
    }
    for message, fault in faults.items():
        monkeypatch.setattr(jobs.star, "resolve_keys", lambda *args, fault=fault: fault(resolve(*args)))
        with pytest.raises(jobs.LoadValidationError, match=message):
            jobs.load_merge(spark, trips, mart)
        assert _contents(spark, mart)["f_trips"] == before
    with pytest.raises(jobs.LoadValidationError, match="repeat an id"):
        jobs.check_new_facts(_facts(spark, [4, 5]), count=2, largest_id=4)
