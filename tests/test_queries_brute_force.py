"""Queries without SQL, checked against independent computations."""

import json

import duckdb

from tripmart.plans import approximate, reports, stream_queries
from tripmart.schemas import RAW_COLUMNS

READABLE = {str, type(None)}


def _python_reason(payload: bytes):
    try:
        value = json.loads(payload.decode("utf-8"))
    except (UnicodeDecodeError, json.JSONDecodeError):
        return "invalid_json"
    if not isinstance(value, dict):
        return "not_object"
    if any(k not in value for k in RAW_COLUMNS):
        return "missing_key"
    if any(type(value[k]) not in READABLE for k in RAW_COLUMNS):
        return "bad_value"
    return None


def test_stream_quarantine_matches_a_python_decoder(spark, sf_small):
    records = duckdb.sql(
        f"SELECT DISTINCT shard_id, sequence_number, data FROM '{sf_small}/trip_records.parquet'"
    ).fetchall()
    expected = {(s, n): r for s, n, d in records if (r := _python_reason(bytes(d))) is not None}
    got = {(r.shard_id, r.sequence_number): r.reason for r in stream_queries.stream_quarantine_records(spark, sf_small).collect()}
    assert got == expected


def test_clusters_partition_each_regions_trips(spark, sf_small):
    clusters = approximate.cluster_similar_trips(spark, sf_small, k=4).collect()
    per_region = {}
    for c in clusters:
        per_region[c.region] = per_region.get(c.region, 0) + c.trips
        assert 0 <= c.mean_start_hour < 24
    expected = {r.region: r.trips for r in reports.region_coordinate_ranges(spark, sf_small).collect()}
    assert per_region == expected
