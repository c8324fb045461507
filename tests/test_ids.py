import hashlib

from pyspark.sql import functions as F

from tripmart.operators.ids import number_by_hex_key, number_rows, prefix_width


def _md5(i):
    return hashlib.md5(str(i).encode()).hexdigest()


def test_hex_key_ids_follow_key_order(spark):
    keys = [_md5(i) for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r.k: r.id for r in number_by_hex_key(df, "k", start=10, rows_per_bucket=20).collect()}
    expected = {k: 11 + i for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_prefix_width_grows_with_rows():
    assert prefix_width(10, 1_000_000) == 1
    assert prefix_width(10**9, 1_000_000) == 3


def test_number_rows_matches_sorted_order_for_any_partitioning(spark):
    names = ["b", "a", "", "Zed", "zed", "é", "é", "a b", "ab"]
    for parts in (1, 3, 8):
        df = spark.createDataFrame([(n,) for n in names], "name string").repartition(parts)
        got = {r.name: r.id for r in number_rows(df, ["name"]).collect()}
        # Spark orders strings by code points, like Python.
        assert got == {n: i + 1 for i, n in enumerate(sorted(names))}


def test_number_rows_start_offset(spark):
    df = spark.range(50).select(F.col("id").alias("v"))
    got = sorted((r.v, r.id) for r in number_rows(df, ["v"], start=100).collect())
    assert got == [(v, 101 + v) for v in range(50)]
