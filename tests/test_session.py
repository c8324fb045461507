import pytest
from pyspark.sql import functions as F

from tripmart.session import broadcast_if_small


def _joins(spark, lookup):
    plan = spark.range(10).withColumnRenamed("id", "key").join(lookup, "key")._jdf.queryExecution().toString()
    return "broadcast" if "strategy=broadcast" in plan else "any"


@pytest.mark.parametrize("wide", ["repeat('é', 500)", "array_repeat('word', 200)", "struct(repeat('x', 1000) AS text)"])
def test_lookup_tables_are_broadcast_by_rows_and_bytes(spark, wide):
    keys = spark.range(100).select(F.col("id").alias("key"))
    lookup = keys.select("key", F.expr(wide).alias("a.wide value"))
    assert _joins(spark, broadcast_if_small(lookup)) == "broadcast"
    assert _joins(spark, broadcast_if_small(lookup, max_bytes=90_000)) == "any"
    assert _joins(spark, broadcast_if_small(keys, max_bytes=90_000)) == "broadcast"
    assert _joins(spark, broadcast_if_small(keys, max_rows=99)) == "any"
    assert _joins(spark, broadcast_if_small(lookup.where("key < 0"), max_bytes=0)) == "broadcast"
