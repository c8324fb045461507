import datetime as dt

from pyspark.sql import functions as F

from tripmart.functions import business_key, member_name, name_too_long, null_tokens_to_null, parse_datetime
from tripmart.functions.points import point_text_parts
from tripmart.operators.trips import accepted_trips, staged
from tests.helpers import landing_rows


def test_golden_fingerprint(spark):
    trips = accepted_trips(
        staged(landing_rows(spark, [("Lisbon", "POINT (-9.15 38.72)", "POINT (-9.10 38.75)", "2024-03-05 07:08:09", "app")]))
    )
    row = trips.select("md5", "business_key").first()
    assert row.md5 == "ed83662e330e0923e6072ca495589acd"
    assert row.business_key == "ed83662e-330e-0923-e607-2ca495589acd"


def test_point_parsing_edge_cases(spark):
    cases = {
        "POINT (-1.5 -2.5)": ("-1.5", "-2.5"),
        "POINT (1 2)": ("1", "2"),
        "POINT (1.5  2.5)": ("1.5", "2.5"),
        "POINT (1.5 2.5e-3)": ("1.5", "2.5e-3"),
        "point(1.50 +.5)": ("1.50", "+.5"),
        "  POINT ( 7. 8 )  ": ("7.", "8"),
        "POINT Z (1.5 2.5 3.5)": (None, None),
        "LINESTRING (1.5 2.5, 3.5 4.5)": (None, None),
        "POINT (. .)": (None, None),
        "POINT EMPTY": (None, None),
        "POINT (1,5 2)": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    x, y = point_text_parts(F.col("c"))
    got = {r.c: (r.x, r.y) for r in df.select("c", x.alias("x"), y.alias("y")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] == (None, None)
    values = df.select(x.try_cast("double").alias("v")).where(F.col("c") == "POINT (1.5 2.5e-3)").first()
    assert values.v == 1.5


def test_datetime_validation(spark):
    cases = {
        "2024-03-05 07:08:09": dt.datetime(2024, 3, 5, 7, 8, 9),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-05T07:08:09": None,
        "2024-03-05": None,
        "2024-02-30 01:00:00": None,
        "2023-02-29 01:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-03-05 07:08:09.123": None,
        " 2024-03-05 07:08:09": None,
        "junk": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.ts for r in df.select("d", parse_datetime(F.col("d")).alias("ts")).collect()}
    assert got == cases


def test_null_tokens_and_member_names(spark):
    df = spark.createDataFrame([("NA",), ("na",), (" NA",), ("",), ("null",), ("  Lisbon ",), (None,)], "v string")
    rows = df.select(
        "v",
        null_tokens_to_null(F.col("v")).alias("n"),
        member_name(null_tokens_to_null(F.col("v"))).alias("m"),
    ).collect()
    got = {r.v: (r.n, r.m) for r in rows}
    assert got["NA"] == (None, "")
    assert got["na"] == ("na", "na")
    assert got[" NA"] == (" NA", "NA")
    assert got[""] == (None, "")
    assert got["null"] == (None, "")
    assert got["  Lisbon "] == ("  Lisbon ", "Lisbon")
    assert got[None] == (None, "")


def test_name_length_counts_trimmed_characters(spark):
    df = spark.createDataFrame([("x" * 50,), (" " + "x" * 50 + " ",), ("x" * 51,), (None,)], "v string")
    flags = [r[0] for r in df.select(name_too_long(F.col("v"))).collect()]
    assert flags == [False, False, True, False]


def test_business_key_groups(spark):
    df = spark.createDataFrame([("0123456789abcdef0123456789abcdef",)], "m string")
    assert df.select(business_key(F.col("m"))).first()[0] == "01234567-89ab-cdef-0123-456789abcdef"
