"""Inputs that real deliveries bring: split tables, broken lines, colliding keys. All values are made up."""

import datetime as dt
import os
import tempfile

import pytest

from tests.helpers import  landing_rows
from tripmart.operators import star
from tripmart.operators.trips import accepted_trips, staged
from tripmart.plans import jobs, stream_queries
from tripmart.schemas import RAW_COLUMNS
from tripmart.session import work_dir
from tripmart.sources.landing_files import read_landing_csv
from tripmart.sources.records import decode_records
from tripmart.sources.uploaded_files import parse_file
from tripmart.streaming.sources import landing_csv_stream

HEADER = ",".join(RAW_COLUMNS) + "\n"


@pytest.mark.parametrize("query", ["consume_trip_records", "publish_trip_records", "stream_landing_to_mart"])
def test_streams_read_tables_stored_as_part_files(spark, sf_small, query):
    folder = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    for name in ("landing_trips", "trip_records"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    one, parts = (sorted(map(str, getattr(stream_queries, query)(spark, f).collect())) for f in (sf_small, folder))
    assert one and one == parts


def test_batch_and_stream_keep_short_and_long_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as file:
        file.write(HEADER + '"Say ""Q"", x",o,d,t,"two\nlines"\nshort,o\nlong,o,d,t,s,extra\n')
    batch = read_landing_csv(spark, folder)
    out = work_dir(spark, "csv-stream")
    landing_csv_stream(spark, folder).writeStream.option("checkpointLocation", f"{out}/state").trigger(
        availableNow=True
    ).start(f"{out}/rows", format="parquet").awaitTermination()
    for rows in (batch, spark.read.parquet(f"{out}/rows")):
        good = rows.where("malformed is null").select(*RAW_COLUMNS).collect()
        assert [tuple(r) for r in good] == [('Say "Q", x', "o", "d", "t", "two\nlines")]
        assert {r.malformed.strip() for r in rows.where("malformed is not null").collect()} == {"short,o", "long,o,d,t,s,extra"}
    with pytest.raises(jobs.RejectedRowsError):
        jobs.ingest(batch, f"{out}/staging")
    jobs.ingest(batch, f"{out}/staging", malformed_zone=f"{out}/malformed")
    assert spark.read.parquet(f"{out}/staging").count() == 1 and spark.read.parquet(f"{out}/malformed").count() == 2


def test_uploaded_files_are_parsed_in_line_order():
    text = "﻿" + HEADER.strip() + '\r\n\r\na,b,c,d,"e\nf"\r\nx,y\r\n1,2,3,4,5,6\r\n"q""r",,,,'
    assert list(parse_file(text.encode())) == [
        (1, ["a", "b", "c", "d", "e\nf"], None, None),
        (2, None, "too_few_fields", "x,y\r"),
        (3, None, "too_many_fields", "1,2,3,4,5,6\r"),
        (4, ['q"r', "", "", "", ""], None, None),
    ]
    assert [r[:3] for r in parse_file(b"")] == [r[:3] for r in parse_file(b"a,b\n1,2\n")] == [(0, None, "bad_header")]
    assert list(parse_file(HEADER.encode())) == []


def test_carriage_returns_inside_values_stay():
    text = HEADER + 'a\rb,c,"d\r",e,f\r\r\n\r\n1,2,3,4,5\r\n\r,x\n"a"b"c,"",,"d""e",f'
    assert list(parse_file(text.encode())) == [
        (1, ["a\rb", "c", "d\r", "e", "f\r"], None, None),
        (2, ["1", "2", "3", "4", "5"], None, None),
        (3, None, "too_few_fields", "\r,x"),
        (4, ['ab"c', "", "", 'd"e', "f"], None, None),
    ]


def test_text_after_a_record_makes_it_invalid(spark):
    good = '{"region":"a","origin_coord":"","destination_coord":null,"datetime":"t","datasource":"s"}'
    texts = [good, f" {good}\n", good + " junk", good + good, good + "," + good, good + "]", "[1]"]
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "i int, data binary")
    reasons = [r.reason for r in decode_records(df).orderBy("i").collect()]
    assert reasons == [None, None, "invalid_json", "invalid_json", "invalid_json", "invalid_json", "not_object"]


def test_trips_that_share_a_key_give_one_fact(spark):
    when = ("2024-03-05 07:08:09", "app")
    rows = [("R", "POINT (1 2)", "POINT (34 5)", *when), ("R", "POINT (1 23)", "POINT (4 5)", *when)]
    trips = accepted_trips(staged(landing_rows(spark, rows)))
    assert trips.select("business_key").distinct().count() == 1
    fact = star.staging_rows(trips).collect()
    assert [(f.origin_coord_y, f.destination_coord_x) for f in fact] == [(2.0, 34.0)]
