"""Repairing, rolling back and publishing a mart; retried files and shareable rides. All rows are made up."""

import datetime as dt
import itertools
import random
from dataclasses import replace

import pytest

from tests.helpers import  UTC
from tripmart.plans import delivery_reports, pooling
from tripmart.schemas import MART_TABLES, RAW_COLUMNS

LATER = dt.datetime(2024, 4, 2, 12, tzinfo=UTC)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_retried_files_are_compared_line_by_line(spark):
    head = ",".join(RAW_COLUMNS) + "\n"
    texts = {
        "a.csv": head + "r,o,d,t,s\nr,o,d,t,s\nx,y\nr,o,d,t,\nlast,o,d,t,s\n",
        "a_retry1.csv": "﻿" + head + '"r",o,d,t,s\r\n\r\nR,o,d,T,s\r\nr,o,d,t,s\r\nr,o,d,t,NA\r\n',
        "b.csv": head,
        "b_retry1.csv": head + "r,o,d,t,s\n",
        "b_retry1_retry1.csv": head + "r,o,d,t,s,u\n",
        "alone_retry1.csv": head + "r,o,d,t,s\n",
    }
    files = [(name, LATER, bytearray(text.encode())) for name, text in texts.items()]
    df = spark.createDataFrame(files, "source_file string, landed_at timestamp, content binary")
    assert sorted(tuple(r) for r in delivery_reports.changed_lines(df).collect()) == [
        ("a.csv", 2, "changed", ["region", "datetime"]),
        ("a.csv", 3, "changed", RAW_COLUMNS),
        ("a.csv", 5, "removed", None),
        ("b.csv", 1, "added", None),
        ("b_retry1.csv", 1, "changed", RAW_COLUMNS),
    ]


def test_shareable_rides_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    rides = {
        (draw.choice("ab"), *(round(draw.choice([-0.02, 0.0, 0.02, 0.04, draw.uniform(-0.05, 0.05)]), 3) for _ in range(4)),
         draw.choice([0, 900, 1800, draw.randrange(-2000, 4000)]))
        for _ in range(400)
    }
    expected = dict.fromkeys(rides, 0)
    for a, b in itertools.permutations(rides, 2):
        near = all(abs(x - y) <= 0.02 for x, y in zip(a[1:5], b[1:5], strict=True))
        expected[a] += a[0] == b[0] and near and abs(a[5] - b[5]) <= 900
    columns = ["region", *pooling.PLACES, "start"]
    found = pooling.shareable_rides(spark.createDataFrame(sorted(rides), columns), 0.02, 15).collect()
    assert {tuple(r)[:6]: r.partners for r in found} == {ride: n for ride, n in expected.items() if n}
