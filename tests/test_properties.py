import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.operators.ids import number_by_hex_key
from tripmart.operators.trips import accepted_trips, rejected, staged
from tests.helpers import landing_rows

# Made-up field values: plain, padded, tokens, and malformed points and times.
names = st.sampled_from(["Lisbon", " Lisbon", "lisbon", "NA", "", "Città", "Città", "x" * 51, "007"])
numbers = st.sampled_from(["1.5", "1.50", "-2", "2.5e-3", ".5", "7.", "1,5", "."])
points = st.one_of(
    st.builds(lambda x, y: f"POINT ({x} {y})", numbers, numbers),
    st.builds(lambda x, y: f"point({x}  {y}) ", numbers, numbers),
    st.sampled_from(["POINT EMPTY", "POINT Z (1 2 3)", "LINESTRING (1 2, 3 4)", "null", ""]),
)
times = st.sampled_from(
    ["2024-03-05 07:08:09", "2024-02-29 23:59:59", "2024-02-30 01:00:00", "2024-03-05T07:08:09", "2024-03-05", "junk"]
)
rows = st.lists(st.tuples(names, points, points, times, names), min_size=1, max_size=12)

POINT = re.compile(r"(?i)^\s*POINT\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)\s*$")
TOKENS = {"", "NA", "null"}


def _expected_md5(region, o, d, t, ds):
    ox, oy = POINT.match(o).groups()
    dx, dy = POINT.match(d).groups()
    date, clock = t.split(" ")
    y, m, day = (int(p) for p in date.split("-"))
    parts = [region, f"{ox} {oy}", f"{dx} {dy}", t, ds, date, str(y), str(m), str(day), str(int(clock[:2])), ox, oy, dx, dy]
    return hashlib.md5("".join(p for p in parts if p is not None).encode()).hexdigest()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_rows_split_and_fingerprints(spark, data):
    df = staged(landing_rows(spark, data))
    ok = accepted_trips(df).select("region", "origin_coord", "destination_coord", "datetime", "datasource", "md5").collect()
    bad = rejected(df).count()
    assert len(ok) + bad == len(data)
    for r in ok:
        assert r.md5 == _expected_md5(r.region, r.origin_coord, r.destination_coord, r.datetime, r.datasource)
        assert r.region not in TOKENS and r.datasource not in TOKENS


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(0, 10_000), min_size=1, max_size=200), st.integers(1, 9))
def test_ids_do_not_depend_on_partitioning(spark, values, parts):
    keys = [hashlib.md5(str(v).encode()).hexdigest() for v in values]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r.k: r.id for r in number_by_hex_key(df, "k", rows_per_bucket=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
