import math

import numpy as np
from pyspark.sql import functions as F

from tripmart.functions import hours_between
from tripmart.operators import cluster
from tripmart.operators.cluster import kmeans_by_group
from tripmart.plans import approximate, reports
from tripmart.plans.trip_queries import landing_trips


def test_distinct_estimates_within_bounds(spark, sf_medium):
    est = {(r.region, r.date): r.trips_estimate for r in approximate.approx_distinct_trips_per_region_day(spark, sf_medium).collect()}
    exact = {(r.region, r.date): r.trips for r in reports.trips_per_region_day(spark, sf_medium).collect()}
    assert est.keys() == exact.keys()
    within = [abs(est[k] - n) <= (5 if n <= 100 else 0.05 * n) for k, n in exact.items()]
    assert all(abs(est[k] - n) <= 5 for k, n in exact.items() if n <= 100)
    assert sum(within) >= 0.95 * len(within)


def test_top_routes_against_brute_force(spark, sf_small):
    trips = landing_trips(spark, sf_small).select(
        "business_key", "origin_lon", "origin_lat", "destination_lon", "destination_lat"
    ).distinct().toPandas()
    cells = np.floor(trips[["origin_lon", "origin_lat", "destination_lon", "destination_lat"]] / 0.01).astype(int)
    counts = cells.value_counts()
    got = approximate.approx_top_routes(spark, sf_small, k=20).collect()
    assert len(got) == min(20, len(counts))
    kth = sorted(counts.values, reverse=True)[min(20, len(counts)) - 1]
    for r in got:
        assert counts[(r.origin_cell_x, r.origin_cell_y, r.destination_cell_x, r.destination_cell_y)] == r.trips_estimate
    present = {(r.origin_cell_x, r.origin_cell_y, r.destination_cell_x, r.destination_cell_y) for r in got}
    assert all(route in present for route, n in counts.items() if n > kth)


def test_lag_quantiles_rank_error(spark, sf_small):
    lags = (
        landing_trips(spark, sf_small)
        .select("datasource_member", hours_between(F.col("landed_at"), F.col("ts")).alias("lag"))
        .toPandas()
    )
    for r in approximate.approx_lag_quantiles(spark, sf_small).collect():
        values = np.sort(lags.loc[lags.datasource_member == r.datasource, "lag"].to_numpy())
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_sample_is_repeatable_and_sized(spark, sf_medium):
    first = approximate.sample_trips_per_region(spark, sf_medium, 0.05, seed=3)
    again = approximate.sample_trips_per_region(spark, sf_medium.rstrip("/") + "/", 0.05, seed=3)
    a = sorted(r.business_key for r in first.collect())
    assert a == sorted(r.business_key for r in again.collect())
    sizes = {r.region: r["count"] for r in first.groupBy("region").count().collect()}
    totals = {r.region: r.trips for r in reports.region_coordinate_ranges(spark, sf_medium).collect()}
    for region, n in totals.items():
        expected = n * 0.05
        assert abs(sizes.get(region, 0) - expected) <= 3 * math.sqrt(expected) + 1


def test_kmeans_reaches_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g, center in (("a", 0.0), ("b", 10.0)):
        for i in range(300):
            c = rng.integers(0, 3)
            rows.append((f"{g}{i}", g, float(center + 3 * c + rng.normal(0, 0.2)), float(rng.normal(0, 0.2))))
    points = spark.createDataFrame(rows, "id string, grp string, x double, y double")
    result = kmeans_by_group(points, "id", "grp", ["x", "y"], k=3, max_iterations=50)
    assert result.converged
    cent = result.centroids.toPandas()
    assigned = result.assignments.toPandas().merge(
        spark.createDataFrame(rows, "id string, grp string, x double, y double").toPandas(), on=["id", "grp"]
    )
    for (g, c), part in assigned.groupby(["grp", "cluster"]):
        row = cent[(cent.grp == g) & (cent.cluster == c)].iloc[0]
        assert math.isclose(row.x, part.x.mean(), abs_tol=1e-9) and row["size"] == len(part)
    for _, p in assigned.iterrows():
        own = cent[cent.grp == p.grp]
        d = (own.x - p.x) ** 2 + (own.y - p.y) ** 2
        assert own.iloc[int(np.argmin(d.to_numpy()))].cluster == p.cluster


def test_kmeans_leaves_settled_groups_out(spark, monkeypatch):
    """A group of two places settles at once; a spread one, packed into several blocks, goes on alone."""
    rng = np.random.default_rng(8)
    rows = [(f"a{i}", "a", float(i % 2)) for i in range(40)] + [(f"b{i}", "b", float(x)) for i, x in enumerate(rng.uniform(0, 9, 400))]
    groups = []
    moved = cluster._moved
    monkeypatch.setattr(cluster, "BLOCK_POINTS", 50)
    monkeypatch.setattr(
        cluster, "_moved", lambda blocks, state, *rest: groups.append({r.grp for r in state.collect()}) or moved(blocks, state, *rest)
    )
    result = kmeans_by_group(spark.createDataFrame(rows, "id string, grp string, x double"), "id", "grp", ["x"], k=4)
    assert result.converged and groups[0] == {"a", "b"} and groups[-1] == {"b"}
    assert sum(r["size"] for r in result.centroids.collect()) == len(rows)
