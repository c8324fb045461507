"""K-means clustering within groups, as distributed Lloyd iterations.

Each group (a region) is clustered on its own, but no group is ever gathered
into one task. The points are packed once into blocks, each with the points of one
group. Every iteration is

1. assign: each block meets its group's centroids, and its points are added up by
   nearest centroid;
2. update: the new centroids are the means of these sums.

A group whose centroids stand still is done; later iterations leave its blocks out.

Initial centroids are chosen by hashing: points fall into ``k`` buckets per
group, and each bucket's point with the smallest second hash seeds a cluster.
That is deterministic for a seed, whatever the partitioning. The points and their blocks are
checkpointed once, and the centroids after every iteration, so lineage stays
short and a lost executor only recomputes one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import broadcast_if_small, checkpointed, session_settings

# Points in a block at most, and how many blocks a Python worker gets at once.
BLOCK_POINTS = 32_768
_BLOCK_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}

# Centroids that are sent whole to every task at most.
MOST_BROADCAST_CENTROIDS = 800_000

# Squared distance up to which a move is only the rounding of sums.
STILL = 1e-20


@dataclass
class KMeansResult:
    centroids: DataFrame  # group, cluster, features..., size
    assignments: DataFrame  # id, group, cluster
    iterations: int
    converged: bool


def _centroid_arrays(centroids: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """One row per group with an array of (cluster, features...) structs."""
    return centroids.groupBy(group).agg(
        F.collect_list(F.struct("cluster", *[F.col(f) for f in features])).alias("_centroids")
    )


def _nearest(features: Sequence[str]) -> Column:
    """The struct (distance, cluster) of the nearest centroid in ``_centroids``."""

    def distance(c: Column) -> Column:
        total = None
        for f in features:
            term = (F.col(f) - c[f]) * (F.col(f) - c[f])
            total = term if total is None else total + term
        return F.struct(total.alias("d"), c["cluster"].alias("cluster"))

    return F.array_min(F.transform(F.col("_centroids"), distance))


def assign(points: DataFrame, centroids: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """``points`` with the ``cluster`` of the nearest centroid of their group."""
    arrays = broadcast_if_small(_centroid_arrays(centroids, group, features), max_rows=100_000)
    return points.join(arrays, group).select(*points.columns, _nearest(features)["cluster"].alias("cluster"))


def _pack(group: str, features: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs points that are sorted by ``group`` into blocks: the values of each feature in turn, as doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({group: pa.array([name], kind), "points": [np.hstack(parts).tobytes()]})

        name, kind, parts, size = None, None, [], 0
        for batch in batches:
            names, kind = batch.column(group), batch.schema.field(group).type
            values = np.array([batch.column(f).to_numpy(zero_copy_only=False) for f in features], dtype=float)
            runs = pc.run_end_encode(names)
            start = 0
            for end, next_name in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
                if parts and (next_name != name or size >= BLOCK_POINTS):
                    yield block()
                    parts, size = [], 0
                name, size = next_name, size + end - start
                parts.append(values[:, start:end])
                start = end
        if parts:
            yield block()

    return run


def _block_sums(group: str, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each block and centroid: how many points are nearest to it, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"]).reshape(width, -1)
                places = np.array([c["place"] for c in row["_centroids"]], dtype=float)
                distance = np.zeros((len(places), points.shape[1]))
                for f in range(width):
                    distance += (points[f] - places[:, f, None]) ** 2
                nearest = np.where(np.isnan(distance), np.inf, distance).argmin(axis=0)
                sizes = np.bincount(nearest, minlength=len(places))
                sums = np.array([np.bincount(nearest, weights=values, minlength=len(places)) for values in points])
                for at in np.flatnonzero(sizes):
                    centroid = row["_centroids"][at]
                    found.append((row[group], centroid["cluster"], centroid["place"], int(sizes[at]), sums[:, at].tolist()))
            columns = list(zip(*found, strict=True)) if found else [[]] * 5
            kinds = [batch.schema.field(group).type, pa.int32(), pa.list_(pa.float64()), pa.int64(), pa.list_(pa.float64())]
            names = [group, "cluster", "place", "size", "sums"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def _by_group(centroids: DataFrame, group: str) -> DataFrame:
    """One row per group: its centroids in cluster order, and the farthest that one has moved."""
    ordered = F.array_sort(F.collect_list(F.struct("cluster", "place")))
    return centroids.groupBy(group).agg(ordered.alias("_centroids"), F.max("shift").alias("_shift"))


def _moved(blocks: DataFrame, state: DataFrame, group: str, width: int) -> DataFrame:
    """The centroids after one iteration over ``blocks``: ``cluster``, ``place`` and the squared ``shift`` of each."""
    kind = blocks.schema[group].dataType.simpleString()
    schema = f"`{group}` {kind}, cluster int, place array<double>, size bigint, sums array<double>"
    sums = blocks.join(state, group).select(group, "points", "_centroids").mapInArrow(_block_sums(group, width), schema)
    total = sums.groupBy(group, "cluster").agg(
        F.any_value("place").alias("old"), *[(F.sum(F.col("sums")[f]) / F.sum("size")).alias(f"_{f}") for f in range(width)]
    )
    shift = sum(((F.col(f"_{f}") - F.col("old")[f]) ** 2 for f in range(width)), F.lit(0.0))
    return total.select(group, "cluster", F.array(*[f"_{f}" for f in range(width)]).alias("place"), shift.alias("shift"))


def kmeans_by_group(
    points: DataFrame,
    id_col: str,
    group: str,
    features: Sequence[str],
    k: int = 8,
    max_iterations: int = 200,
    tolerance: float = 1e-8,
    seed: int = 7,
) -> KMeansResult:
    """Cluster ``points`` (one row per ``id_col``) into up to ``k`` clusters per ``group``.

    Stops when no centroid moves by more than ``tolerance`` (squared
    distance) or after ``max_iterations``.
    """
    features = list(features)
    pts = checkpointed(points.select(id_col, group, *features))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(k)).cast("int")
    rank = F.xxhash64(F.lit(seed + 1), F.col(id_col))
    seeds = pts.groupBy(group, bucket.alias("cluster")).agg(
        F.min_by(F.struct(*[F.col(f) for f in features]), rank).alias("_seed")
    )
    place = F.array(*[F.col("_seed")[f].cast("double") for f in features])
    state = checkpointed(_by_group(seeds.select(group, "cluster", place.alias("place"), F.lit(float("inf")).alias("shift")), group))
    few = state.count() * k <= MOST_BROADCAST_CENTROIDS
    near = pts.where(F.col(group).isNotNull()).repartitionByRange(group, rank).sortWithinPartitions(group)
    packed = T.StructType([pts.schema[group], T.StructField("points", T.BinaryType())])
    blocks = checkpointed(near.select(group, *features).mapInArrow(_pack(group, features), packed))
    iterations, converged = 0, False
    with session_settings(pts.sparkSession, _BLOCK_SETTINGS):
        while iterations < max_iterations and not converged:
            iterations += 1
            moving = state.where(F.col("_shift") > STILL)
            updated = _moved(blocks, F.broadcast(moving) if few else moving, group, len(features))
            still = state.where(F.col("_shift") <= STILL).select(group, F.inline("_centroids"), F.col("_shift").alias("shift"))
            state = checkpointed(_by_group(updated.unionByName(still), group))
            farthest = state.agg(F.max("_shift")).first()[0]
            converged = farthest is None or farthest <= tolerance
    centroids = state.select(group, F.explode("_centroids").alias("_c")).select(
        group, "_c.cluster", *[F.col("_c.place")[at].alias(f) for at, f in enumerate(features)]
    )
    assigned = assign(pts, centroids, group, features).select(id_col, group, "cluster")
    sizes = assigned.groupBy(group, "cluster").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return KMeansResult(centroids.join(sizes, [group, "cluster"]), assigned, iterations, converged)
