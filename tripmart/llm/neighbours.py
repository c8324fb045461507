"""Approximate nearest neighbours over many machines.

The distinct vectors are dealt to shards of bounded size, each with a graph of
its own (see ``graph_index``). Every query searches every shard, and the
nearest of all shards' finds are its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.graph_index import BEAM, build_graph, scaled, search_graph, usual_exponent
from tripmart.session import checkpointed

SHARD_VECTORS = 8_192
QUERIES_AT_ONCE = 16_384

INDEX = "size int, shard int, vector array<double>, ids array<bigint>, edges array<int>"


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of all rows that can be searched.

    Left out are rows whose id or vector is null, and vectors that are empty,
    zero, or hold a null or a number that is not finite.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.when(finite, vector).alias("vector"))
        .where(F.exists("vector", lambda x: x != 0))
    )


def build_index(vectors: DataFrame, k: int = 10, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Index rows of all ``vectors`` (see ``usable_vectors``): one per distinct vector.

    A vector that many rows share keeps its ``k + 1`` smallest ids: no query can
    have others among its ``k`` nearest. Vectors of different sizes are not compared.
    """
    fewest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids")
    shared = (
        vectors.select("vector", F.array("id").alias("ids"), F.spark_partition_id().alias("part"))
        # Within each part first, so that a very common vector is not gathered whole.
        .groupBy("vector", "part")
        .agg(fewest)
        .groupBy("vector")
        .agg(fewest)
        .withColumn("size", F.size("vector"))
    )
    shared = checkpointed(shared)
    shards = shared.count() // shard_vectors + 1
    dealt = shared.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        # The order of rows may differ if a task is repeated.
        rows = rows.sort_values("ids", key=lambda ids: ids.str[0]).reset_index(drop=True)
        vectors = np.stack(rows["vector"])
        edges = build_graph(scaled(vectors, usual_exponent(vectors)))
        return rows.assign(edges=list(edges.astype(np.int32)))[["size", "shard", "vector", "ids", "edges"]]

    return dealt.groupBy("size", "shard").applyInPandas(build, INDEX)


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query, itself left out.

    ``queries`` are rows as from ``usable_vectors``, each id once. Returns ``query_id``, ``rank``
    from 1, ``id`` and ``distance`` (Euclidean, of the vectors as given); ties go
    to the smaller id. A query gets fewer rows if fewer vectors exist.
    """
    shards = index.select(F.col("size").alias("of"), "shard").distinct()
    blocks = queries.count() // QUERIES_AT_ONCE + 1
    asked = queries.select(
        F.col("id").alias("query_id"),
        F.col("vector").alias("query"),
        F.size("vector").alias("size"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
    )
    # Every shard sees all queries of its vectors' size, one block after another.
    per_size = F.broadcast(shards.groupBy("of").agg(F.collect_list("shard").alias("shards")))
    asked = asked.join(per_size, F.col("size") == F.col("of")).select(
        "query_id", "query", "size", "block", F.explode("shards").alias("shard")
    )
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = list(_search_shard(rows, asked, k, beam)) if len(rows) and len(asked) else []
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "distance": []})

    found = offered.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, id long, distance double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.select("query_id", rank.alias("rank"), "id", "distance").where(F.col("rank") <= k)


def _search_shard(rows: pd.DataFrame, asked: pd.DataFrame, k: int, beam: int) -> Iterator[pd.DataFrame]:
    # Edges are row numbers in this order.
    rows = rows.sort_values("ids", key=lambda ids: ids.str[0]).reset_index(drop=True)
    exact = np.stack(rows["vector"])
    exponent = usual_exponent(exact)
    padded = np.vstack([scaled(exact, exponent), np.full((1, exact.shape[1]), 1e15)])
    edges = np.vstack([np.stack(rows["edges"]), np.full((1, len(rows["edges"][0])), len(rows))])
    for at in range(0, len(asked), 256):
        part = asked.iloc[at : at + 256]
        queries = np.stack(part["query"])
        near, _ = search_graph(padded, edges, 0, scaled(queries, exponent), beam)
        for query_id, query, found in zip(part["query_id"], queries, near, strict=True):
            found = found[found < len(rows)]
            distances = _lengths(exact[found] - query)
            ids = [rows["ids"][row] for row in found]
            hits = pd.DataFrame({"id": np.concatenate(ids), "distance": np.repeat(distances, list(map(len, ids)))})
            hits = hits[hits["id"] != query_id].sort_values(["distance", "id"]).head(k)
            yield hits.assign(query_id=query_id)[["query_id", "id", "distance"]]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, also of vectors whose squares are out of range."""
    exponents = np.frexp(np.abs(vectors).max(axis=1))[1]
    return np.ldexp(np.sqrt((np.ldexp(vectors, -exponents[:, None]) ** 2).sum(axis=1)), exponents)
