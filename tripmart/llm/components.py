"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, ``a`` and ``b``. Returns
    ``node`` and ``root``, one row per node that has a link to another node.
    Links with a null end, and from a node to itself, say nothing and are
    ignored; an empty table gives an empty result.

    Alternates two steps until nothing moves: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Each
    component ends as a star around its smallest node, after a number of steps
    that grows with the logarithm of its size. No step holds a component in
    one task.
    """
    edges = checkpointed(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before = now
        edges = checkpointed(_link_smaller(_link_larger(edges)))


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    return (
        both.join(smallest, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(smallest, "node")
        .select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), "least")
        .withColumnRenamed("least", "root")
        .distinct()
    )
