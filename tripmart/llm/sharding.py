"""Stable placement of documents on shards by a lookup table.

The table has a prime number of slots. Each shard prefers the slots in an order
of its own, and the shards take turns claiming the next free slot on their
lists. So all get equally many slots, give or take one, and when a shard comes or goes, few
slots of the others change hands. A document goes to the shard that owns the
slot of its id's hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A prime well over a hundred times the usual number of shards.
SLOTS = 65_537


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the index of the shard that owns it. ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must have distinct names, at least one and no more than slots")
    owners = [-1] * slots
    # A prime number of slots lets every step size visit all of them.
    places = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    steps = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    for turn in range(slots):
        shard = turn % len(shards)
        while owners[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        owners[places[shard]] = shard
    return owners


def with_shard(docs: DataFrame, shards: Sequence[str], key: str | Column = "doc_id", name: str = "shard") -> DataFrame:
    """Add the name of each row's shard, replacing any column ``name``.

    Equal keys share a shard, null keys too. No row moves: the table, whose size
    does not depend on the data, is sent to every task.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(slot_owners(shards))], "slot int, owner string"
    )
    placed = docs.drop(name).select(
        F.struct("*").alias("row"), F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int").alias("slot")
    )
    return placed.join(F.broadcast(table), "slot").select("row.*", F.col("owner").alias(name))
