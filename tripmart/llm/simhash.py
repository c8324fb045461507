"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits; documents whose fingerprints differ in at
most two of them are linked. To find the links without comparing all pairs,
each distinct fingerprint gets a table of its Hamming distances to fixed
reference fingerprints (pivots):

1. The references come in groups that differ only within one block of bits.
   Two linked fingerprints leave at least two blocks untouched, so for those
   two groups their distances rise and fall alike. Fingerprints that share this
   pattern for two groups are candidates; no link is lost.
2. By the triangle inequality, distances of linked fingerprints to any
   reference differ by two at most. Pairs with a larger difference are discarded.
3. The survivors are verified bit by bit.

Where many fingerprints share a pattern, as in large groups of near copies,
pairs would grow with the square of the group. There, every fingerprint is
listed under itself and its 64 neighbours at one bit, and those listed together
are linked: two fingerprints are within two bits exactly if they share such a
neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import connected_components
from tripmart.llm.words import in_blocks, split_words, utf8_texts
from tripmart.session import checkpointed

BITS = 64
MAX_DISTANCE = 2
HASH_SEED = 42

# Bits of each block, and the references that differ within it: the block's bits
# of these numbers, all other bits zero.
BLOCK_BITS = 16
REFERENCE_PATTERNS = (0x0000, 0x00FF, 0x0F0F, 0x3333, 0x5555, 0x7E81, 0x1D47, 0x64E2)

# Candidates per pattern up to which pairs are compared one by one.
MAX_COMPARED = 32

_BLOCK = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of a UTF-8 text, as an unsigned number.

    Letters A-Z count as lower case. Each run of ``shingle`` words is hashed; a
    bit of the fingerprint is set if it is set in over half of the hashes. A
    shorter text is one run. A text without words has fingerprint zero.
    """
    words = split_words(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle, len(words)) - 1
    total, counts = len(words) - last, np.zeros(BITS, np.int64)
    for at in range(0, total, _BLOCK):
        until = min(at + _BLOCK, total)
        spans = zip(starts[at:until].tolist(), ends[at + last : until + last].tolist(), strict=True)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, (joined[a:b] for a, b in spans), repeat(HASH_SEED)), np.dtype("<u8")
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``simhash`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, text_col):
            prints = np.array([simhash(text, shingle) for text in utf8_texts(batch.column(text_col))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(prints.view(np.int64))], names=[id_col, "simhash"]
            )

    schema = T.StructType([docs.select(id_col).schema[0], T.StructField("simhash", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``id_col``, ``simhash`` and
    ``component_id``, the smallest id in the document's group. A document
    without near copies is its own group. Null and empty texts have fingerprint
    zero and are linked like any others. Rows that share an id count as one
    document. Rows without an id keep a null ``component_id`` unless others
    with an id have the same text or a near copy of it.
    """
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    nodes = prints.groupBy("simhash").agg(F.min(id_col).alias("node"))
    roots = connected_components(links(nodes))
    members = nodes.join(roots, "node", "left").select("simhash", F.coalesce("root", "node").alias("component_id"))
    return prints.join(members, "simhash").select(id_col, "simhash", "component_id")


def links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` values whose distinct ``simhash`` values are within two bits.

    They connect the same nodes as all such pairs do, though not every pair is listed.
    """
    table = checkpointed(
        nodes.select("simhash", "node", _distances().alias("distances")).select(
            "*", F.explode(_shared_patterns(F.col("distances"))).alias("pattern")
        )
    )
    sizes = table.groupBy("pattern").agg(F.count("*").alias("size")).where("size > 1")
    candidates = checkpointed(table.join(sizes, "pattern"))

    few = candidates.where(F.col("size") <= MAX_COMPARED)
    one, other = few.alias("one"), few.alias("other")
    apart = F.zip_with("one.distances", "other.distances", lambda x, y: F.abs(x - y))
    compared = (
        one.join(other, F.col("one.pattern") == F.col("other.pattern"))
        .where("one.simhash < other.simhash")
        .where(F.array_max(apart) <= MAX_DISTANCE)
        .where(F.bit_count(F.col("one.simhash").bitwiseXOR(F.col("other.simhash"))) <= MAX_DISTANCE)
        .select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
    )

    many = candidates.where(F.col("size") > MAX_COMPARED).select("simhash", "node").distinct()
    neighbours = F.transform(
        F.sequence(F.lit(0), F.lit(BITS)),
        lambda bit: F.when(bit == BITS, F.col("simhash")).otherwise(
            F.col("simhash").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        ),
    )
    # At most 65 fingerprints have a given neighbour in common.
    listed = (
        many.select("node", F.explode(neighbours).alias("neighbour"))
        .groupBy("neighbour")
        .agg(F.collect_set("node").alias("nodes"))
        .where(F.size("nodes") > 1)
        .select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b"))
    )
    return compared.unionByName(listed)


def _distances() -> Column:
    """Hamming distances to all references, group by group."""
    return F.array(
        *(
            F.bit_count(F.col("simhash").bitwiseXOR(F.lit(_signed(pattern << shift)))).cast("tinyint")
            for shift in range(0, BITS, BLOCK_BITS)
            for pattern in REFERENCE_PATTERNS
        )
    )


def _shared_patterns(distances: Column) -> Column:
    """For each two groups, how the distances differ from that to the group's first reference."""
    size = len(REFERENCE_PATTERNS)

    def rises(group: int) -> list[Column]:
        first = distances[group * size]
        return [distances[group * size + k] - first for k in range(1, size)]

    pairs = combinations(range(BITS // BLOCK_BITS), 2)
    return F.array(*(F.xxhash64(F.lit(g * BITS + h), *rises(g), *rises(h)) for g, h in pairs))


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value
