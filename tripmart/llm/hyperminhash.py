"""Near-duplicate documents by the shares of word shingles they have in common.

Two documents are linked if the sets of their shingles overlap by a given
percentage of their union. The links are found in these steps:

1. Every set gets a HyperMinHash sketch: its shingle hashes are dealt into
   buckets, and each bucket keeps the smallest one as 16 bits, its number of
   leading zeros and the first ten bits after them.
2. Sketches are cut into bands. Sets with an equal band belong to one family. A
   pair at 80 % misses all bands in fewer than one of 10**8 cases.
3. Each set is compared with the centre of its family, the text copied most.
4. Two sets that are linked although one of them is not linked to the centre
   must differ from the centre in the same shingles. So the remaining candidates
   are those with a common difference, and never all pairs of a family.
5. A candidate pair passes if the share of equal registers, corrected for those
   equal by chance, may belong to a link, and then if the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart.llm.components import connected_components
from tripmart.llm.words import in_blocks, split_words, utf8_texts, window_hashes, word_hashes
from tripmart.session import checkpointed

BANDS = 48
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
REGISTER_BYTES = 2
MANTISSA_BITS = 10

# Odd multiplier of the shingles' hashes.
MULTIPLIER = 0x9E3779B97F4A7C15

# An estimate is trusted to lie within so many standard deviations of the truth.
DEVIATIONS = 6

_EMPTY = np.iinfo(np.uint64).max


def near_duplicates(
    docs: DataFrame, shingle: int = 4, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that share at least ``percent`` of their shingles, directly or through others.

    Returns one row per input row: ``id_col``, ``n_shingles`` (distinct runs of
    ``shingle`` words, letters A-Z as lower case; a shorter text is one run) and
    ``component_id``, the smallest id in the document's group. Texts without
    words have no shingles and are their own group. Rows without an id have a
    null ``component_id`` unless others of their group have one. Rows that share
    an id are judged by their own texts. An empty table gives an empty result.

    Copies of one text count once in all comparisons. Where copies or a family
    make up much of the corpus, adaptive execution splits the joins.
    """
    sketches = checkpointed(_sketches(docs, shingle, id_col, text_col))
    sets = checkpointed(
        sketches.where("n_shingles > 0")
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    apart = checkpointed(_distances(_members(docs, sets, shingle, text_col), shingle, percent))
    starred = apart.where("linked").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    roots = connected_components(starred.unionByName(_links_beside_centre(apart, percent)))
    grouped = sets.join(roots, "node", "left").select("key", "id", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    found = grouped.join(smallest, "root").select("key", "component_id")
    return (
        sketches.join(found, "key", "left")
        .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
        .toDF(id_col, "n_shingles", "component_id")
    )


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``shingle`` words."""
    words = split_words(text.lower())
    if len(words) < shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    return np.unique(window_hashes(word_hashes(words), shingle, MULTIPLIER))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes: leading zeros and mantissa of each bucket's smallest value.

    A bucket without a hash borrows from others, in an order that is the same for all sets.
    """
    least = np.full(REGISTERS, _EMPTY)
    bucket = (hashes & np.uint64(0xFFF)) * np.uint64(REGISTERS) >> np.uint64(12)
    np.minimum.at(least, bucket.astype(np.int64), hashes >> np.uint64(12))
    filled = least.copy()
    for lenders in _LENDERS:
        empty = np.flatnonzero(filled == _EMPTY)
        if not len(empty):
            break
        filled[empty] = least[lenders[empty]]
    filled[filled == _EMPTY] = least.min()
    # A float stores just this pair: the exponent counts leading zeros, the mantissa follows.
    return (filled.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)


_LENDERS = np.random.default_rng(7).integers(0, REGISTERS, (64, REGISTERS))


def estimated_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the union that two sketched sets have in common, corrected for registers equal by chance."""
    zeros = [np.bincount(registers >> MANTISSA_BITS, minlength=64) / REGISTERS for registers in (one, other)]
    chance = float(zeros[0] @ zeros[1]) / 2**MANTISSA_BITS
    return (float(np.mean(one == other)) - chance) / (1 - chance)


def _sketches(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``key`` (equal for equal sets) and ``registers`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, "text"):
            sets = [shingle_set(text, shingle) for text in utf8_texts(batch.column("text"))]
            columns = [
                batch.column("id"),
                pa.array(map(len, sets), pa.int64()),
                pa.array(map(_key, sets), pa.binary()),
                pa.array([sketch(hashes).tobytes() if len(hashes) else None for hashes in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "key", "registers"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(
        [
            texts.schema["id"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("registers", T.BinaryType()),
        ]
    )
    return texts.mapInArrow(run, schema)


def _key(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _members(docs: DataFrame, sets: DataFrame, shingle: int, text_col: str) -> DataFrame:
    """Sets that have a band in common with another, with a packed text and the centre of their family."""
    size = BAND_REGISTERS * REGISTER_BYTES
    bands = sets.select(
        "node",
        F.explode(
            F.array(*(F.xxhash64(F.lit(b), F.substring("registers", b * size + 1, size)) for b in range(BANDS)))
        ).alias("band"),
    )
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = bands.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    family = connected_components(links)
    family = family.unionByName(family.select(F.col("root").alias("node"), "root").distinct())
    members = checkpointed(family.join(sets, "node").select("node", "key", "root", "copies"))
    centres = members.groupBy("root").agg(F.min_by("node", F.struct(-F.col("copies"), F.col("node"))).alias("centre"))
    return members.join(centres, "root").join(_packed(docs, shingle, text_col), "key").drop("root", "copies", "key")


def _packed(docs: DataFrame, shingle: int, text_col: str) -> DataFrame:
    """One packed text for each set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in in_blocks(batches, "text"):
            texts = utf8_texts(batch.column("text"))
            keys = pa.array([_key(shingle_set(text, shingle)) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(map(press.compress, texts), pa.binary())], names=["key", "packed"]
            )

    texts = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "key binary, packed binary")
    return texts.groupBy("key").agg(F.any_value("packed").alias("packed"))


_APART = T.StructType(
    [
        T.StructField("node", T.LongType()),
        T.StructField("centre", T.LongType()),
        T.StructField("registers", T.BinaryType()),
        T.StructField("size", T.LongType()),
        T.StructField("linked", T.BooleanType()),
        T.StructField("differences", T.ArrayType(T.LongType())),
    ]
)


def _distances(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """How each member differs from the centre of its family.

    ``differences`` lists the shingles that only one of the two has, those of the member first.
    """
    centres = members.where("node = centre").select(F.col("centre").alias("middle"), F.col("packed").alias("centre_packed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, middle, centre = zstandard.ZstdDecompressor(), None, None
        for batch in in_blocks(batches, "packed"):
            rows = []
            for row in batch.to_pylist():
                if row["centre"] != middle:
                    middle, centre = row["centre"], shingle_set(press.decompress(row["centre_packed"]), shingle)
                own = shingle_set(press.decompress(row["packed"]), shingle)
                added = np.setdiff1d(own, centre, assume_unique=True)
                missing = np.setdiff1d(centre, own, assume_unique=True)
                common = len(own) - len(added)
                rows.append(
                    {
                        "node": row["node"],
                        "centre": middle,
                        "registers": sketch(own).tobytes(),
                        "size": len(own),
                        "linked": 100 * common >= percent * (len(own) + len(missing)),
                        "differences": np.concatenate([added, missing]).view(np.int64),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_APART))

    joined = members.join(centres, members.centre == centres.middle).drop("middle")
    return joined.select("node", "centre", "packed", "centre_packed").mapInArrow(run, _APART)


def _links_beside_centre(apart: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` of the sets that are not linked to the centre of their family.

    Linked sets x and y differ in at most c * (x + y) shingles, c being (100 - percent) / (100 + percent). So
    of the d(x) and d(y) differences to the centre they share at least (d(x) + d(y) - c * (x + y)) / 2. That
    is over zero if x is not linked to the centre. With all differences in one order, the first shared
    one comes early enough in both lists to leave room for the others. It never comes after more
    differences than two linked sets can have.
    """
    most = F.floor((100 - percent) * F.col("size") / percent).cast("int")
    entry = apart.select(
        *("node", "centre", "size", "linked"),
        F.size("differences").alias("d"),
        F.posexplode(F.slice("differences", 1, most + 1)).alias("at", "shared"),
    )
    one, other = entry.where("not linked").alias("one"), entry.alias("other")
    same = (F.col("one.centre") == F.col("other.centre")) & (F.col("one.shared") == F.col("other.shared"))
    new = (F.col("one.node") < F.col("other.node")) | (F.col("other.linked") & (F.col("one.node") != F.col("other.node")))
    least = (100 + percent) * F.expr("one.d + other.d") - (100 - percent) * F.expr("one.size + other.size")
    left = 2 * (100 + percent) * F.expr("least(one.d - one.at, other.d - other.at)")
    # The end with fewer differences comes first, since those travel with the pair.
    ends = [F.struct(F.col(f"{end}.d"), F.col(f"{end}.node")) for end in ("one", "other")]
    pairs = (
        one.join(other, same & new & (left >= least))
        .select(F.least(*ends).alias("less"), F.greatest(*ends).alias("more"))
        .distinct()
        .select(F.col("less.node").alias("a"), F.col("more.node").alias("b"))
    )
    parts = [_renamed(apart, end) for end in ("a", "b")]
    return pairs.join(parts[0], "a").join(parts[1], "b").mapInArrow(_confirmed(percent), "a long, b long")


def _renamed(apart: DataFrame, end: str) -> DataFrame:
    columns: list[Column] = [F.col(name).alias(f"{name}_{end}") for name in ("registers", "size", "differences")]
    return apart.select(F.col("node").alias(end), *columns)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = percent / 100
        for batch in batches:
            linked = []
            for row in batch.to_pylist():
                sizes = row["size_a"], row["size_b"]
                one, other = (np.frombuffer(row[f"registers_{end}"], np.uint16) for end in "ab")
                deviation = (wanted * (1 - wanted) / min(REGISTERS, *sizes)) ** 0.5
                if estimated_similarity(one, other) < wanted - DEVIATIONS * deviation:
                    linked.append(False)
                    continue
                shared = len(set(row["differences_a"]).intersection(row["differences_b"]))
                differing = len(row["differences_a"]) + len(row["differences_b"]) - 2 * shared
                union = (sum(sizes) + differing) // 2
                linked.append(100 * (union - differing) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run
