"""Removal of word passages that occur more than once in a corpus.

A passage is repeated if the same ``length`` words in a row also start anywhere
else. Two steps find all of them without hashing every window of the corpus
into the shuffle:

1. Short anchors are hashed only at positions that belong to a difference
   cover: residues modulo a period such that any two positions can be moved
   forward by the same number of words, less than the period, to land on
   residues of the cover. So two equal passages always share an anchor.
2. Around anchors that occur more than once, every full window is hashed in 96
   bits, and the windows that occur more than once are removed.

A passage that half of the corpus repeats does not gather in one task: each
task finds the repeats among its own documents and sends on one of them.

The texts are shuffled once, compressed, and meet both steps' results there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.words import in_blocks, scramble, split_words, utf8_texts, window_hashes, word_hashes

# Differences of these residues give every number modulo the period.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

# Odd multipliers of the two halves of a window's hash.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def remove_repeated_passages(
    docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every word inside a passage of ``length`` words that also starts elsewhere.

    Returns per input row ``id_col``, ``n_words``, ``n_removed`` and
    ``kept_text``: the words left, joined by single spaces. All copies of a
    passage go, the first one too, and passages are judged on the input, not on
    what is left. Texts shorter than ``length`` words stay whole; null and empty
    texts have no words. Ids should be unique: rows that share an id have the
    passages of all of them removed. ``length`` must be at least the period.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    anchors = _repeated(texts.mapInArrow(_hashing(_anchors(length)), _hash_schema(texts)))
    packed = T.StructType(
        [texts.schema["id"], T.StructField("size", T.LongType()), T.StructField("packed", T.BinaryType())]
    )
    texts = texts.mapInArrow(_pack, packed)
    near_anchors = _with_positions(texts, anchors)
    windows = _repeated(near_anchors.mapInArrow(_hashing(_windows(length)), _hash_schema(texts)))
    schema = T.StructType(
        [
            texts.schema["id"],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return _with_positions(texts, windows).mapInArrow(_removal(length), schema).withColumnRenamed("id", id_col)


def _with_positions(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Every text with its positions, or null. Both uses share one shuffle of the texts."""
    return texts.join(positions.hint("shuffle_hash"), texts.id.eqNullSafe(positions.at_id), "left").drop("at_id")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=3)
    for batch in in_blocks(batches, "text"):
        texts = utf8_texts(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(map(press.compress, texts), pa.binary())],
            names=["id", "size", "packed"],
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
    """Blocks of rows with their texts, packed or not."""
    for batch in batches:
        if "packed" in batch.schema.names:
            press = zstandard.ZstdDecompressor()
            for block in in_blocks([batch], "size"):
                yield block, map(press.decompress, block.column("packed").to_pylist())
        else:
            for block in in_blocks([batch], "text"):
                yield block, iter(utf8_texts(block.column("text")))


def _hash_schema(texts: DataFrame) -> T.StructType:
    # What differs from row to row lies side by side, which the shuffle compresses best.
    return T.StructType(
        [
            T.StructField("hash2", T.IntegerType()),
            T.StructField("hash", T.LongType()),
            T.StructField("position", T.IntegerType()),
            texts.schema["id"],
            T.StructField("found", T.ArrayType(T.IntegerType())),
        ]
    )


def _repeated(hashed: DataFrame) -> DataFrame:
    """Per document, the positions whose hash occurs more than once."""
    count = F.count("*").over(Window.partitionBy("hash", "hash2"))
    return (
        hashed.withColumn("n", count)
        .where("n > 1 or found is not null")
        .groupBy(F.col("id").alias("at_id"))
        .agg(
            F.collect_list(F.when(F.col("n") > 1, F.col("position"))).alias("positions"),
            F.flatten(F.collect_list("found")).alias("found"),
        )
        .select("at_id", F.concat("positions", "found").alias("positions"))
    )


def _anchors(length: int) -> Callable[[np.ndarray, list | None], tuple[np.ndarray, ...]]:
    """Hashes of a document's anchors, at cover positions only."""
    size = length - PERIOD + 1

    def hashes(words: np.ndarray, _: list | None) -> tuple[np.ndarray, ...]:
        found = window_hashes(words, size, MULTIPLIERS[0]) if len(words) >= length else words[:0]
        at = np.arange(-(-len(found) // PERIOD) * PERIOD).reshape(-1, PERIOD)[:, COVER].ravel()
        at = at[at < len(found)]
        return at, found[at], np.zeros(len(at), np.uint64)

    return hashes


def _windows(length: int) -> Callable[[np.ndarray, list | None], tuple[np.ndarray, ...]]:
    """Hashes of a document's full windows that hold a repeated anchor."""

    def hashes(words: np.ndarray, anchors: list | None) -> tuple[np.ndarray, ...]:
        first, second = (window_hashes(words, length, m) for m in MULTIPLIERS)
        at = np.flatnonzero(_covered(anchors, 1 - PERIOD, len(first)))
        return at, first[at], second[at]

    return hashes


def _covered(positions: list | None, reach: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie within ``reach`` of a position, itself included.

    A negative reach looks back, a positive one ahead.
    """
    at = np.asarray(positions if positions is not None else [], np.int64)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(at + min(reach, 0), 0, size), 1)
    np.add.at(change, np.clip(at + max(reach, 0) + 1, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def _hashing(hashes: Callable[[np.ndarray, list | None], tuple[np.ndarray, ...]]):
    """One row per hash of the texts, after the repeats within each block of texts are found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            with_positions = "positions" in batch.schema.names
            positions = batch.column("positions") if with_positions else None
            rows, places, first, second = [], [], [], []
            for row, text in enumerate(texts):
                near = positions[row].values if with_positions else None
                if with_positions and near is None:
                    continue
                at, one, two = hashes(word_hashes(split_words(text)), near)
                rows.append(np.full(len(at), row))
                places.append(at)
                first.append(one)
                second.append(two)
            if rows:
                columns = [np.concatenate(x) for x in (rows, places, first, second)]
                yield from _first_of_each(batch.column("id"), *columns)

    return run


def _first_of_each(
    ids: pa.Array, rows: np.ndarray, places: np.ndarray, first: np.ndarray, second: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """One row per distinct hash, and one per document with the places of hashes repeated here."""
    key = first ^ scramble(second)
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    leads = np.concatenate([[True], ~same])[: len(key)]
    repeated = np.zeros(len(key), bool)
    repeated[order] = np.concatenate([same, [False]])[: len(key)] | ~leads
    lead = np.sort(order[leads])
    yield _rows(ids.take(pa.array(rows[lead])), first[lead], second[lead], places[lead], None)

    known = np.flatnonzero(repeated)
    if len(known):
        starts = np.flatnonzero(np.diff(rows[known], prepend=-1))
        owners = rows[known][starts]
        found = pa.ListArray.from_arrays(
            pa.array(np.append(starts, len(known)), pa.int32()), pa.array(places[known], pa.int32())
        )
        # These rows need no partner: a hash of their own spreads them over the tasks.
        alone = scramble(first[known][starts] + owners.astype(np.uint64))
        yield _rows(ids.take(pa.array(owners)), alone, ~alone, None, found)


def _rows(ids: pa.Array, first: np.ndarray, second: np.ndarray, places: np.ndarray | None, found: pa.Array | None):
    return pa.RecordBatch.from_arrays(
        [
            pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            pa.array(first.view(np.int64)),
            pa.nulls(len(ids), pa.int32()) if places is None else pa.array(places, pa.int32()),
            ids,
            pa.nulls(len(ids), pa.list_(pa.int32())) if found is None else found,
        ],
        names=["hash2", "hash", "position", "id", "found"],
    )


def _removal(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            sizes, removed, kept = [], [], []
            for text, positions in zip(texts, batch.column("positions"), strict=True):
                words = split_words(text)
                sizes.append(len(words))
                if positions.values is None:
                    removed.append(0)
                else:
                    gone = _covered(positions.values, length - 1, len(words))
                    removed.append(int(gone.sum()))
                    words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["id", "n_words", "n_removed", "kept_text"],
            )

    return run
