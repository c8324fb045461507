"""Text quality scored by a factorisation machine.

The features of a text are its hashed words, its structure (how long it is, how
much of it is capitals, digits, signs or repetition) in steps, and numeric
metadata in steps. The machine gives each feature a weight and a short vector;
two features that occur together add the product of their vectors. Summed over
all pairs, this equals half the square of the vectors' sum less the sum of their
squares, so a score takes time in proportion to the features, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.words import in_blocks, split_words, utf8_texts

WORD_SLOTS = 4096
STEPS = 16
RANK = 8

# Labelled documents that the machine is fitted on, at most.
SAMPLE_ROWS = 8_000

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = _CAPITALS + _CAPITALS.lower()
_DIGITS = b"0123456789"
_WORD_SIGNS = b" \t\n\r.,;:'\"!?-()"


def structure(text: bytes, words: list[bytes], distinct: set[bytes]) -> list[float]:
    """Properties of a text's form, each from 0 to 1."""
    size, count = max(len(text), 1), max(len(words), 1)
    lines = text.split(b"\n")
    letters = len(text) - len(text.translate(None, _LETTERS))
    plain = len(text.translate(None, _LETTERS + _DIGITS + _WORD_SIGNS))
    other = sum(map(len, text.translate(None, bytes(range(128))).split()))
    ends = text.count(b".") + text.count(b"!") + text.count(b"?")
    return [
        np.log2(count + 1) / 20,
        np.log2(size) / 24,
        size / count / 32,
        letters / size,
        (len(text) - len(text.translate(None, _CAPITALS))) / max(letters, 1),
        (len(text) - len(text.translate(None, _DIGITS))) / size,
        2 * (plain - other) / size,
        other / size,
        len(distinct) / count,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / count,
        len(set(lines)) / len(lines),
        2 * ends / count,
        text.count(b"!") / count,
        len(lines) / count,
    ]


def features(text: bytes, metadata: Sequence[float | None] = ()) -> np.ndarray:
    """Indices of a text's features: words first, then structure and metadata.

    Missing and unusual numbers have the lowest step.
    """
    words = split_words(text)
    distinct = set(words)
    hashed = np.fromiter(map(xxhash.xxh32_intdigest, distinct), np.int64, len(distinct)) % WORD_SLOTS
    sizes = [np.log2(max(float(value or 0), 0) + 1) / 24 for value in metadata]
    levels = np.nan_to_num(np.array(structure(text, words, distinct) + sizes), posinf=1.0)
    steps = np.clip(levels * STEPS, 0, STEPS - 1).astype(np.int64)
    return np.concatenate([np.unique(hashed), WORD_SLOTS + np.arange(len(steps)) * STEPS + steps])


def amounts(found: np.ndarray) -> np.ndarray:
    """How much each feature counts: the words together as much as one other feature."""
    words = found < WORD_SLOTS
    return np.where(words, 1 / np.sqrt(max(words.sum(), 1)), 1.0).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights of single features and vectors for their pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """Probability, from 0 to 1, that a text with these features is good."""
        amount = amounts(found)
        parts = self.vectors[found] * amount[:, None]
        pairs = (parts.sum(axis=0) ** 2 - (parts**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found] @ amount + pairs, -50, 50))))


def fit(
    examples: Sequence[np.ndarray], labels: Sequence[int], size: int, epochs: int = 6, batch: int = 128, seed: int = 0
) -> FactorisationMachine:
    """Fit a machine over ``size`` features by gradient steps of adaptive length (Adam).

    Without examples, or with one label only, every text gets that label's
    smoothed share.
    """
    rng = np.random.default_rng(seed)
    wanted = np.asarray(labels, np.float32)
    share = (wanted.sum() + 1) / (len(wanted) + 2)
    # Column 0 holds the weights, the others the vectors.
    table = np.zeros((size, 1 + RANK), np.float32)
    mixed = 0 < wanted.sum() < len(wanted)
    if mixed:
        table[:, 1:] = rng.normal(0, 0.01, (size, RANK))
    state = [np.array([np.log(share / (1 - share))], np.float32), table]
    means = [[np.zeros_like(s), np.zeros_like(s)] for s in state]
    step = 0
    for _ in range(epochs if mixed else 0):
        order = rng.permutation(len(wanted))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            dense = np.zeros((len(chosen), size), np.float32)
            for row, k in enumerate(chosen):
                dense[row, examples[k]] = amounts(examples[k])
            vectors = state[1][:, 1:]
            sums, squares = dense @ vectors, dense**2
            pairs = ((sums**2).sum(axis=1) - (squares @ vectors**2).sum(axis=1)) / 2
            error = 1 / (1 + np.exp(-(state[0] + dense @ state[1][:, 0] + pairs))) - wanted[chosen]
            error /= len(chosen)
            slope = np.empty_like(state[1])
            slope[:, 0] = error @ dense
            slope[:, 1:] = dense.T @ (error[:, None] * sums) - (error @ squares)[:, None] * vectors
            step += 1
            for value, gradient, (mean, spread) in zip(state, (error.sum(keepdims=True), slope), means, strict=True):
                mean += 0.1 * (gradient - mean)
                spread += 0.001 * (gradient**2 - spread)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(state[0][0]), state[1][:, 0].copy(), state[1][:, 1:].copy())


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> FactorisationMachine:
    """Fit a machine on labelled documents: 1 for good, 0 for bad.

    At most ``sample_rows`` labelled ids are used, chosen by a hash of the id;
    their features, not their texts, come to the driver. Ids or labels that are null,
    and ids without a document, are skipped.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("labelled"))
        .agg(F.max(label_col).alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample_rows)
    )
    examples = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled"))
    rows = _map_texts(examples, text_col, metadata, ["labelled", "label"], "found array<int>", lambda x: x.tolist())
    found = sorted(map(tuple, rows.collect()))
    size = WORD_SLOTS + STEPS * (len(structure(b"", [], set())) + len(metadata))
    return fit([np.array(row[2], np.int64) for row in found], [row[1] for row in found], size)


def with_quality(
    docs: DataFrame,
    machine: FactorisationMachine,
    metadata: Sequence[str] = (),
    text_col: str = "text",
    name: str = "score",
) -> DataFrame:
    """Add each text's score, replacing any column ``name``. Null texts count as empty."""
    columns = [c for c in docs.columns if c != name]
    return _map_texts(docs, text_col, metadata, columns, f"`{name}` double", machine.score)


def held_out(key: str | Column, folds: int = 5) -> Column:
    """Whether a document is kept from training, to test with: one in ``folds``, by its id's CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def _map_texts(docs: DataFrame, text_col: str, metadata: Sequence[str], kept: list[str], added: str, function) -> DataFrame:
    """``kept`` columns and a new one computed from each text's features."""
    field = T._parse_datatype_string(added)[0]
    # The kept columns travel as one, so that their names cannot clash with those of the inputs.
    inputs = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"),
        F.col(text_col).alias("text"),
        F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>").alias("numbers"),
    )
    schema = T.StructType([inputs.schema["kept"], T.StructField("value", field.dataType)])
    arrow = pa.list_(pa.int32()) if isinstance(field.dataType, T.ArrayType) else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, "text"):
            rows = zip(utf8_texts(batch.column("text")), batch.column("numbers").to_pylist(), strict=True)
            values = pa.array([function(features(text, numbers)) for text, numbers in rows], arrow)
            yield pa.RecordBatch.from_arrays([batch.column("kept"), values], names=["kept", "value"])

    return inputs.mapInArrow(run, schema).select("kept.*", F.col("value").alias(field.name))
