"""Stretches of text that repeat themselves over and over, such as a stuck phrase or a generated list.

A run is a stretch of words with period ``p``: words ``p`` apart are identical.
The runs of a document come from its dictionary of basic factors, which names
every stretch of 1, 2, 4, 8, ... words so that equal stretches have equal
names. Each length is built from the names of its two halves, and only
stretches that occur more than once go on to the next length.

If a stretch of ``m`` words occurs again ``p`` words later, with no occurrence
between and ``p`` at most ``m``, both lie within twice its length and ``p`` is a
period there. Neighbouring stretches that agree on ``p`` extend the period to
its whole run. A run of three periods or more shows up so at every length of at
least ``p``; to list it once, it is taken at the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.words import in_blocks

# Runs with fewer periods may escape the search.
LEAST_PERIODS = 3

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def find_periodic_runs(
    docs: DataFrame, least_length: int = 24, least_periods: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All runs of each document, and its text with every run cut down to its first period.

    Returns per input row ``id_col``, ``n_words``, ``runs`` (structs of
    ``start`` as a word number from 0, ``length`` and smallest ``period``, in
    this order) and ``collapsed_text`` (the words left, joined by single
    spaces). A run has at least ``least_length`` words and ``least_periods``
    periods and is as long as it can be. Runs may overlap; a word goes if any
    run holds it after that run's first period. Null and empty texts have no
    words and no runs. Rows are judged one by one, so repeated rows and ids, null
    ids and further columns do not matter.
    """
    if least_periods < LEAST_PERIODS:
        raise ValueError(f"least_periods must be at least {LEAST_PERIODS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, text_col):
            words, sizes = _words(batch.column(text_col))
            start, length, period = periodic_runs(words, sizes, least_length, least_periods)
            ends = np.cumsum(sizes)
            owner = np.searchsorted(ends, start, side="right")
            runs = pa.StructArray.from_arrays(
                [pa.array(start - (ends - sizes)[owner]), pa.array(length), pa.array(period)], names=RUN.names
            )
            left = ~_inside(start + period, start + length, len(words))
            kept = pa.ListArray.from_arrays(
                _offsets(np.add.reduceat(np.append(left, 0), ends - sizes) * (sizes > 0)), words.filter(pa.array(left))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(_offsets(np.bincount(owner, minlength=len(sizes))), runs),
                    pc.binary_join(kept, " "),
                ],
                names=[id_col, "n_words", "runs", "collapsed_text"],
            )

    schema = T.StructType(
        [
            docs.select(id_col).schema[0],
            T.StructField("n_words", T.LongType()),
            T.StructField("runs", T.ArrayType(RUN)),
            T.StructField("collapsed_text", T.StringType()),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def periodic_runs(
    words: pa.Array, sizes: np.ndarray, least_length: int, least_periods: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of the runs in documents of ``sizes`` words that lie end to end in ``words``."""
    count, size = len(words), 1
    coded = words.dictionary_encode()
    # The document is part of the name, so no run leaves its document.
    name = np.repeat(np.arange(len(sizes)), sizes) * len(coded.dictionary) + np.asarray(coded.indices, np.int64)
    at, found = np.arange(count), []
    while len(at):
        order = np.argsort(name, kind="stable")
        places, same = at[order], np.diff(name[order]) == 0
        found.append(_stretches(places[:-1][same], np.diff(places)[same], size, least_length, least_periods))

        repeated = np.append(same, False) | np.append(False, same)
        half = np.full(count + size, -1)
        half[places[repeated]] = np.cumsum(np.append(True, ~same))[repeated]
        at = np.flatnonzero((half[:count] >= 0) & (half[size:] >= 0))
        name = half[at] * (count + 1) + half[at + size]
        size *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _stretches(places: np.ndarray, steps: np.ndarray, size: int, least_length: int, least_periods: int) -> np.ndarray:
    """Runs among the places whose ``size`` words occur next ``steps`` words later."""
    near = (steps <= size) & (2 * steps > size)
    places, steps = places[near], steps[near]
    order = np.argsort(places)
    places, steps = places[order], steps[order]
    first = np.flatnonzero((np.diff(places, prepend=-2) != 1) | (np.diff(steps, prepend=0) != 0))
    start, period = places[first], steps[first]
    length = np.diff(np.append(first, len(places))) + size - 1 + period
    long = (length >= least_length) & (length >= least_periods * period)
    return np.stack([start[long], length[long], period[long]])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts end to end, and how many each text has."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words, owner = split.flatten(), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), np.bincount(np.asarray(owner.filter(filled)), minlength=len(texts))


def _inside(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` places lie in one of the stretches."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
