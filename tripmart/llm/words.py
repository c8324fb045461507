"""Words of UTF-8 texts and their hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def split_words(text: bytes) -> list[bytes]:
    """Words between spaces, tabs and line ends. Other Unicode spaces are part of a word."""
    return text.split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, from the words' hashes.

    Each is a polynomial in an odd ``multiplier`` modulo 2**64, so it takes one
    subtraction of running totals. Fewer words than ``length`` give no hash.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    powers = _powers(multiplier, len(hashes))
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    inverse = _powers(pow(multiplier, -1, 2**64), count)
    return scramble((totals[length:] - totals[:count]) * inverse)


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 15), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps, dtype=np.uint64)
    return known[:count]


def in_blocks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes`` at most, or are a single one.

    ``text`` is a column of texts, or one with their sizes in bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(text)
        if not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        block = np.cumsum(np.asarray(sizes.fill_null(0), np.int64)) // max_bytes
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
