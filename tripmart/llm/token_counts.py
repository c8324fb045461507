"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one would cut tokens at their borders and count other
tokens than a model sees. Here each document is encoded once. The tokens'
positions in the text are then joined to the sections' intervals, and a token
that crosses a border belongs to the section that holds its first byte.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripmart.llm.words import in_blocks, utf8_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded at once; a longer text is cut before a space that follows a letter.
PIECE = 1 << 20


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level encoding of a rank file, and the length in bytes of each token."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def token_starts(text: str, encoding: tiktoken.Encoding, lengths: np.ndarray) -> np.ndarray:
    """Offsets in the UTF-8 text at which tokens start."""
    parts, at = [], 0
    while at < len(text):
        end = at + PIECE
        # Where a space follows a letter, the split pattern always starts a new piece.
        while end < len(text) and not (text[end] == " " and text[end - 1].isalpha()):
            end += 1
        parts.append(lengths[encoding.encode_ordinary(text[at:end])])
        at = end
    sizes = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return np.cumsum(sizes) - sizes


def count_section_tokens(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of each line of each document.

    A section is a line with its line end. Returns ``id_col``, ``section`` (from
    0), ``n_bytes`` and ``n_tokens``, one row per section; the sections of a document add
    up to the whole. A null or empty text has one empty section. Equal rows give equal
    results, each its own. Text that looks like a special token counts as ordinary text.

    ``rank_file`` is a byte-level vocabulary (base64 token and rank per line),
    which Spark sends to every worker.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = load_encoding(SparkFiles.get(name))
        for batch in in_blocks(batches, text_col):
            rows, sections, sizes, tokens = [], [], [], []
            for row, text in enumerate(utf8_texts(batch.column(text_col))):
                borders = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
                if not len(borders) or borders[-1] < len(text):
                    borders = np.append(borders, len(text))
                starts = token_starts(text.decode(), encoding, lengths)
                rows.append(np.full(len(borders), row))
                sections.append(np.arange(len(borders)))
                sizes.append(np.diff(borders, prepend=0))
                tokens.append(np.diff(np.searchsorted(starts, borders), prepend=0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col).take(pa.array(np.concatenate(rows))),
                    *(pa.array(np.concatenate(x), pa.int64()) for x in (sections, sizes, tokens)),
                ],
                names=[id_col, "section", "n_bytes", "n_tokens"],
            )

    schema = T.StructType(
        [docs.select(id_col).schema[0], *(T.StructField(c, T.LongType()) for c in ("section", "n_bytes", "n_tokens"))]
    )
    return docs.select(id_col, text_col).mapInArrow(run, schema)
