"""Looking up a few hash keys in a Parquet table that grows with all history.

The table's files are sorted by key and carry Bloom filters of it
(``index_options``). ``rows_with_keys`` then reads only the row groups that may
hold one of the keys, which for unknown keys is next to none.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that one lookup may name, and how many of them form one condition.
MOST_KEYS = 10_000
_KEYS_PER_CONDITION = 200
# Lets Parquet test each key of a condition instead of their range.
LOOKUP_SETTINGS = {"spark.sql.parquet.pushdown.inFilterThreshold": str(_KEYS_PER_CONDITION)}


def index_options(column: str) -> dict[str, str]:
    """Write options that give each row group a Bloom filter of ``column``. Sort the rows by it, too."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.001",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
    }


def rows_with_keys(rows: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """The rows whose ``column`` is one of ``keys``. Run it under ``LOOKUP_SETTINGS``.

    Keys are tested in sorted groups, whose conditions form a balanced tree: a
    long chain would exhaust the stack of Parquet's filters.
    """
    ordered = sorted(keys)
    tests = [F.col(column).isin(ordered[at : at + _KEYS_PER_CONDITION]) for at in range(0, len(keys), _KEYS_PER_CONDITION)]
    while len(tests) > 1:
        tests = [reduce(or_, tests[at : at + 2]) for at in range(0, len(tests), 2)]
    return rows.where(tests[0] if tests else F.lit(False))


def rows_known_to(batch: DataFrame, key: str, count: int, stored: DataFrame, column: str) -> DataFrame:
    """``stored`` rows to compare a batch of ``count`` rows with: those with its keys, or all for a large batch."""
    if count > MOST_KEYS:
        return stored
    return rows_with_keys(stored, column, [row[0] for row in batch.select(key).where(F.col(key).isNotNull()).collect()])
