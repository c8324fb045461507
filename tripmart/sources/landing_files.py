"""Landing CSV files.

Each file has a header naming the five text fields in order. The reader
declares all five as text, so no value is ever guessed into a number or
date, and it checks every file's header against that schema: a file with a
missing or reordered column fails the read instead of being mislabelled.
Lines with fewer or more fields keep their text in ``malformed``, so that none
of it is lost. Where the rows came from is recovered from the file metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import RAW_COLUMNS, RAW_SCHEMA
from tripmart.sources.split_csv import read_split_csv

# How the streaming reader takes landing files. Quoted values may hold line
# breaks, so it reads a file in one task.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": True,
    "columnNameOfCorruptRecord": "malformed",
}
CSV_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("malformed", T.StringType())])


def read_landing_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Landing rows of the CSV files at ``paths``, as text, with ``malformed``, ``source_file`` and ``landed_at``.

    ``malformed`` is the text of a line that does not have five fields, else NULL.
    ``landed_at`` is the file's modification time, which an object store sets
    on upload. A large file is read by many tasks.
    """
    return read_split_csv(spark, [paths] if isinstance(paths, str) else list(paths), RAW_COLUMNS).select(
        *RAW_COLUMNS, "malformed", "source_file", "landed_at"
    )


def with_file(rows: DataFrame) -> DataFrame:
    """Add the file that each row was read from and the file's upload time."""
    return rows.select(
        *RAW_COLUMNS,
        "malformed",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
