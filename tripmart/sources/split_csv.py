"""CSV files read by many tasks each, although quoted values may hold line breaks.

A range of a file cannot tell by itself whether it starts inside a quoted value.
The number of quotes before it can: it is odd exactly then, since every quoted
value is closed and every quote inside one is doubled. So quotes are counted per
range first, and each range then cuts its own records. A record that crosses a
border leaves a piece in each range it touches; those few pieces are put
together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.session import broadcast_if_small
from tripmart.sources.uploaded_files import csv_records

ORIGIN = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())])
_PIECE = T.StructType(
    [
        *ORIGIN.fields,
        T.StructField("start", T.LongType()),
        T.StructField("begins", T.BooleanType()),
        T.StructField("text", T.StringType()),
    ]
)


def read_split_csv(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """All records of the files at ``paths``, as text in ``columns``, with ``malformed`` and their origin.

    Every file starts with a record that names ``columns``, else the read fails.
    ``malformed`` is the text of a record with another number of values, which
    are kept as far as there are columns for them. Unquoted empty values are NULL.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("start"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    )
    counts = lines.groupBy("source_file", "start").agg(F.sum("quotes").alias("quotes"))
    before = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.select("source_file", "start", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    cut = lines.drop("quotes").join(broadcast_if_small(ranges), ["source_file", "start"])

    schema = T.StructType([*ORIGIN.fields, *(T.StructField(name, T.StringType()) for name in [*columns, "malformed"])])
    whole = cut.mapInArrow(_parsed(columns), schema)
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("source_file").orderBy("start", "begins"))
    crossing = (
        cut.mapInArrow(_pieces, _PIECE)
        .withColumn("number", number)
        .groupBy("source_file", "landed_at", "number")
        .agg(F.sort_array(F.collect_list(F.struct("start", "begins", "text"))).alias("pieces"))
        .select(
            F.encode(F.array_join("pieces.text", "\n"), "UTF-8").alias("line"),
            *ORIGIN.names,
            # Any start but that of the file, whose first record is the header.
            F.lit(1).cast("long").alias("start"),
            F.lit(None).cast("boolean").alias("inside"),
        )
    )
    return whole.unionByName(crossing.mapInArrow(_parsed(columns), schema))


@dataclass
class _Stretch:
    """Lines of one range: whole records, or a piece of one that crosses a border."""

    source_file: str
    landed_at: object
    start: int
    text: str
    whole: bool
    begins: bool


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Stretch]:
    """Cut the lines of each range. ``inside`` is null for lines that are whole records whatever their quotes."""
    key, lines, odd, begins = None, [], False, True

    def stretch(whole: bool) -> _Stretch:
        return _Stretch(*key, b"\n".join(lines).decode("utf-8", errors="replace"), whole, begins)

    for batch in batches:
        if not batch.num_rows:
            continue
        origin = [batch.column(name) for name in (*ORIGIN.names, "start")]
        files = np.asarray(origin[0].dictionary_encode().indices)
        moved = (np.diff(files) != 0) | (np.diff(np.asarray(origin[2])) != 0)
        edges = [0, *(np.flatnonzero(moved) + 1).tolist(), batch.num_rows]
        quotes = np.asarray(pc.count_substring(batch.column("line"), '"'))
        for first, last in zip(edges, edges[1:], strict=False):
            here, inside = tuple(column[first].as_py() for column in origin), batch.column("inside")[first].as_py()
            if here != key:
                if lines:
                    yield stretch(whole=False)
                key, lines, odd, begins = here, [], bool(inside), not inside
            after = (odd + np.cumsum(quotes[first:last])) % 2 == 1
            closed = np.flatnonzero(~after) + 1 if inside is not None else np.array([last - first])
            odd, taken = bool(after[-1]), 0
            own = batch.column("line").slice(first, last - first).to_pylist()
            if len(closed) and not begins:
                taken = int(closed[0])
                lines += own[:taken]
                yield stretch(whole=False)
                lines, begins = [], True
            if len(closed) and closed[-1] > taken:
                lines += own[taken : closed[-1]]
                taken = int(closed[-1])
                yield stretch(whole=True)
                lines = []
            lines += own[taken:]
    if lines:
        yield stretch(whole=False)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _stretches(batches):
        if not part.whole:
            yield _batch([part], start=pa.array([part.start]), begins=pa.array([part.begins]), text=pa.array([part.text]))


def _parsed(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header_due, key = False, None
        for part in _stretches(batches):
            if (part.source_file, part.start) != key:
                key, header_due = (part.source_file, part.start), part.start == 0
            if not part.whole:
                continue
            rows = []
            for values, text in csv_records(part.text + "\n", empty=None):
                if header_due:
                    if [value and value.removeprefix("﻿") for value in values] != columns:
                        raise ValueError(f"{part.source_file} does not start with {','.join(columns)}")
                    header_due = False
                    continue
                fits = len(values) == len(columns)
                rows.append([*values, *[None] * len(columns)][: len(columns)] + [None if fits else text])
            if rows:
                named = zip([*columns, "malformed"], zip(*rows, strict=True), strict=True)
                yield _batch([part] * len(rows), **{name: pa.array(column, pa.string()) for name, column in named})

    return run


def _batch(parts: list[_Stretch], **columns: pa.Array) -> pa.RecordBatch:
    origin = {
        "source_file": pa.array([part.source_file for part in parts], pa.string()),
        "landed_at": pa.array([part.landed_at for part in parts], pa.timestamp("us", tz="UTC")),
    }
    return pa.RecordBatch.from_pydict(origin | columns)
