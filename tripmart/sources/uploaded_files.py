"""Landing files kept whole, as uploaded: parsed in their line order without losing a field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import null_tokens_to_null, utc_date
from tripmart.schemas import RAW_COLUMNS

LINES = "source_file string, landed_at timestamp, row_no long, fields array<string>, reason string, line string"


# A value, quoted or not, and what ends it. Text after a closing quote belongs to the value.
_VALUE = re.compile(r'(?:"([^"]*(?:""[^"]*)*)(?:"|\Z))?([^,\n]*)(,|\n|\Z)')

RECORDS_PER_BATCH = 10_000


def csv_records(text: str, empty: str | None = "") -> Iterator[tuple[list[str | None], str]]:
    """Values and original text of each record that is not an empty line.

    Outside quotes, a line feed or a carriage return and line feed end a record.
    A carriage return anywhere else belongs to its value. An unquoted empty value
    is given as ``empty``.
    """
    start, values = 0, []
    for found in _VALUE.finditer(text):
        quoted, rest, end = found.groups()
        if end == "\n":
            rest = rest.removesuffix("\r")
        values.append(rest or empty if quoted is None else quoted.replace('""', '"') + rest)
        if end == ",":
            continue
        if quoted is not None or values != [empty]:
            yield values, text[start : found.start(3)]
        if not end:
            return
        start, values = found.end(), []


def parse_file(content: bytes) -> Iterator[tuple[int, list[str] | None, str | None, str | None]]:
    """Row number, fields, reject reason and original text of each record after the header.

    A file whose first record is not the expected header gives row 0 only.
    """
    text = content.decode("utf-8-sig", errors="replace")
    records = csv_records(text)
    header, _ = next(records, (None, None))
    if header != RAW_COLUMNS:
        yield 0, None, "bad_header", text.split("\n", 1)[0]
        return
    for number, (fields, line) in enumerate(records, start=1):
        if len(fields) == len(RAW_COLUMNS):
            yield number, fields, None, None
        else:
            yield number, None, "too_few_fields" if len(fields) < len(RAW_COLUMNS) else "too_many_fields", line


def read_uploaded(files: DataFrame) -> DataFrame:
    """One row per record of each file: its text fields, or the reason why it has none.

    ``files`` has ``source_file``, ``landed_at`` and ``content``, and may be a
    stream. Whole values that are null tokens become NULL. ``line`` keeps the
    original text of rejected records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                parsed = parse_file(batch.column("content")[row].as_py())
                while records := list(islice(parsed, RECORDS_PER_BATCH)):
                    number, fields, reason, line = zip(*records, strict=True)
                    same = pa.array([0] * len(records))
                    origin = [batch.column(c).slice(row, 1).take(same) for c in ("source_file", "landed_at")]
                    yield pa.RecordBatch.from_arrays(
                        [
                            *origin,
                            pa.array(number, pa.int64()),
                            pa.array(fields, pa.list_(pa.string())),
                            pa.array(reason, pa.string()),
                            pa.array(line, pa.string()),
                        ],
                        names=["source_file", "landed_at", "row_no", "fields", "reason", "line"],
                    )

    lines = files.select("source_file", "landed_at", "content").mapInArrow(run, LINES)
    return lines.select(
        "source_file",
        "row_no",
        *[null_tokens_to_null(F.get("fields", F.lit(k))).alias(c) for k, c in enumerate(RAW_COLUMNS)],
        utc_date(F.col("landed_at")).alias("ingest_date"),
        "reason",
        "line",
    )
