"""Dense surrogate ids 1, 2, ... in key order, without a single-partition sort.

A global ``row_number() OVER (ORDER BY key)`` moves every row into one task.
Both functions here instead number rows inside key-ordered buckets and add
each bucket's running offset, which a small per-bucket count table gives.

- ``number_by_hex_key`` is for uniformly distributed hex keys (MD5 business
  keys): a key's bucket is its hex prefix, so buckets are balanced and follow
  key order, and nothing needs to be materialized.
- ``number_rows`` is for any orderable key (member names, dates): a range
  shuffle cuts the data into ordered partitions, which are checkpointed so
  that positions stay fixed while the offsets are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import checkpointed

# Target rows per bucket when numbering by hex prefix.
ROWS_PER_BUCKET = 1_000_000
_MAX_PREFIX = 8


def _running_offsets(counts: DataFrame, bucket: str, rows: str) -> DataFrame:
    """Rows in all earlier buckets, per bucket. ``counts`` has one row per bucket."""
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(bucket, F.coalesce(F.sum(rows).over(before), F.lit(0)).cast("long").alias("_offset"))


def prefix_width(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex prefix length giving about ``rows_per_bucket`` rows per bucket."""
    width = 1
    while width < _MAX_PREFIX and 16**width * rows_per_bucket < rows:
        width += 1
    return width


def number_by_hex_key(
    df: DataFrame,
    key: str,
    id_col: str = "id",
    start: int = 0,
    rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``id_col`` = start + 1, 2, ... in ascending ``key`` order.

    ``key`` must be unique and start with lower-case hex digits spread
    uniformly (an MD5). ``rows`` is the row count if already known. The
    offset table has at most 16**width rows, with the width chosen so that a
    bucket holds about ``rows_per_bucket`` rows; that bound makes it safe to
    broadcast.
    """
    if rows is None:
        rows = df.count()
    width = prefix_width(rows, rows_per_bucket)
    bucketed = df.withColumn("_bucket", F.substring(F.col(key), 1, width))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = _running_offsets(counts, "_bucket", "_rows")
    in_bucket = Window.partitionBy("_bucket").orderBy(key)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(in_bucket)).cast("long"))
        .drop("_bucket", "_offset")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], id_col: str = "id", start: int = 0) -> DataFrame:
    """Add ``id_col`` = start + 1, 2, ... in ascending order of ``order_by``.

    Ties get distinct ids in no particular order. The range-partitioned,
    sorted rows are written to the checkpoint folder, so the positions seen
    by the count and by the final join are the same even if a task reruns.
    The offset table has one row per partition.
    """
    cols = list(order_by)
    tagged = checkpointed(
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = _running_offsets(counts, "_part", "_rows")
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.lit(start) + F.col("_offset") + position + F.lit(1)).cast("long").alias(id_col),
    )
