"""A landing table as a stream of its uploads, oldest first.

A landing table holds the rows of many uploaded files in no order, so a stream
of its rows can neither follow the upload order nor stop between two files.
Here the stream carries announcements instead, which name the uploads of one
micro-batch; the batch reads its rows from the table itself:

- ``announce_uploads`` writes announcements of the uploads that have none yet;
- ``upload_stream`` streams them in the order in which they were written;
- ``rows_of_uploads`` reads the landing rows that a batch of them names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.ids import number_rows
from tripmart.session import broadcast_if_small, checkpointed, in_store

# An upload is known by its time and object key.
UPLOAD = ["landed_at", "source_file"]
UPLOAD_DDL = "landed_at TIMESTAMP, source_file STRING"

# A merge takes several seconds however few rows it gets, and looks through the facts so far if it gets many.
# So uploads share one, and a backlog is merged in a few steps however many uploads it has.
UPLOADS_PER_BATCH = 250
MOST_BATCHES = 8


def announce_uploads(
    spark: SparkSession, landing: DataFrame, feed: str, uploads_per_batch: int = UPLOADS_PER_BATCH
) -> int:
    """Announce uploads of ``landing`` that ``feed`` does not name yet; return the number of announcements.

    Each announcement is a file that names up to ``uploads_per_batch`` uploads,
    or more if there would be over ``MOST_BATCHES`` announcements. Older uploads
    come first; those without a time lead. An upload that turns up late
    is announced with the next ones. If this stops early, the next call
    announces the rest. Only one call may write to a feed at a time.
    """
    store, folder = in_store(spark, feed)
    store.mkdirs(folder)
    known = spark.read.schema(UPLOAD_DDL).parquet(feed)
    fresh = landing.select(*UPLOAD).distinct().alias("fresh")
    fresh = fresh.join(known.alias("known"), _same_upload("fresh", "known"), "left_anti")
    numbered = checkpointed(number_rows(fresh, UPLOAD, "n"))
    count = numbered.count()
    size = max(uploads_per_batch, -(-count // MOST_BATCHES))
    announcements = -(-count // size)
    for k in range(announcements):
        part = numbered.where(F.col("n").between(k * size + 1, (k + 1) * size))
        part.select(*UPLOAD).coalesce(1).write.mode("append").parquet(feed)
    return announcements


def upload_stream(spark: SparkSession, feed: str) -> DataFrame:
    """The announcements in ``feed``, one per micro-batch.

    They come in the order of their files' modification times. A store that
    keeps whole seconds may swap two that were written within one.
    """
    return spark.readStream.schema(UPLOAD_DDL).option("maxFilesPerTrigger", 1).parquet(feed)


def rows_of_uploads(landing: DataFrame, uploads: DataFrame) -> DataFrame:
    """The rows of ``landing`` that belong to a micro-batch of ``upload_stream``.

    The time span of the uploads is a filter of the scan, so row groups and
    files outside it are not read.
    """
    time = F.unix_micros("landed_at")
    first, last, untimed = uploads.agg(F.min(time), F.max(time), F.count_if(F.col("landed_at").isNull())).first()
    within = F.col("landed_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    rows = landing.where(within | F.col("landed_at").isNull() if untimed else within)
    return rows.alias("rows").join(broadcast_if_small(uploads.alias("batch")), _same_upload("rows", "batch"), "left_semi")


def _same_upload(left: str, right: str) -> Column:
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in UPLOAD))
