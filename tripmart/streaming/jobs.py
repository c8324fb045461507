"""Streaming jobs.

- ``publish_records``: landing rows to trip records, through an
  exactly-once file sink; a connector for a message service takes its place
  in deployment.
- ``consume_records``: the record stream to staged rows and quarantined
  records. Redeliveries are found among the records of the same arrival dates.
- ``count_arrivals``: records per shard and arrival hour.
- ``count_trips_per_region_day``: distinct fingerprints per region and trip
  date, late trips included.
- ``merge_stream_into_mart``: each micro-batch of landing rows or records is
  validated, quarantined or merged into the mart; merging is idempotent, so
  a replayed batch adds nothing.

Each function starts a query and returns it; ``trigger`` takes the keyword
arguments of ``DataStreamWriter.trigger``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import hour_start_utc, utc_date
from tripmart.operators.trips import classified, enrich, staged
from tripmart.plans import jobs
from tripmart.schemas import RAW_COLUMNS
from tripmart.session import checkpointed, session_settings
from tripmart.sources import mart_store
from tripmart.sources.key_index import LOOKUP_SETTINGS, index_options, rows_known_to
from tripmart.sources.records import DEFAULT_PARTITION_KEY, decode_records, trip_payloads

AVAILABLE_NOW = {"availableNow": True}

RECORD_KEY = ["shard_id", "sequence_number"]

# What tells where a quarantined row came from, as far as the stream has it.
QUARANTINED_ORIGIN = [*RECORD_KEY, "arrived_at", "text", "source_file", "ingest_date"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def batch_folder(root: str, batch_id: int) -> str:
    """Where one micro-batch writes; a replay of the batch overwrites the same folder."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema_ddl: str) -> DataFrame:
    """Everything written by ``batch_folder`` writers under ``root``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).option("basePath", root).parquet(root)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append", fn: Callable | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if fn is not None:
        writer = writer.foreachBatch(fn)
    return writer


def publish_records(
    landing_stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None, partition_key: str = DEFAULT_PARTITION_KEY
) -> StreamingQuery:
    """Send every landing row, repeats kept, as one JSON record to a Parquet file sink."""
    records = trip_payloads(landing_stream, partition_key)
    return _start(records, checkpoint, trigger).format("parquet").option("path", sink).start()


STAGED_RECORD_DDL = (
    "shard_id STRING, sequence_number STRING, partition_key STRING, arrived_at TIMESTAMP, "
    + ", ".join(f"{c} STRING" for c in RAW_COLUMNS)
    + ", ingest_date DATE, batch INT"
)
QUARANTINED_RECORD_DDL = (
    "shard_id STRING, sequence_number STRING, arrived_at TIMESTAMP, reason STRING, data STRING, "
    "ingest_date DATE, batch INT"
)


def consume_records(
    spark: SparkSession, record_stream: DataFrame, staging: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land readable records as staged text rows (by UTC arrival date) and quarantine the rest.

    A record is its (shard_id, sequence_number). Copies of a record are equal in
    every column, so they share an arrival date: each batch is compared with the
    records of its own arrival dates only, however long the history, and no
    streaming state is kept. Producer resends are different records and keep
    their own rows.
    """

    def write(rows: DataFrame, zone: str, batch_id: int) -> None:
        # A batch that is run again replaces what it wrote before. Rows of a date meet in as few files as their sizes allow.
        rows.withColumn("batch", F.lit(batch_id)).hint("rebalance", "ingest_date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("ingest_date", "batch").parquet(zone)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("ingest_date", utc_date(F.col("arrived_at")))
        days = [row[0] for row in dated.select("ingest_date").distinct().collect()]
        firsts = dated.dropDuplicates(RECORD_KEY)
        for zone, columns in ((staging, STAGED_RECORD_DDL), (quarantine, QUARANTINED_RECORD_DDL)):
            known = read_batches(spark, zone, columns).where(F.col("ingest_date").isin(days) & (F.col("batch") != batch_id))
            firsts = firsts.join(known.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        decoded = decode_records(firsts).persist()
        try:
            readable = decoded.where(F.col("reason").isNull())
            write(
                readable.select(*RECORD_KEY, "partition_key", "arrived_at", *RAW_COLUMNS, "ingest_date"), staging, batch_id
            )
            unreadable = decoded.where(F.col("reason").isNotNull())
            write(
                unreadable.select(*RECORD_KEY, "arrived_at", "reason", F.col("text").alias("data"), "ingest_date"),
                quarantine,
                batch_id,
            )
        finally:
            decoded.unpersist()

    return _start(record_stream, checkpoint, trigger, fn=write_batch).start()


def _overwrite_result(out: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer for complete-mode results: each batch replaces the table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return write


def count_arrivals(record_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Records delivered per shard and UTC arrival hour, kept current in ``out``."""
    counts = record_stream.groupBy("shard_id", hour_start_utc(F.col("arrived_at")).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("records")
    )
    return _start(counts, checkpoint, trigger, mode="complete", fn=_overwrite_result(out)).start()


SEEN_TRIP_DDL = "md5 STRING, batch INT"
TRIP_COUNT_DDL = "region STRING, date DATE, trips BIGINT, batch INT"


def count_trips_per_region_day(
    record_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count distinct accepted trips per region member and trip date; ``trip_counts`` reads the result.

    Records are decoded and validated like batch rows. Each batch looks its
    fingerprints up among those counted before, and adds only what is new:
    redeliveries, resends and repeats count once, and a trip arriving weeks late
    still counts. No streaming state is kept, and a batch that runs again
    replaces what it added.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_records(batch, apply_null_tokens=False).where(F.col("reason").isNull())
        # Redeliveries are exact copies, so only first deliveries are validated and fingerprinted.
        firsts = decoded.select(*RECORD_KEY, *RAW_COLUMNS).dropDuplicates(RECORD_KEY)
        trips = enrich(classified(staged(firsts.select(*RAW_COLUMNS))))
        found = checkpointed(trips.select("md5", "region_member", "trip_date").dropDuplicates(["md5"]))
        counted = read_batches(spark, f"{out}/seen", SEEN_TRIP_DDL).where(F.col("batch") != batch_id)
        with session_settings(spark, LOOKUP_SETTINGS):
            known = rows_known_to(found, "md5", found.count(), counted, "md5")
            fresh = checkpointed(found.join(known, "md5", "left_anti"))
        seen = fresh.select("md5").sortWithinPartitions("md5").write.options(**index_options("md5"))
        seen.mode("overwrite").parquet(batch_folder(f"{out}/seen", batch_id))
        counts = fresh.groupBy(F.col("region_member").alias("region"), F.col("trip_date").alias("date"))
        counts = counts.agg(F.count("*").alias("trips")).coalesce(1)
        counts.write.mode("overwrite").parquet(batch_folder(f"{out}/counts", batch_id))

    return _start(record_stream, checkpoint, trigger, fn=add_batch).start()


def trip_counts(spark: SparkSession, out: str) -> DataFrame:
    """``region``, ``date`` and ``trips``, as ``count_trips_per_region_day`` has kept them in ``out``."""
    return read_batches(spark, f"{out}/counts", TRIP_COUNT_DDL).groupBy("region", "date").agg(F.sum("trips").alias("trips"))


def _ensure_mart(spark: SparkSession, mart: str) -> None:
    if not mart_store.mart_exists(spark, mart):
        mart_store.create_mart(spark, mart)


def merge_stream_into_mart(
    spark: SparkSession,
    stream: DataFrame,
    mart: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    records: bool = False,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Keep the mart current: each micro-batch is validated, quarantined or merged.

    ``stream`` holds landing rows, or trip records when ``records`` is true
    (unreadable records are quarantined with their reason). A stream that only
    announces what has landed needs ``rows_of``, which fetches the landing rows
    of a micro-batch (see ``streaming.uploads``). Null tokens and
    acceptance rules are those of the batch jobs, so streamed and batch loads
    give the same facts. New members are appended before facts.
    """
    _ensure_mart(spark, mart)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if rows_of is not None:
            batch = rows_of(batch)
        if records:
            rows = decode_records(batch, apply_null_tokens=False).select(
                *RAW_COLUMNS, *RECORD_KEY, "arrived_at", "text", F.col("reason").alias("_record_reason")
            )
        else:
            rows = batch.withColumn("_record_reason", F.lit(None).cast("string"))
        checked = classified(staged(rows)).persist()
        try:
            reason = F.coalesce(F.col("_record_reason"), F.col("reason"))
            (
                checked.where(reason.isNotNull())
                .select(*[c for c in QUARANTINED_ORIGIN if c in checked.columns], *RAW_COLUMNS, reason.alias("reason"))
                .write.mode("overwrite")
                .parquet(batch_folder(quarantine, batch_id))
            )
            jobs.load_merge(spark, enrich(checked.where(reason.isNull()).drop("_record_reason")), mart)
        finally:
            checked.unpersist()

    return _start(stream, checkpoint, trigger, fn=merge_batch).start()
