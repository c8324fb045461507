"""Named queries that run the streaming jobs over the given tables.

Each query streams a table from its folder with an ``availableNow``
trigger, so the stream processes everything present and stops; it then
starts the same query again from its checkpoint, which must find nothing
new, and returns what the sinks hold. The ``*_SQL`` constants state the
expected results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import hour_start_utc
from tripmart.plans.trip_sql import ACCEPTED_TRIPS_CTE, NULL_TOKENS_SQL
from tripmart.schemas import LANDING_SCHEMA, RAW_COLUMNS, TRIP_RECORD_SCHEMA
from tripmart.session import broadcast_if_small, work_dir
from tripmart.sources import mart_store, tables
from tripmart.streaming import jobs as stream_jobs
from tripmart.streaming import uploads
from tripmart.streaming.sources import table_stream


def _run_twice(start) -> None:
    """Run a stream to the end, then resume it from its checkpoint (which must add nothing)."""
    for _ in range(2):
        query = start()
        query.awaitTermination()


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, tables.RECORDS, TRIP_RECORD_SCHEMA)


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, tables.LANDING, LANDING_SCHEMA)


def publish_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing row as a JSON record with the constant partition key, read back from the sink."""
    root = work_dir(spark, "publish")
    _run_twice(lambda: stream_jobs.publish_records(_landing(spark, folder), f"{root}/records", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/records").select("partition_key", "data")


def _consume(spark: SparkSession, folder: str) -> str:
    root = work_dir(spark, "consume")
    _run_twice(
        lambda: stream_jobs.consume_records(
            spark, _records(spark, folder), f"{root}/staging", f"{root}/quarantine", f"{root}/checkpoint"
        )
    )
    return root


def consume_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Readable records of the stream, once per (shard, sequence number), as staged text rows."""
    root = _consume(spark, folder)
    return stream_jobs.read_batches(spark, f"{root}/staging", stream_jobs.STAGED_RECORD_DDL).select(
        "shard_id", "sequence_number", "partition_key", "arrived_at", *RAW_COLUMNS
    )


def stream_quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records that cannot be decoded into a trip row, with the reason."""
    root = _consume(spark, folder)
    return stream_jobs.read_batches(spark, f"{root}/quarantine", stream_jobs.QUARANTINED_RECORD_DDL).select(
        "shard_id", "sequence_number", "arrived_at", "reason", "data"
    )


def stream_hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records per shard and UTC arrival hour, split into first deliveries and redeliveries.

    One stream counts every delivery; the consumer's deduplicated output
    (staged and quarantined records) gives the distinct records.
    """
    root = _consume(spark, folder)
    counts = f"{root}/arrivals"
    _run_twice(lambda: stream_jobs.count_arrivals(_records(spark, folder), counts, f"{root}/arrivals-checkpoint"))
    firsts = (
        stream_jobs.read_batches(spark, f"{root}/staging", stream_jobs.STAGED_RECORD_DDL)
        .select("shard_id", "sequence_number", "arrived_at")
        .unionByName(
            stream_jobs.read_batches(spark, f"{root}/quarantine", stream_jobs.QUARANTINED_RECORD_DDL).select(
                "shard_id", "sequence_number", "arrived_at"
            )
        )
    )
    distinct = firsts.groupBy("shard_id", hour_start_utc(F.col("arrived_at")).alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("distinct_records")
    )
    delivered = spark.read.parquet(counts)
    return delivered.join(distinct, ["shard_id", "hour"], "left").select(
        "shard_id",
        "hour",
        "records",
        F.coalesce("distinct_records", F.lit(0)).cast("long").alias("distinct_records"),
        (F.col("records") - F.coalesce("distinct_records", F.lit(0))).cast("long").alias("redelivered"),
    )


def stream_trips_per_region_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accepted trips per region and trip date, maintained from the record stream."""
    root = work_dir(spark, "stream-counts")
    _run_twice(
        lambda: stream_jobs.count_trips_per_region_day(_records(spark, folder), f"{root}/counts", f"{root}/checkpoint")
    )
    return stream_jobs.trip_counts(spark, f"{root}/counts")


def mart_facts_by_member(spark: SparkSession, mart: str) -> DataFrame:
    """The mart's facts with their members named: sk_business, region, datasource, date, points."""
    m = mart_store.read_mart(spark, mart)
    regions = m.d_region.select(F.col("id").alias("sk_region"), "region_name")
    sources = m.d_datasource.select(F.col("id").alias("sk_datasource"), "datasource")
    dates = m.d_date.select(F.col("id").alias("sk_date"), "date")
    return (
        m.f_trips.join(broadcast_if_small(regions), "sk_region")
        .join(broadcast_if_small(sources), "sk_datasource")
        .join(broadcast_if_small(dates), "sk_date")
        .select("sk_business", "region_name", "datasource", "date", "origin", "destination")
    )


def stream_records_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart kept current from the record stream, starting empty: facts with their members."""
    root = work_dir(spark, "records-mart")
    _run_twice(
        lambda: stream_jobs.merge_stream_into_mart(
            spark, _records(spark, folder), f"{root}/mart", f"{root}/quarantine", f"{root}/checkpoint", records=True
        )
    )
    return mart_facts_by_member(spark, f"{root}/mart")


def stream_landing_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart kept current upload by upload, oldest first, starting empty: facts with their members."""
    root = work_dir(spark, "landing-mart")

    def announce_and_merge():
        uploads.announce_uploads(spark, tables.landing(spark, folder), f"{root}/uploads")
        return stream_jobs.merge_stream_into_mart(
            spark,
            uploads.upload_stream(spark, f"{root}/uploads"),
            f"{root}/mart",
            f"{root}/quarantine",
            f"{root}/checkpoint",
            rows_of=lambda batch: uploads.rows_of_uploads(tables.landing(spark, folder), batch),
        )

    _run_twice(announce_and_merge)
    return mart_facts_by_member(spark, f"{root}/mart")


def _record_fields(key: str) -> str:
    return f"json_extract(payload, '$.{key}')"


# Records decoded in SQL: ``firsts`` keeps one row per (shard, sequence
# number); ``decoded`` adds the reason and the five values.
DECODED_RECORDS_CTE = f"""firsts AS (
  SELECT DISTINCT shard_id, sequence_number, partition_key, arrived_at, data FROM trip_records
),
record_texts AS (
  SELECT *, TRY(decode(data)) AS text FROM firsts
),
record_payloads AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) THEN CAST(text AS JSON) END AS payload FROM record_texts
),
record_reasons AS (
  SELECT *,
         CASE WHEN payload IS NULL THEN 'invalid_json'
              WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
              WHEN {' OR '.join(f"{_record_fields(k)} IS NULL" for k in RAW_COLUMNS)} THEN 'missing_key'
              WHEN {' OR '.join(f"json_type({_record_fields(k)}) NOT IN ('VARCHAR', 'NULL')" for k in RAW_COLUMNS)}
                   THEN 'bad_value'
         END AS reason,
         {', '.join(f"json_extract_string(payload, '$.{k}') AS raw_{k}" for k in RAW_COLUMNS)}
  FROM record_payloads
),
record_rows AS (
  SELECT shard_id, sequence_number, partition_key, arrived_at, reason,
         {', '.join(f"CASE WHEN raw_{k} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE raw_{k} END AS {k}" for k in RAW_COLUMNS)}
  FROM record_reasons
)"""

CONSUME_TRIP_RECORDS_SQL = f"""WITH {DECODED_RECORDS_CTE}
SELECT shard_id, sequence_number, partition_key, arrived_at, {', '.join(RAW_COLUMNS)}
FROM record_rows WHERE reason IS NULL"""

STREAM_HOURLY_ARRIVALS_SQL = """SELECT shard_id, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour,
       count(*) AS records, count(DISTINCT sequence_number) AS distinct_records,
       count(*) - count(DISTINCT sequence_number) AS redelivered
FROM trip_records GROUP BY ALL"""

# The accepted-trip rules applied to decoded records instead of landing rows.
_RECORD_TRIPS_CTE = ACCEPTED_TRIPS_CTE.replace(
    "FROM landing_trips",
    "FROM (SELECT region, origin_coord, destination_coord, datetime, datasource, NULL AS source_file, "
    "arrived_at AS landed_at FROM record_rows WHERE reason IS NULL)",
)

STREAM_TRIPS_PER_REGION_DAY_SQL = f"""WITH {DECODED_RECORDS_CTE}, {_RECORD_TRIPS_CTE}
SELECT region_member AS region, trip_date AS date, count(DISTINCT md5) AS trips FROM trips GROUP BY ALL"""

_FACTS_BY_MEMBER_SELECT = """SELECT DISTINCT business_key AS sk_business, region_member AS region_name,
       datasource_member AS datasource, trip_date AS date,
       {'x': origin_lon, 'y': origin_lat} AS origin, {'x': destination_lon, 'y': destination_lat} AS destination
FROM trips"""

STREAM_RECORDS_TO_MART_SQL = f"""WITH {DECODED_RECORDS_CTE}, {_RECORD_TRIPS_CTE}
{_FACTS_BY_MEMBER_SELECT}"""

STREAM_LANDING_TO_MART_SQL = f"""WITH {ACCEPTED_TRIPS_CTE}
{_FACTS_BY_MEMBER_SELECT}"""
