"""Named reports about how data was delivered: name variants and the trips they
double, files delivered twice, what repeated uploads changed, and records resent
by producers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.trips import staged
from tripmart.plans.trip_queries import landing_trips
from tripmart.plans.trip_sql import ACCEPTED_TRIPS_CTE, with_trips
from tripmart.schemas import RAW_COLUMNS
from tripmart.session import broadcast_if_small, checkpointed, read_table
from tripmart.sources import tables
from tripmart.sources.uploaded_files import read_uploaded


@F.pandas_udf(T.StringType())
def canonical_name(values: pd.Series) -> pd.Series:
    """NFC-composed, white space trimmed, lower-cased form of a name."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def member_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Region and datasource values that differ only by surrounding spaces, case or Unicode composition.

    Values are counted first, so the Python step sees each distinct value
    once, however many rows carry it.
    """
    rows = staged(tables.landing(spark, folder))
    pairs = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("region").alias("field"), F.col("region").alias("value")),
                F.struct(F.lit("datasource").alias("field"), F.col("datasource").alias("value")),
            )
        ).alias("p")
    ).select("p.field", "p.value")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("field", "value").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    named = counts.withColumn("canonical", canonical_name(F.col("value")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("field", "canonical"))
    return named.withColumn("_variants", variants).where(F.col("_variants") >= 2).select(
        "field", "value", "canonical", "rows"
    )


MEMBER_NAME_VARIANTS_SQL = f"""WITH {ACCEPTED_TRIPS_CTE},
vals AS (
  SELECT 'region' AS field, region AS value FROM staged WHERE region IS NOT NULL
  UNION ALL SELECT 'datasource', datasource FROM staged WHERE datasource IS NOT NULL
),
counted AS (
  SELECT field, value, lower(regexp_replace(nfc_normalize(value), '^\\s+|\\s+$', '', 'g')) AS canonical,
         count(*) AS rows
  FROM vals GROUP BY field, value
)
SELECT field, value, canonical, rows FROM counted
WHERE (field, canonical) IN (SELECT field, canonical FROM counted GROUP BY ALL HAVING count(*) >= 2)"""


def double_counted_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that got several business keys because their names or numbers were written differently.

    Coordinates are compared as numbers and names in canonical form. The Python
    step sees each distinct name once; trips get the result by a join.
    """
    texts = staged(tables.landing(spark, folder)).select(F.explode(F.array("region", "datasource")).alias("name"))
    names = broadcast_if_small(
        checkpointed(texts.where("name is not null").distinct().withColumn("canonical", canonical_name(F.col("name"))))
    )
    numbers = ["origin_x", "origin_y", "destination_x", "destination_y"]
    places = ["origin_lon", "origin_lat", "destination_lon", "destination_lat"]
    trips = landing_trips(spark, folder).select("business_key", "region", "datasource", "datetime", *numbers, *places).distinct()
    for field in ("region", "datasource"):
        canonical = names.select(F.col("name").alias(field), F.col("canonical").alias(f"_{field}"))
        trips = trips.join(canonical, field, "left").withColumn(f"_{field}", F.coalesce(f"_{field}", F.lit("")))

    def differs(*columns: str) -> Column:
        text = F.struct(*columns)
        return ~F.min(text).eqNullSafe(F.max(text))

    causes = {"region": ["region"], "coordinates": numbers, "datasource": ["datasource"]}
    return (
        trips.groupBy("_region", "_datasource", "datetime", *places)
        .agg(
            F.sort_array(F.collect_set("business_key")).alias("business_keys"),
            F.array_compact(F.array(*[F.when(differs(*c), F.lit(name)) for name, c in causes.items()])).alias("causes"),
        )
        .where(F.size("business_keys") >= 2)
        .select(F.get("business_keys", F.lit(0)).alias("first_key"), "business_keys", F.size("business_keys").alias("n_keys"), "causes")
    )


def _canonical_sql(name: str) -> str:
    return f"lower(regexp_replace(nfc_normalize(coalesce({name}, '')), '^\\s+|\\s+$', '', 'g'))"


DOUBLE_COUNTED_TRIPS_SQL = with_trips(
    f"""SELECT min(business_key) AS first_key, list_sort(list(DISTINCT business_key)) AS business_keys,
       CAST(count(DISTINCT business_key) AS INTEGER) AS n_keys,
       list_filter([CASE WHEN count(DISTINCT coalesce('=' || region, '')) > 1 THEN 'region' END,
                    CASE WHEN count(DISTINCT [origin_x, origin_y, destination_x, destination_y]) > 1 THEN 'coordinates' END,
                    CASE WHEN count(DISTINCT coalesce('=' || datasource, '')) > 1 THEN 'datasource' END],
                   lambda cause: cause IS NOT NULL) AS causes
FROM trips
GROUP BY {_canonical_sql("region")}, {_canonical_sql("datasource")}, datetime,
         origin_lon, origin_lat, destination_lon, destination_lat
HAVING count(DISTINCT business_key) > 1"""
)


def changed_lines(files: DataFrame) -> DataFrame:
    """Row by row, how a repeated upload (``name_retry1.csv``) differs from its original (``name.csv``).

    ``files`` are whole uploaded files. Only files that have a partner are
    parsed, each once; the rows of both then meet by original and row number.
    """
    names = files.select("source_file")
    retries = names.where(F.col("source_file").endswith("_retry1.csv")).select(
        F.col("source_file").alias("retry"), F.regexp_replace("source_file", r"_retry1\.csv\z", ".csv").alias("original")
    )
    pairs = retries.join(names, retries.original == names.source_file, "left_semi")
    # A retry can have a retry of its own, so a file may stand on both sides.
    sides = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("original").alias("source_file"), "original", F.lit("first").alias("side")),
                F.struct(F.col("retry").alias("source_file"), "original", F.lit("retry").alias("side")),
            )
        )
    )
    rows = read_uploaded(files.join(sides.select("source_file").distinct(), "source_file", "left_semi"))
    line = F.struct("reason", *RAW_COLUMNS)
    both = (
        rows.join(sides, "source_file")
        .groupBy(F.col("original").alias("source_file"), "row_no")
        .agg(*[F.first(F.when(F.col("side") == side, line), ignorenulls=True).alias(side) for side in ("first", "retry")])
    )
    columns = F.array_compact(
        F.array(*[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"retry.{c}")), F.lit(c)) for c in RAW_COLUMNS])
    )
    change = F.when(F.col("first").isNull(), "added").when(F.col("retry").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("first").eqNullSafe(F.col("retry"))).select(
        "source_file", "row_no", change.alias("change"), F.when(change == "changed", columns).alias("changed_columns")
    )


def compare_retried_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the repeated upload of a landing file added, removed or changed."""
    return changed_lines(read_table(spark, folder, "landing_files"))


def _row_hash(seed: int) -> Column:
    """A 64-bit hash of the five text fields that tells NULL from any text."""
    parts = []
    for c in RAW_COLUMNS:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")


def retry_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different landing files whose rows are the same multiset of text values.

    Each file gets an order-independent signature: its row count and two
    sums of independent 64-bit row hashes. Files are then paired by an equi
    join on the signature, so only files with equal content meet.
    """
    landing = tables.landing(spark, folder)
    signatures = landing.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum(_row_hash(1)).alias("_h1"),
        F.sum(_row_hash(2)).alias("_h2"),
        F.min("landed_at").alias("_landed_at"),
    )
    a, b = signatures.alias("a"), signatures.alias("b")
    pairs = a.join(
        b,
        (F.col("a.rows") == F.col("b.rows"))
        & (F.col("a._h1") == F.col("b._h1"))
        & (F.col("a._h2") == F.col("b._h2"))
        & (F.col("a.source_file") < F.col("b.source_file")),
    )
    return pairs.select(
        F.col("a.source_file").alias("first_file"),
        F.col("b.source_file").alias("second_file"),
        F.col("a.rows").alias("rows"),
        ((F.unix_micros("b._landed_at") - F.unix_micros("a._landed_at")) / F.lit(3.6e9)).alias("hours_apart"),
    )


RETRY_FILE_DETECTION_SQL = """WITH contents AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
         list(to_json([region, origin_coord, destination_coord, datetime, datasource])
              ORDER BY to_json([region, origin_coord, destination_coord, datetime, datasource])) AS content
  FROM landing_trips GROUP BY source_file
)
SELECT a.source_file AS first_file, b.source_file AS second_file, a.rows,
       (epoch(b.landed_at) - epoch(a.landed_at)) / 3600.0 AS hours_apart
FROM contents a JOIN contents b ON a.content = b.content AND a.source_file < b.source_file"""


def trip_record_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that producers sent as two or more different records.

    Redeliveries of one (shard, sequence number) are collapsed first; the
    payloads are then grouped by their exact bytes.
    """
    records = tables.records(spark, folder).select("shard_id", "sequence_number", "arrived_at", "data").distinct()
    return (
        records.groupBy("data")
        .agg(
            F.count(F.lit(1)).cast("long").alias("records"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("records") >= 2)
        .select(F.make_valid_utf8(F.col("data").cast("string")).alias("data"), "records", "first_arrival", "last_arrival")
    )


TRIP_RECORD_RESENDS_SQL = """SELECT decode(data) AS data, count(*) AS records,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM (SELECT DISTINCT shard_id, sequence_number, arrived_at, data FROM trip_records)
GROUP BY data HAVING count(*) >= 2"""
