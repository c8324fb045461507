"""The mart: five Parquet tables, kept in versions.

Tables are ``d_region``, ``d_datasource``, ``d_date``, ``f_trips_staging``
and ``f_trips``. Parquet tables have no identity columns, constraints or
multi-table transactions, so ids are computed by the loaders and integrity is
checked by ``operators.quality``.

A replacement writes all tables to a new version folder and then marks it as
ready with one empty file. Readers use the newest ready version, so they see the
old mart or the new one, never a mixture, and a replacement that stops anywhere
leaves the old mart in use. Merges append to the version in use, dimensions
before facts. One job at a time may write to a mart. Old versions stay until
somebody deletes them (``old_versions`` lists them).

Facts are indexed by business key (see ``key_index``), so that a merge need not
read the whole history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import MART_TABLES
from tripmart.session import broadcast_if_small, in_store, is_folder, session_settings
from tripmart.sources import tables
from tripmart.sources.key_index import index_options


READY = "_READY"
VERSION = "version-"

# Lets Spark answer a maximum from the files' footers.
_FOOTER_SETTINGS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def _versions(spark: SparkSession, mart: str) -> list[str]:
    """Folders of all versions, ready or not, oldest first."""
    store, location = in_store(spark, mart)
    if not store.exists(location):
        return []
    names = [entry.getPath().getName() for entry in store.listStatus(location)]
    return [f"{mart.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(VERSION)]


def _is_ready(spark: SparkSession, version: str) -> bool:
    store, marker = in_store(spark, f"{version}/{READY}")
    return store.exists(marker)


def version_in_use(spark: SparkSession, mart: str) -> str:
    """The folder whose tables readers see: the newest ready version, or ``mart`` itself if it has none."""
    ready = (version for version in reversed(_versions(spark, mart)) if _is_ready(spark, version))
    return next(ready, mart.rstrip("/"))


def old_versions(spark: SparkSession, mart: str) -> list[str]:
    """Version folders that a later ready version has replaced, to be deleted once no reader needs them."""
    return [version for version in _versions(spark, mart) if version < version_in_use(spark, mart)]


@dataclass
class MartTables:
    """The mart's tables as DataFrames."""

    d_region: DataFrame
    d_datasource: DataFrame
    d_date: DataFrame
    f_trips_staging: DataFrame
    f_trips: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MART_TABLES}


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = MART_TABLES[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, version: str, table: str) -> DataFrame:
    return spark.read.schema(MART_TABLES[table]).parquet(f"{version}/{table}")


def read_mart_table(spark: SparkSession, mart: str, table: str) -> DataFrame:
    return _read(spark, version_in_use(spark, mart), table)


def read_mart(spark: SparkSession, mart: str) -> MartTables:
    """All tables, of one version."""
    version = version_in_use(spark, mart)
    return MartTables(**{table: _read(spark, version, table) for table in MART_TABLES})


def mart_exists(spark: SparkSession, mart: str) -> bool:
    version = version_in_use(spark, mart)
    return all(is_folder(spark, f"{version}/{table}") for table in MART_TABLES)


def create_mart(spark: SparkSession, mart: str) -> None:
    """Create (or empty) all five tables."""
    replace_mart(MartTables(**{t: spark.createDataFrame([], schema) for t, schema in MART_TABLES.items()}), mart)


def _write(df: DataFrame, version: str, table: str, mode: str) -> None:
    rows, options = _conform(df, table), {}
    if table == "f_trips":
        rows, options = rows.sortWithinPartitions("sk_business"), index_options("sk_business")
    rows.write.mode(mode).options(**options).parquet(f"{version}/{table}")


def write_table(df: DataFrame, mart: str, table: str, mode: str) -> None:
    """Write one table of the version in use with its declared column types; ``mode`` is 'overwrite' or 'append'."""
    _write(df, version_in_use(df.sparkSession, mart), table, mode)


def replace_mart(tables: MartTables, mart: str, check: Callable[[SparkSession, str], None] | None = None) -> None:
    """Replace all tables at once.

    ``check`` gets the session and the folder of the written tables before
    readers see them. If it raises, or the job stops, the old mart stays in use.
    ``tables`` may be read from the old mart.
    """
    spark = tables.f_trips.sparkSession
    known = _versions(spark, mart)
    number = int(known[-1].rpartition(VERSION)[2]) + 1 if known else 1
    version = f"{mart.rstrip('/')}/{VERSION}{number:08}"
    for table, df in tables.as_dict().items():
        _write(df, version, table, "errorifexists")
    if check is not None:
        check(spark, version)
    store, marker = in_store(spark, f"{version}/{READY}")
    store.createNewFile(marker)


def largest_fact_id(spark: SparkSession, mart: str) -> int:
    """The largest id of the fact table, from the statistics in its files' footers; 0 if it is empty."""
    with session_settings(spark, _FOOTER_SETTINGS):
        return read_mart_table(spark, mart, "f_trips").agg(F.max("id")).first()[0] or 0


def compact_facts(facts: DataFrame, dates: DataFrame, path: str) -> None:
    """Write all ``facts`` to ``path`` by trip date, in as few files as their sizes allow.

    Rows stay as they are, repeats included. Facts whose date is unknown share
    one partition. A large date is split over several tasks.
    """
    known = dates.select(F.col("id").alias("sk_date"), "date")
    (
        facts.join(broadcast_if_small(known), "sk_date", "left")
        .select(*[f.name for f in MART_TABLES["f_trips"].fields], "date")
        .hint("rebalance", "date")
        .write.partitionBy("date")
        .parquet(path)
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Facts written by ``compact_facts``; a filter on ``date`` reads only its partitions."""
    return spark.read.schema(T.StructType([*MART_TABLES["f_trips"].fields, T.StructField("date", T.DateType())])).parquet(path)


def existing_mart(
    d_region: DataFrame, d_datasource: DataFrame, d_date: DataFrame, f_trips: DataFrame, spark: SparkSession
) -> MartTables:
    """A mart made of tables kept elsewhere, with an empty staging table."""
    return MartTables(
        d_region=_conform(d_region, "d_region"),
        d_datasource=_conform(d_datasource, "d_datasource"),
        d_date=_conform(d_date, "d_date"),
        f_trips_staging=spark.createDataFrame([], MART_TABLES["f_trips_staging"]),
        f_trips=_conform(f_trips, "f_trips"),
    )


def stored_mart(spark: SparkSession, folder: str) -> MartTables:
    """The mart that the ``mart_*`` tables of ``folder`` hold."""
    return existing_mart(
        tables.mart_regions(spark, folder),
        tables.mart_datasources(spark, folder),
        tables.mart_dates(spark, folder),
        tables.mart_trips(spark, folder),
        spark,
    )


def named_facts(mart: MartTables) -> DataFrame:
    """The facts with the names of the members that their keys name."""
    return (
        mart.f_trips.join(broadcast_if_small(mart.d_region.withColumnRenamed("id", "sk_region")), "sk_region")
        .join(broadcast_if_small(mart.d_datasource.withColumnRenamed("id", "sk_datasource")), "sk_datasource")
        .join(broadcast_if_small(mart.d_date.withColumnRenamed("id", "sk_date")), "sk_date")
    )


def register_catalog(spark: SparkSession, mart: str, database: str = "tripmart") -> list[str]:
    """Register the mart's tables in the session catalog as Parquet tables over their folders.

    Existing registrations are replaced; the data is not touched. The tables are
    those of the version in use, so register them again after a replacement.
    Returns the qualified table names, so SQL users can query ``tripmart.f_trips``.
    """
    version = version_in_use(spark, mart)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, schema in MART_TABLES.items():
        name = f"`{database}`.`{table}`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = f"{version}/{table}".replace("'", "\\'")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")
        names.append(f"{database}.{table}")
    return names
