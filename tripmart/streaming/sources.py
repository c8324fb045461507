"""Streaming sources over Parquet tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.session import is_folder, table_path
from tripmart.sources.landing_files import CSV_OPTIONS, CSV_SCHEMA, with_file


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet table ``name`` in ``folder``.

    The table is a folder of part files, where later files join the stream, or
    a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def landing_csv_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing CSV files as they arrive in ``folder``, in the columns of ``read_landing_csv``.

    The file source reads each file name once, so a file delivered again must
    arrive under a new name. Values stay text; null tokens are applied by the
    jobs downstream, as in batch ingest.
    """
    reader = spark.readStream.schema(CSV_SCHEMA).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file(reader.csv(folder))
