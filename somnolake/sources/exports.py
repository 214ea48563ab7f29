"""Delivered-record tables with landing metadata, read as bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.schema import DEVICE_FIELDS, INGESTED_AT, SOURCE_FILE

EXPORTS_TABLE = "device_exports"
CONSENT_TABLE = "consent_registry"
ERASURE_TABLE = "erasure_requests"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered-record table: 23 device fields, ``source_file`` and ``landed_at_utc``."""
    return read_table(spark, data_dir, EXPORTS_TABLE)


def exports_as_bronze(exports: DataFrame) -> DataFrame:
    """Bronze layout of a delivered-record table.

    ``landed_at_utc`` (when the file appeared in the landing area) stands for
    the ingestion time and ``source_file`` for the file lineage, so the 23
    device fields are followed by ``_ingested_at_utc`` and ``_source_file``
    exactly as the streaming ingest writes them.
    """
    return exports.select(
        *[F.col(c) for c in DEVICE_FIELDS],
        F.col("landed_at_utc").alias(INGESTED_AT),
        F.col("source_file").alias(SOURCE_FILE),
    )


def read_bronze_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports_as_bronze(read_exports(spark, data_dir))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for one table.

    The file source needs a directory or a glob; a single-file table such as
    ``device_exports.parquet`` is turned into a glob that matches just it.
    """
    p = path.rstrip("/")
    if p.endswith(".parquet") and not any(ch in p for ch in "*?[{"):
        return p[:-1] + "[" + p[-1] + "]"
    return p


def read_exports_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered-record table as a stream of its files (schema taken from the table)."""
    path = f"{data_dir.rstrip('/')}/{EXPORTS_TABLE}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(path))
