"""File streams: Parquet zones and landed JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.user_events import parse_user_event_lines


def parquet_infer_scan(spark: SparkSession, path: str) -> DataFrame:
    """Open a (partitioned) Parquet zone in batch mode; its schema includes
    the partition columns."""
    return spark.read.parquet(path)


def parquet_stream_scan(spark: SparkSession, path: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """Stream the Parquet files of a zone that no earlier run has read.

    Without ``schema`` it is taken from the zone's existing files, partition
    columns included.
    """
    if schema is None:
        schema = parquet_infer_scan(spark, path).schema
    return spark.readStream.schema(schema).parquet(path)


def json_lines_stream_scan(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed JSON-lines files as parsed user events.

    Files are read as text and each line is parsed under the declared
    four-field schema (see :func:`parse_user_event_lines`), so malformed
    lines become NULL rows instead of failing or splitting. Carries the
    file's path and landing (modification) time. Files are found
    recursively under ``path``; folder names are not parsed as columns.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )
    return parse_user_event_lines(lines)
