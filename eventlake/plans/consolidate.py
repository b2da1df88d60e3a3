"""Consolidate: copy newly landed staging files into a curated zone.

The staging zone gets small files per micro-batch and partition; the curated
zone keeps the same rows laid out by event date in few files per date, for
readers that prune by date. Only staging files no earlier run copied are
read (file-stream checkpoint); the schema comes from the staging files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.plans.capture import capture_tables, read_zone, staging_schema
from eventlake.session import new_work_dir, use_streaming_defaults
from eventlake.sinks.files import partitioned_parquet_sink
from eventlake.sources.files import parquet_stream_scan
from eventlake.streaming.runner import RunResult, run_available


def consolidate_stream(stream: DataFrame) -> DataFrame:
    """Bring each date's rows together for writing. Adaptive execution splits a large
    date over as many writers as its bytes need
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each), at most one for each
    task that read a part of it."""
    return stream.hint("rebalance", "date")


def run_consolidate(spark: SparkSession, staging: str, curated: str, checkpoint: str,
                    schema: T.StructType | None = None) -> RunResult:
    """One consolidation run over the staging files not yet copied."""
    use_streaming_defaults(spark)
    stream = consolidate_stream(parquet_stream_scan(spark, staging, schema))
    return run_available(partitioned_parquet_sink(stream, curated, ["date"], checkpoint))


def consolidate_tables(spark: SparkSession, tables_dir: str, root: str):
    schemas = capture_tables(spark, tables_dir, root)
    run_consolidate(spark, f"{root}/staging", f"{root}/curated", f"{root}/checkpoints/consolidate")
    return schemas


def consolidate_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The curated zone after capture and one consolidation run."""
    root = new_work_dir(spark, "consolidate", work_dir)
    schemas = consolidate_tables(spark, tables_dir, root)
    return read_zone(spark, f"{root}/curated", schemas)


def read_date_range(spark: SparkSession, curated: str, start: str, end: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Curated rows with ``start <= date <= end``; only those partitions are read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(curated)
    return df.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def curated_date_range_read(spark: SparkSession, tables_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Curated rows of 2024-03-10 .. 2024-03-12, pruned to those partitions."""
    root = new_work_dir(spark, "curated-read", work_dir)
    schemas = consolidate_tables(spark, tables_dir, root)
    return read_date_range(spark, f"{root}/curated", "2024-03-10", "2024-03-12",
                           staging_schema(schemas))
