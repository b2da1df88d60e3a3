"""Hourly event-time counts per product, closed behind a watermark.

A streaming aggregate over the staging zone: one-hour event-time windows
per product, emitted once (append mode) when the watermark — the latest
event time seen minus an allowed delay — passes the window's end. Events
older than the watermark when they arrive are dropped, which bounds the
state the job keeps. Contrast ``hourly_transmission_counts``, which
recounts everything in batch and drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.operators.aggregates import outcome_counts
from eventlake.session import use_streaming_defaults
from eventlake.sources.files import parquet_stream_scan
from eventlake.streaming.runner import RunResult, run_available

DEFAULT_DELAY = "6 hours"


def hourly_counts_stream(stream: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    events = stream.select("time", F.col("payload.data.product_code").alias("product_code"),
                           F.col("payload.data.company_code").alias("company_code"))
    windowed = events.withWatermark("time", delay).withColumn("w", F.window("time", "1 hour"))
    counts = outcome_counts(windowed, ["w", "product_code"], F.col("company_code"))
    return counts.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                         "product_code", "n_events", "n_success", "n_error")


def run_hourly_counts(spark: SparkSession, staging: str, out: str, checkpoint: str,
                      schema: T.StructType | None = None, delay: str = DEFAULT_DELAY) -> RunResult:
    """One run: new staging files -> closed hourly windows appended to ``out``."""
    use_streaming_defaults(spark)
    stream = hourly_counts_stream(parquet_stream_scan(spark, staging, schema), delay)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return run_available(writer)
