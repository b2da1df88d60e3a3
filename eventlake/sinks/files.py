"""Stream sinks: date-partitioned Parquet zones, changelogs and topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlake.sinks import fs


def partitioned_parquet_sink(stream: DataFrame, path: str, by: Sequence[str],
                             checkpoint: str) -> DataStreamWriter:
    """Append rows as Parquet under ``by=value`` folders.

    The file sink commits each micro-batch's files in its own log, so a
    replayed batch is never visible twice and readers of ``path`` see only
    committed files.
    """
    return (stream.writeStream.format("parquet").partitionBy(*by)
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", checkpoint))


def changelog_sink(stream: DataFrame, target: str, checkpoint: str) -> DataStreamWriter:
    """Emit the rows an update-mode query changed in each micro-batch.

    ``target="console"`` prints them untruncated. Otherwise each batch is
    written as Parquet to ``target/batch_id=<n>``. A replayed batch whose
    folder is already committed is skipped, so the changelog holds each
    batch once.
    """
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if target == "console":
        return writer.format("console").option("truncate", "false")
    base = target.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{base}/batch_id={batch_id}"
        if fs.exists(batch.sparkSession, f"{folder}/_SUCCESS"):
            batch.write.format("noop").mode("overwrite").save()
            return
        batch.write.mode("overwrite").parquet(folder)

    return writer.foreachBatch(write_batch)


def topic_publish(stream: DataFrame, topic: str, checkpoint: str, format: str = "kafka",
                  options: Mapping[str, str] | None = None,
                  path: str | None = None) -> DataStreamWriter:
    """Publish ``value`` and ``headers`` (and ``key`` if present) to a topic.

    ``format="kafka"`` sends to the broker with connection settings from
    ``options`` (needs the ``spark-sql-kafka`` package). Otherwise the
    messages, with any other columns kept, go through
    :func:`changelog_sink` to ``path``.
    """
    if format == "kafka":
        cols = [c for c in ("key", "value", "headers") if c in stream.columns]
        return (stream.select(*cols).writeStream.format("kafka").outputMode("update")
                .option("topic", topic).options(**dict(options or {}))
                .option("checkpointLocation", checkpoint))
    if path is None:
        raise ValueError("path is required when not publishing to a broker")
    return changelog_sink(stream.withColumn("topic", F.lit(topic)), path, checkpoint)
