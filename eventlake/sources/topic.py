"""Reading a topic of records as a stream.

Live topics are read with Spark's Kafka source (``format="kafka"``, needs the
``spark-sql-kafka`` package). Archived records kept as Parquet with the same
columns are read with a file stream and filtered to the topic, so jobs run
unchanged against either.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a broker record as Spark's Kafka source returns them with
# includeHeaders=true.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])


def topic_scan(spark: SparkSession, topic: str | None, format: str = "parquet",
               options: Mapping[str, str] | None = None,
               path: str | None = None) -> DataFrame:
    """Stream the records of a topic (all topics if None) from the earliest position.

    ``format="kafka"``: subscribes with headers on; connection and security
    settings (bootstrap servers, SASL, group id) come in ``options``.
    ``format="parquet"``: streams archived records under ``path`` (a folder;
    ``options`` may carry e.g. ``pathGlobFilter``) and keeps the topic's rows.
    """
    opts = dict(options or {})
    if format == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribePattern" if topic is None else "subscribe", topic or ".*")
                  .option("startingOffsets", "earliest")
                  .option("includeHeaders", "true"))
        return reader.options(**opts).load()
    if path is None:
        raise ValueError("path is required for archived records")
    stream = spark.readStream.schema(RECORD_SCHEMA).options(**opts).format(format).load(path)
    return stream if topic is None else stream.where(F.col("topic") == topic)
