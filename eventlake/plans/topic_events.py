"""Shared views of the archived transmitted-filing topic.

An *event* is a distinct non-NULL envelope id on the main topic, represented
by its earliest delivery (least broker timestamp, then partition, then
offset). Reports count events, never deliveries, so redelivered records do
not inflate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.envelope import event_date, header_text, parse_instant
from eventlake.functions.payloads import SubjectSchemas, decode_payloads, subject_schemas
from eventlake.operators.dedup import first_by_order
from eventlake.session import use_utc
from eventlake.sources.tables import read_table

# Topic and registry subject names of the filing pipeline.
MAIN_TOPIC = "filing.transmitted"
EVENT_SUBJECT = "filing.transmitted-value"
REPORT_TOPIC = "transmission.report"
REPORT_SUBJECT = "transmission.report-value"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "topic_records")


def main_topic(df: DataFrame) -> DataFrame:
    return df.where(F.col("topic") == MAIN_TOPIC)


def event_schemas(spark: SparkSession, tables_dir: str,
                  subject: str = EVENT_SUBJECT) -> SubjectSchemas:
    return subject_schemas(read_table(spark, tables_dir, "schema_versions"), subject)


def representative_deliveries(recs: DataFrame) -> DataFrame:
    """One row per distinct non-NULL main-topic id: its earliest delivery.

    Only the columns the event reports use are carried into the shuffle;
    Catalyst prunes those a caller does not read.
    """
    slim = main_topic(recs).select(
        header_text("headers", "id").alias("id"),
        "timestamp", "partition", "offset", "key", "value",
        header_text("headers", "time").alias("time_text"),
        header_text("headers", "type").alias("type"),
        header_text("headers", "source").alias("source"),
    ).where(F.col("id").isNotNull())
    return first_by_order(slim, ["id"], [F.col("timestamp"), F.col("partition"), F.col("offset")])


def transmitted_events(recs: DataFrame, schemas: SubjectSchemas | None = None) -> DataFrame:
    """Events with typed time, UTC date and, given schemas, decoded fields
    (``product_code``, ``company_code``, ``channel``; NULL when undecodable)."""
    ev = (representative_deliveries(recs)
          .withColumn("time", parse_instant("time_text"))
          .withColumn("date", event_date("time")))
    if schemas is not None:
        ev = (decode_payloads(ev, schemas)
              .withColumn("product_code", F.col("payload.data.product_code"))
              .withColumn("company_code", F.col("payload.data.company_code"))
              .withColumn("channel", F.col("payload.data.channel")))
    return ev


EVENT_COLUMNS = ("id", "timestamp", "partition", "offset", "key", "time", "date", "type",
                 "source", "decoded", "product_code", "company_code", "channel")


def event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the archived topic with all their columns. Spark decodes payloads
    only for reports that read a payload field."""
    events = transmitted_events(records(spark, tables_dir), event_schemas(spark, tables_dir))
    return events.select(*EVENT_COLUMNS)
