"""Transmission report: running totals per product, published as messages.

Streams the staging zone's new files, keeps per-product totals in
checkpointed state (update mode), and in each micro-batch writes the groups
that changed: their new totals to a changelog and, framed as Avro messages
with envelope headers, to the outbound topic. Totals count events: total,
"success" (company 341) and "error" (company 350). The grouping keys are an
argument; the default groups by product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.envelope import report_headers
from eventlake.functions.payloads import SubjectSchemas, encode_framed, subject_schemas
from eventlake.operators.aggregates import outcome_counts
from eventlake.operators.ranking import latest_per_key
from eventlake.operators.relational import pack_record
from eventlake.plans.capture import capture_tables, staging_schema
from eventlake.plans.topic_events import REPORT_SUBJECT, REPORT_TOPIC
from eventlake.session import new_work_dir, use_streaming_defaults
from eventlake.sinks import fs
from eventlake.sinks.tables import consume
from eventlake.sources.files import parquet_stream_scan
from eventlake.sources.tables import read_table
from eventlake.streaming.runner import RunResult, for_each_batch, run_available

DEFAULT_KEYS = {"product_code": "payload.data.product_code"}
COMPANY_PATH = "payload.data.company_code"


def running_counts(stream: DataFrame, keys: Mapping[str, str] = DEFAULT_KEYS,
                   company: str = COMPANY_PATH) -> DataFrame:
    """Streaming totals per key: n_events, n_success, n_error.

    Only the key and company leaves are read from the nested payload, so the
    scan prunes every other column.
    """
    selected = stream.select(*[F.col(p).alias(k) for k, p in keys.items()],
                             F.col(company).alias("_company"))
    return outcome_counts(selected, list(keys), F.col("_company"))


def report_messages(changed: DataFrame, schemas: SubjectSchemas,
                    key: str = "product_code") -> DataFrame:
    """Framed Avro messages for changed totals with a non-NULL key.

    The value is ``{data: <the row's fields>}`` under the subject's latest
    schema; headers carry a fresh id and the emission time.
    """
    rows = changed.where(F.col(key).isNotNull())
    record = pack_record(["product_code", "n_events", "n_success", "n_error"])
    return rows.select(
        F.col(key),
        F.lit(REPORT_TOPIC).alias("topic"),
        encode_framed(record, schemas).alias("value"),
        report_headers().alias("headers"),
    )


def run_report(spark: SparkSession, staging: str, out_dir: str, checkpoint: str,
               schema: T.StructType | None = None,
               message_schemas: SubjectSchemas | None = None,
               keys: Mapping[str, str] = DEFAULT_KEYS,
               publish_format: str = "parquet",
               publish_options: Mapping[str, str] | None = None) -> RunResult:
    """One report run: new staging files -> changed totals (and messages).

    Changed totals go to ``out_dir/changelog/batch_id=<n>``; messages go to
    the outbound topic (``publish_format="kafka"``) or to
    ``out_dir/messages/batch_id=<n>``. A replayed batch whose output is
    already committed is not written again.
    """
    use_streaming_defaults(spark)
    totals = running_counts(parquet_stream_scan(spark, staging, schema), keys)
    key_names = list(keys)

    def emit(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        changed = changed.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        folder = f"{out_dir}/changelog/batch_id={batch_id}"
        if fs.exists(session, f"{folder}/_SUCCESS"):
            consume(changed)
        else:
            changed.write.mode("overwrite").parquet(folder)
        if message_schemas is None:
            return
        committed = session.read.parquet(folder)
        messages = report_messages(committed, message_schemas, key_names[0])
        if publish_format == "kafka":
            (messages.select("value", "headers").write.format("kafka")
             .option("topic", REPORT_TOPIC).options(**dict(publish_options or {})).save())
            return
        mfolder = f"{out_dir}/messages/batch_id={batch_id}"
        if not fs.exists(session, f"{mfolder}/_SUCCESS"):
            messages.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
                .write.mode("overwrite").parquet(mfolder)

    writer = for_each_batch(totals, emit).outputMode("update")
    return run_available(writer, checkpoint)


def read_changelog(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every changed-total row emitted so far, with its ``batch_id``."""
    return spark.read.parquet(f"{out_dir}/changelog")


def latest_totals(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's last emitted totals (rows hold totals, so never summed)."""
    cols = [*keys, "n_events", "n_success", "n_error"]
    return latest_per_key(changelog, list(keys), "batch_id", "n_events", cols + ["batch_id"]) \
        .select(*cols)


def report_tables(spark: SparkSession, tables_dir: str, root: str,
                  keys: Mapping[str, str] = DEFAULT_KEYS, messages: bool = True) -> None:
    schemas = capture_tables(spark, tables_dir, root)
    msg = subject_schemas(read_table(spark, tables_dir, "schema_versions"), REPORT_SUBJECT) \
        if messages else None
    run_report(spark, f"{root}/staging", f"{root}/report", f"{root}/checkpoints/report",
               schema=staging_schema(schemas), message_schemas=msg, keys=keys)


def transmission_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per product: total, success and error counts of captured events."""
    root = new_work_dir(spark, "report", work_dir)
    report_tables(spark, tables_dir, root, messages=False)
    return latest_totals(read_changelog(spark, f"{root}/report"), ["product_code"])


def transmission_report_messages(spark: SparkSession, tables_dir: str,
                                 work_dir: str | None = None) -> DataFrame:
    """Each product's last published report message, value as upper-case hex."""
    root = new_work_dir(spark, "report-messages", work_dir)
    report_tables(spark, tables_dir, root)
    msgs = spark.read.parquet(f"{root}/report/messages")
    last = latest_per_key(msgs, ["product_code"], "batch_id", "topic",
                          ["product_code", "batch_id", "topic", "value", "headers"])
    return last.select("product_code", "topic", F.hex("value").alias("value_hex"), "headers")


def transmission_report_by_company(spark: SparkSession, tables_dir: str,
                                   work_dir: str | None = None) -> DataFrame:
    """Total, success and error counts per company code, as documented."""
    root = new_work_dir(spark, "report-company", work_dir)
    report_tables(spark, tables_dir, root, keys={"company_code": COMPANY_PATH}, messages=False)
    return latest_totals(read_changelog(spark, f"{root}/report"), ["company_code"])


def report_message_round_trip(spark: SparkSession, tables_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Published report messages decoded again and checked against the totals.

    Each message is unframed and decoded with the registered schema its
    frame names, then compared with the changelog row it was built from.
    """
    from eventlake.functions.frames import frame_schema_id
    from eventlake.functions.payloads import decode_payloads

    root = new_work_dir(spark, "report-round-trip", work_dir)
    report_tables(spark, tables_dir, root)
    schemas = subject_schemas(read_table(spark, tables_dir, "schema_versions"), REPORT_SUBJECT)
    msgs = decode_payloads(spark.read.parquet(f"{root}/report/messages"), schemas)
    totals = read_changelog(spark, f"{root}/report").where(F.col("product_code").isNotNull())
    joined = msgs.join(totals, on=["batch_id", "product_code"], how="full_outer")
    same = F.lit(True)
    for c in ("product_code", "n_events", "n_success", "n_error"):
        same = same & F.coalesce(F.col(f"payload.data.{c}") == F.col(c), F.lit(False))
    return joined.select(
        "batch_id", "product_code", frame_schema_id("value").alias("schema_id"),
        F.coalesce(F.col("decoded"), F.lit(False)).alias("decoded"),
        same.alias("matches"))
