"""Current user state: one row per user, upserted from each run's events.

Landed JSON-lines files are read as a stream; ids seen by earlier runs are
dropped (checkpointed de-duplication, NULL ids as one). In each micro-batch
the latest event per user code (NULL codes one group; latest event time,
NULL last, ties by greater id) is merged into the current table: a matching
non-NULL code gets the new name, anything else is inserted.

The table is a manifest table: each batch writes a full new snapshot beside
the previous one and republishes the manifest, so readers never see a half
merge. Every winner is recorded in an audit table with the action it took,
before anything else is written; the table and the change feed (each row
inserted or renamed, for systems that follow the table) start from there. So a
batch replayed after a failure applies the same winners, and applies them once.

With ``guarded=True`` the table also stores each row's event time and an
older event never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.user_events import USER_EVENT_FIELDS
from eventlake.operators.dedup import stream_dedup
from eventlake.operators.ranking import latest_per_key
from eventlake.operators.upsert import row_changes, upsert
from eventlake.session import use_streaming_defaults
from eventlake.sinks import fs
from eventlake.sinks.tables import ManifestTable, consume
from eventlake.sources.files import json_lines_stream_scan
from eventlake.streaming.runner import RunResult, for_each_batch, run_available

CURRENT_SCHEMA = T.StructType([
    T.StructField("user_code", T.StringType()),
    T.StructField("user_name", T.StringType()),
])
GUARDED_SCHEMA = T.StructType(CURRENT_SCHEMA.fields + [T.StructField("event_time", T.TimestampType())])
AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_code", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("action", T.StringType()),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("user_code", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("old_name", T.StringType()),
    T.StructField("new_name", T.StringType()),
])
INITIAL_BATCH = -1
#: Stands for the bucket of rows without a user code.
NO_CODE = -1


def current_table(spark: SparkSession, root: str, guarded: bool = False,
                  name: str | None = None) -> ManifestTable:
    return ManifestTable(spark, f"{root}/table", GUARDED_SCHEMA if guarded else CURRENT_SCHEMA, name)


def user_bucket(buckets: int) -> Column:
    """The part of a bucketed table that a user's rows are in. Rows without a code, which
    only ever grow in number, have their own."""
    return F.when(F.col("user_code").isNull(), NO_CODE).otherwise(F.pmod(F.xxhash64("user_code"), F.lit(buckets)).cast("int"))


def batch_winners(events: DataFrame) -> DataFrame:
    """The latest event per user code in one batch."""
    return latest_per_key(events, ["user_code"], "event_time", "id",
                          ["user_code", "id", "event_time", "user_name"])


def winner_actions(winners: DataFrame, target: DataFrame) -> DataFrame:
    """Each winner with 'updated', 'inserted' or 'null_inserted'."""
    existing = target.where(F.col("user_code").isNotNull()).select("user_code").distinct() \
        .withColumn("_exists", F.lit(True))
    return (winners.join(existing, on="user_code", how="left")
            .withColumn("action",
                        F.when(F.col("user_code").isNull(), F.lit("null_inserted"))
                        .when(F.col("_exists"), F.lit("updated"))
                        .otherwise(F.lit("inserted")))
            .drop("_exists"))


def run_current_state(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      initial: DataFrame | None = None, guarded: bool = False,
                      on_batch_written: Callable[[int], None] | None = None,
                      dedup_horizon: str | None = None, name: str | None = None,
                      feed: bool = False, buckets: int | None = None) -> RunResult:
    """One upsert run over the files landed since the last run.

    ``initial`` is the table before the first run (e.g. existing profiles).
    ``on_batch_written(batch_id)`` is called after a batch's table write,
    before its progress is committed (an observation point for operators).
    ``dedup_horizon`` bounds the id state by landing time (see
    ``stream_dedup``); by default every id is remembered. ``name`` is a catalog
    view that follows the table. With ``feed``, the run's changes are added to the
    change feed (see ``read_changes``). With ``buckets``, always the same number for one
    table, users are spread over so many files (more rows want more of them), and a
    run reads and replaces only the files that its users are in.
    """
    use_streaming_defaults(spark)
    table = current_table(spark, root, guarded, name)
    bucket = user_bucket(buckets) if buckets else None
    if not table.exists():
        start = initial if initial is not None else spark.createDataFrame([], table.schema)
        if guarded and "event_time" not in start.columns:
            start = start.withColumn("event_time", F.lit(None).cast("timestamp"))
        table.publish(table.write_batch(start, INITIAL_BATCH, bucket), last_batch=INITIAL_BATCH)
    events = stream_dedup(json_lines_stream_scan(spark, landing)
                          .select(*USER_EVENT_FIELDS, "landed_at"), ["id"], "landed_at",
                          dedup_horizon).select(*USER_EVENT_FIELDS)
    when = "event_time" if guarded else None

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        base = table.version()
        if base.holds(batch_id):
            consume(batch)
            return
        target = table.read(base)
        audit = f"{root}/audit/batch={batch_id}"
        if fs.exists(session, f"{audit}/_SUCCESS"):
            consume(batch)
        else:
            (winner_actions(batch_winners(batch), target)
             .select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                     "user_code", "id", "event_time", "user_name", "action")
             .write.mode("overwrite").parquet(audit))
        winners = session.read.schema(AUDIT_SCHEMA).parquet(audit).select(*table.schema.names)
        untouched: list[str] = []
        if bucket is not None:
            touched = {str(r[0]) for r in winners.select(bucket).distinct().collect()}
            untouched = [f for f in base.files if table.bucket_of(f) not in touched]
            target = table.read(replace(base, files=tuple(set(base.files) - set(untouched))))
        changes = f"{root}/changes/batch={batch_id}"
        if feed and not fs.exists(session, f"{changes}/_SUCCESS"):
            (row_changes(target, winners, ["user_code"], "user_name", when)
             .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "user_code", "change",
                     F.col("old_value").alias("old_name"), F.col("new_value").alias("new_name"))
             .write.mode("overwrite").parquet(changes))
        files = (table.batch_files(batch_id) if table.is_committed(batch_id)
                 else table.write_batch(upsert(target, winners, ["user_code"], when), batch_id, bucket))
        table.publish([*untouched, *files], base, batch_id)
        if on_batch_written is not None:
            on_batch_written(batch_id)

    return run_available(for_each_batch(events, merge), checkpoint)


def _read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    batches = [n for n in fs.list_names(spark, folder) if n.startswith("batch=")]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in batches])


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded winner with its batch id and action."""
    return _read_batches(spark, f"{root}/audit", AUDIT_SCHEMA)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed: one row for each table row that a batch inserted or renamed.
    Applied in the order of batches, it turns the initial table into the current one."""
    return _read_batches(spark, f"{root}/changes", CHANGE_SCHEMA)


def run_summaries(audit: DataFrame, initial_rows: int) -> DataFrame:
    """Per batch: winners, updates, inserts, NULL-key inserts, rows after.

    Upserts never delete and updates keep the row count, so the size after
    a batch is the initial size plus all inserts up to it.
    """
    per = audit.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_winners"),
        F.count_if(F.col("action") == "updated").cast("bigint").alias("n_updated"),
        F.count_if(F.col("action") == "inserted").cast("bigint").alias("n_inserted"),
        F.count_if(F.col("action") == "null_inserted").cast("bigint").alias("n_null_inserted"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn(
        "n_rows_after",
        F.lit(initial_rows).cast("bigint")
        + F.sum(F.col("n_inserted") + F.col("n_null_inserted")).over(upto))


def stale_overwrites(audit: DataFrame) -> DataFrame:
    """Winners that overwrote a newer name written by an earlier batch's winner."""
    coded = audit.where(F.col("user_code").isNotNull())
    prev = Window.partitionBy("user_code").orderBy("batch_id")
    return (coded.withColumn("previous_id", F.lag("id").over(prev))
            .withColumn("previous_time", F.lag("event_time").over(prev))
            .withColumn("_has_prev", F.lag("batch_id").over(prev).isNotNull())
            .where(F.col("_has_prev") & (F.col("action") == "updated")
                   & F.col("event_time").isNotNull() & F.col("previous_time").isNotNull()
                   & (F.col("event_time") < F.col("previous_time")))
            .select("batch_id", "user_code", F.col("id").alias("applied_id"),
                    F.col("event_time").alias("applied_time"), "previous_id", "previous_time"))
