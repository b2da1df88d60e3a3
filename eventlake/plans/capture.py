"""Capture: topic records -> typed, de-duplicated events in a staging zone.

Reads the topic as a stream in the broker record schema, lifts the envelope
headers into typed columns by name, drops ids any earlier run already wrote
(checkpointed de-duplication state), decodes each payload with the schema
its frame names, and appends Parquet partitioned by event date. A run takes
everything available and stops; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.envelope import ENVELOPE_ATTRIBUTES, flatten_envelope
from eventlake.functions.payloads import SubjectSchemas, decode_payloads
from eventlake.operators.dedup import stream_dedup
from eventlake.plans.topic_events import MAIN_TOPIC, event_schemas
from eventlake.session import new_work_dir, use_streaming_defaults
from eventlake.sinks.files import partitioned_parquet_sink
from eventlake.sources.topic import topic_scan
from eventlake.streaming.runner import RunResult, run_available


def staging_schema(schemas: SubjectSchemas) -> T.StructType:
    """Columns of the staging zone, partition column ``date`` last."""
    fields = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
              T.StructField("offset", T.LongType())]
    for a in ENVELOPE_ATTRIBUTES:
        fields.append(T.StructField(a, T.TimestampType() if a == "time" else T.StringType()))
    fields.append(T.StructField("payload", schemas.reader_type))
    fields.append(T.StructField("date", T.DateType()))
    return T.StructType(fields)


def capture_stream(records: DataFrame, schemas: SubjectSchemas,
                   dedup_horizon: str | None = None) -> DataFrame:
    """Typed, de-duplicated event rows from a (streaming) record DataFrame.

    De-duplication comes before decoding so redeliveries are never decoded.
    A value that cannot be decoded gets a NULL payload rather than stopping
    the stream; the envelope validation report lists such records.
    ``dedup_horizon`` bounds the de-duplication state by broker time (see
    :func:`stream_dedup`); by default every id is remembered.
    """
    flat = flatten_envelope(records.withColumnRenamed("value", "_value")
                            .withColumnRenamed("timestamp", "_arrival"),
                            keep=("topic", "partition", "offset", "_value", "_arrival"))
    unique = stream_dedup(flat, ["id"], "_arrival", dedup_horizon)
    decoded = decode_payloads(unique, schemas, value="_value")
    return decoded.select(*[f.name for f in staging_schema(schemas)])


def run_capture(spark: SparkSession, records: DataFrame, schemas: SubjectSchemas,
                staging: str, checkpoint: str, dedup_horizon: str | None = None,
                files_per_date: int | None = None) -> RunResult:
    """One capture run over everything available in ``records``."""
    use_streaming_defaults(spark)
    return run_captured(spark, capture_stream(records, schemas, dedup_horizon), staging, checkpoint,
                        files_per_date)


def run_captured(spark: SparkSession, events: DataFrame, staging: str, checkpoint: str,
                 files_per_date: int | None = None, offsets_per_file: int | None = None) -> RunResult:
    """One run over what is new in ``events``, a :func:`capture_stream`. A session that
    runs the job again and again builds that stream once.

    The result's ``state_rows_updated`` counts the ids first seen in this
    run, which is the number of staging rows it wrote. By default every
    writer task writes a file for each event date it holds (late events
    spread over many dates give many small files, which consolidation
    later packs); ``files_per_date`` clusters each date's rows into that
    many writers instead, at the cost of one more shuffle.
    ``offsets_per_file`` gives each date one writer for so many offsets of all the
    topic's partitions: late events stay together, and a busy day still has many writers.
    """
    use_streaming_defaults(spark)
    if files_per_date:
        events = events.repartition(
            "date", F.pmod(F.xxhash64("id"), F.lit(files_per_date)))
    elif offsets_per_file:
        events = events.repartition("date", F.floor(F.col("offset") / offsets_per_file))
    writer = partitioned_parquet_sink(events, staging, ["date"], checkpoint)
    return run_available(writer)


def archived_topic(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The main topic read as a stream from archived records under ``path``."""
    options = {"pathGlobFilter": glob} if glob else None
    return topic_scan(spark, MAIN_TOPIC, format="parquet", path=path, options=options)


def capture_tables(spark: SparkSession, tables_dir: str, root: str) -> SubjectSchemas:
    """Capture the archived ``topic_records`` table into ``root/staging``."""
    schemas = event_schemas(spark, tables_dir)
    # A file stream reads what its path matches, so the pattern in the last letter
    # admits the table both as one file and as a folder of files.
    records = archived_topic(spark, f"{tables_dir.rstrip('/')}/topic_records.parque[t]")
    run_capture(spark, records, schemas, f"{root}/staging", f"{root}/checkpoints/capture")
    return schemas


def read_zone(spark: SparkSession, path: str, schemas: SubjectSchemas) -> DataFrame:
    """A staging or curated zone read back with its declared columns."""
    return spark.read.schema(staging_schema(schemas)).parquet(path)


def capture_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The staging zone after one capture run over the whole archive."""
    root = new_work_dir(spark, "capture", work_dir)
    schemas = capture_tables(spark, tables_dir, root)
    return read_zone(spark, f"{root}/staging", schemas)
