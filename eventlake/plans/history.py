"""User event history: append each distinct event once, publish via manifest.

Landed JSON-lines files are read as a stream under the declared schema;
ids (NULL as one) seen by any earlier run are dropped by checkpointed
de-duplication state, and each micro-batch is appended to a manifest
table (see :mod:`eventlake.sinks.tables`). Outside engines read the table
through its manifest; Spark readers through :meth:`ManifestTable.read`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlake.functions.user_events import USER_EVENT_FIELDS
from eventlake.operators.dedup import stream_dedup
from eventlake.session import use_streaming_defaults
from eventlake.sinks.tables import ManifestTable
from eventlake.sources.files import json_lines_stream_scan
from eventlake.streaming.runner import RunResult, for_each_batch, run_available

HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_code", T.StringType()),
    T.StructField("user_name", T.StringType()),
])


def history_table(spark: SparkSession, root: str, name: str | None = None) -> ManifestTable:
    return ManifestTable(spark, root, HISTORY_SCHEMA, name)


def run_history(spark: SparkSession, landing: str, root: str, checkpoint: str,
                dedup_horizon: str | None = None, name: str | None = None) -> RunResult:
    """One history run over the files landed since the last run.

    ``dedup_horizon`` bounds the id state by landing time (see
    ``stream_dedup``); by default every id is remembered. ``name`` is a catalog
    view that follows the table.
    """
    use_streaming_defaults(spark)
    table = history_table(spark, root, name)
    if not table.exists():
        table.publish([])
    events = stream_dedup(json_lines_stream_scan(spark, landing)
                          .select(*USER_EVENT_FIELDS, "landed_at"), ["id"], "landed_at",
                          dedup_horizon).select(*USER_EVENT_FIELDS)

    def append(batch: DataFrame, batch_id: int) -> None:
        table.append_batch(batch, batch_id)

    return run_available(for_each_batch(events, append), checkpoint)


def compact_history(spark: SparkSession, root: str,
                    target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite the history into fewer, larger files and republish the manifest.

    The history job's checkpoint is untouched: later runs still drop every
    id already appended and add their files to the new manifest.
    """
    history_table(spark, root).compact(target_file_bytes)
