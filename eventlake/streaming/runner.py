"""Running incremental jobs: process what is available, then stop.

Every job is a Structured Streaming query started with
``trigger(availableNow=True)`` and a checkpoint, so a run reads only input
no earlier run has committed, keeps its state, and stops when caught up —
the cost of a batch job with the bookkeeping of a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.session import state_partition_per_core

#: How often a running query's progress is read, far more often than it forgets.
PROGRESS_SECONDS = 1


@dataclass(frozen=True)
class RunResult:
    """What one run of a job did, from the query's progress reports."""

    batches: int
    input_rows: int
    batch_ids: tuple[int, ...]
    state_rows_updated: int = 0
    #: The greatest value of each metric that the batches were observed for, by name.
    observed: dict[str, dict] = field(default_factory=dict)


def resume_from_checkpoint(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Keep offsets, commits and state in ``path`` so the next run resumes."""
    return writer.option("checkpointLocation", path)


def run_available(writer: DataStreamWriter, checkpoint: str | None = None) -> RunResult:
    """Start the query on everything available, wait for it to finish."""
    if checkpoint is not None:
        writer = resume_from_checkpoint(writer, checkpoint)
    with state_partition_per_core(SparkSession.active()):
        query = writer.trigger(availableNow=True).start()
    return await_run(query)


class RunFailed(RuntimeError):
    """A streaming run stopped with an error; its checkpoint is unchanged
    past the last committed batch, so the next run retries from there."""


def await_run(query: StreamingQuery) -> RunResult:
    """Wait for the query's end and sum up all of its batches.

    A query remembers its latest progress reports only, so they are gathered
    while it runs.
    """
    reports: dict[int, dict] = {}

    def gather() -> None:
        reports.update((int(p["batchId"]), p) for p in query.recentProgress
                       if p.get("numInputRows") is not None)

    try:
        while not query.awaitTermination(PROGRESS_SECONDS):
            gather()
    except StreamingQueryException as exc:
        raise RunFailed(str(exc)) from exc
    error = query.exception()
    if error is not None:
        raise RunFailed(str(error))
    gather()
    progress = list(reports.values())
    batch_ids = tuple(sorted({int(p["batchId"]) for p in progress if p["numInputRows"] > 0}))
    updated = sum(int(op["numRowsUpdated"]) for p in progress for op in p["stateOperators"])
    observed: dict[str, dict] = {}
    for p in progress:
        for name, row in (p["observedMetrics"] or {}).items():
            greatest = observed.setdefault(name, {})
            for metric, value in row.asDict().items():
                greatest[metric] = max((v for v in (greatest.get(metric), value) if v is not None), default=None)
    return RunResult(len(batch_ids), sum(int(p["numInputRows"]) for p in progress), batch_ids,
                     updated, observed)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Apply batch-only logic (windows, merges) to every micro-batch."""
    return stream.writeStream.foreachBatch(fn)
