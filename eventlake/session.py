"""Session settings the jobs rely on, and where they keep their state.

Jobs write checkpoints, zones and tables under a work root. On a cluster that
root must be shared storage, so it comes from the session's
``spark.checkpoint.dir`` (or an explicit argument); nothing falls back to a
machine-local folder.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event dates, partition values and the 'Z' of emitted times are computed in
    the session time zone, so every job runs in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir`` for this session, or else
    the warehouse, which every executor can reach, too."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """A fresh, unique folder under the work root for one job invocation."""
    base = (work_dir or work_root(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Executors may still be starting when a job's first run asks for their cores.
LEAST_STATE_PARTITIONS = 8


def cores(spark: SparkSession) -> int:
    """The session's cores, as far as they are known yet."""
    return max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def use_streaming_defaults(spark: SparkSession) -> None:
    """UTC, plus RocksDB state for stateful jobs and a listing task a core, unless the
    session chose.

    De-duplication and running totals keep state for the life of a
    checkpoint; RocksDB holds it off-heap and each commit uploads the files
    that are new in it. Spark records the provider in each checkpoint, so
    existing checkpoints keep the provider they were created with.
    Changelog checkpoints stay off: a run that stops when it has caught up
    rarely lives to upload a snapshot, so every later run would apply the
    changes of all runs since the last one again.

    Each run looks up the files that are new to it. Spark's own default is a task for
    each file, which takes longer to start than the look-up itself.
    """
    use_utc(spark)
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(cores(spark)))
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB_PROVIDER)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


#: Keys that one part of a job's state holds with ease.
KEYS_PER_STATE_PARTITION = 300_000


@contextmanager
def state_partition_per_core(spark: SparkSession, keys: int | None = None) -> Iterator[None]:
    """Streaming jobs started inside split their state over the session's cores.

    Each run opens, commits and uploads every part of the state, however few rows came,
    and more parts than cores don't make it faster. A session with fewer shuffle
    partitions keeps them. Spark records the number in each new checkpoint, and existing
    checkpoints keep theirs.

    ``keys`` is how many keys the state is expected to hold in the end. The state then has
    no more parts than they need, as the files of a small part take longer to save than
    its rows take to process. More keys than expected are no error.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    needed = cores(spark) if keys is None else max(1, math.ceil(keys / KEYS_PER_STATE_PARTITION))
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(before), cores(spark), needed)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
