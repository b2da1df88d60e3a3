"""What each run of a job left behind: the offsets it read up to and the files it wrote.

A run's record is a small JSON file, named after its first micro-batch. Checkpoints and
sink logs hold the same facts, but in forms that Spark may change and that it compacts
over time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.sinks import fs
from eventlake.streaming.runner import RunResult

RECORD_SCHEMA = T.StructType([
    T.StructField("first_batch", T.LongType()),
    T.StructField("offsets", T.MapType(T.StringType(), T.LongType())),
    T.StructField("files", T.ArrayType(T.StringType())),
])
OFFSETS = "offsets"


def observe_offsets(records: DataFrame, partitions: Sequence[int]) -> DataFrame:
    """Have each micro-batch report the greatest offset of each topic partition."""
    greatest = [F.max(F.when(F.col("partition") == p, F.col("offset"))).alias(str(p)) for p in partitions]
    return records.observe(OFFSETS, *greatest) if greatest else records


def record_run(spark: SparkSession, ledger: str, run: RunResult, zone: str, schema: T.StructType) -> None:
    """Record a run that read anything: its offsets, and the files that ``zone`` holds now
    and that no earlier run recorded."""
    if not run.batch_ids:
        return
    known = {f for r in read_ledger(spark, ledger).select("files").collect() for f in r["files"]}
    files = set(spark.read.schema(schema).parquet(zone).inputFiles()) - known
    offsets = {p: offset for p, offset in run.observed.get(OFFSETS, {}).items() if offset is not None}
    fs.write_text(spark, f"{ledger}/{run.batch_ids[0]:08d}.json", json.dumps(
        {"first_batch": run.batch_ids[0], "offsets": offsets, "files": sorted(files)}), replace=True)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row for each recorded run."""
    if not fs.exists(spark, ledger):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).json(ledger)


def partition_lag(records: DataFrame, runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each run (``run_no``, ``first_batch``: NULL if it read nothing) and partition of
    ``records``: where a restart after the run resumes, and how far that lies behind the
    end of the archived log."""
    ends = records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.min("offset").alias("least"))
    read = ledger.select("first_batch", F.explode(OFFSETS).alias("partition", "offset"))
    read = read.select("first_batch", F.col("partition").cast("int"), (F.col("offset") + 1).alias("read_to"))
    pairs = ends.select("*", F.explode(F.array(*[F.lit(r[0]) for r in runs.select("run_no").collect()])).alias("run_no")) \
        .join(runs, "run_no")
    so_far = Window.partitionBy("topic", "partition").orderBy("run_no")
    committed = F.coalesce(F.max("read_to").over(so_far), F.col("least"))
    return (pairs.join(read, ["first_batch", "partition"], "left").withColumn("committed_offset", committed)
            .select(*runs.columns, "topic", "partition", "next_offset", "committed_offset",
                    (F.col("next_offset") - F.col("committed_offset")).alias("lag")))


def file_sizes_by_run(rows: DataFrame, by: str, ledger: DataFrame) -> DataFrame:
    """For each recorded run and value of ``by``: the rows and files that the run wrote,
    and the fewest and most rows in one of the files."""
    # Two writers' paths may differ in their first part; folder and name identify a file.
    name = lambda path: F.regexp_extract(path, "[^/]+/[^/]+$", 0).alias("file")
    # Paths are cut once a file, not once a row.
    files = (rows.groupBy(F.col("_metadata.file_path").alias("path"), by).agg(F.count("*").alias("n"))
             .select(name(F.col("path")), by, "n"))
    return (files.join(ledger.select("first_batch", F.explode("files").alias("path")).select("first_batch", name(F.col("path"))), "file")
            .groupBy("first_batch", by).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"),
                                            F.min("n").alias("min_file_rows"), F.max("n").alias("max_file_rows")))
