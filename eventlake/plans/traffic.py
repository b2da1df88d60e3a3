"""Hourly traffic of every topic partition, for capacity planning.

A SQL aggregate over the named record stream keeps running totals in checkpointed
state. Each run writes the totals that it changed to a changelog; late records just
change an older hour again, so none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.ranking import latest_per_key
from eventlake.operators.relational import sql_over_stream
from eventlake.session import new_work_dir, use_streaming_defaults
from eventlake.sinks.files import changelog_sink
from eventlake.sources.topic import topic_scan
from eventlake.streaming.runner import RunResult, run_available

KEYS = ["topic", "partition", "hour_start"]
TOTALS = ["n_records", "n_null_values", "value_bytes", "max_value_bytes"]
HOURLY_TRAFFIC_SQL = """
SELECT topic, partition, date_trunc('HOUR', timestamp) AS hour_start,
       count(*) AS n_records,
       count_if(value IS NULL) AS n_null_values,
       sum(coalesce(length(value), 0)) AS value_bytes,
       CAST(max(coalesce(length(value), 0)) AS BIGINT) AS max_value_bytes
FROM arriving_records
GROUP BY topic, partition, date_trunc('HOUR', timestamp)
"""


def run_traffic(spark: SparkSession, records: DataFrame, out: str, checkpoint: str) -> RunResult:
    """One run over the records that arrived since the last one."""
    use_streaming_defaults(spark)
    totals = sql_over_stream(records, "arriving_records", HOURLY_TRAFFIC_SQL)
    return run_available(changelog_sink(totals, out, checkpoint))


def traffic_totals(spark: SparkSession, out: str) -> DataFrame:
    """Each hour's latest totals. Records are only ever added, so a later batch holds
    the greater count."""
    return latest_per_key(spark.read.parquet(out), KEYS, "batch_id", "n_records",
                          [*KEYS, *TOTALS]).select(*KEYS, *TOTALS)


def topic_traffic_hourly(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Records and value bytes per topic partition and hour of the archived topics."""
    root = new_work_dir(spark, "traffic", work_dir)
    # The pattern in the last letter admits the table as one file and as a folder.
    records = topic_scan(spark, None, path=f"{tables_dir.rstrip('/')}/topic_records.parque[t]")
    run_traffic(spark, records, f"{root}/traffic", f"{root}/checkpoints/traffic")
    return traffic_totals(spark, f"{root}/traffic")
