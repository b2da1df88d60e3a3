"""How consolidation spreads each date's rows over files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.plans.consolidate import run_consolidate

# Small sizes for small rows. A date is split between the tasks that read it, so the
# second setting keeps Spark from reading many small files in one task.
SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1MB",
            "spark.sql.files.openCostInBytes": "1"}


@pytest.fixture()
def small_sizes(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_large_dates_get_more_files_than_small_ones(spark, work, small_sizes):
    # Made-up staging zone: one date holds most rows, each date in several files.
    rows = spark.range(0, 200_000, 1, 8).select(
        F.col("id").cast("string").alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("x"),
        F.date_add(F.lit("2024-03-01").cast("date"),
                   F.when(F.col("id") % 10 < 9, 0).otherwise(F.col("id") % 7 + 1).cast("int")).alias("date"))
    rows.write.partitionBy("date").parquet(f"{work}/staging")
    run_consolidate(spark, f"{work}/staging", f"{work}/curated", f"{work}/ck", rows.schema)
    curated = spark.read.parquet(f"{work}/curated")
    files = {str(r["date"]): r["n"] for r in curated.groupBy("date").agg(
        F.countDistinct("_metadata.file_path").alias("n")).collect()}
    assert curated.count() == 200_000 and curated.select("id").distinct().count() == 200_000
    assert files.pop("2024-03-01") > 4
    assert max(files.values()) <= 2
