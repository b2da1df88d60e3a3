"""Order-dependent operators: offset gaps and runs of equal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def offset_gaps(df: DataFrame, group: Sequence[str], offset: str = "offset") -> DataFrame:
    """Maximal runs of missing offsets between each group's least and
    greatest present offset: ``gap_start``, ``gap_end``, ``n_missing``.

    Found with anti joins on (group, offset +- 1), which spread evenly over
    the cluster however large one partition of the log is; only the gap
    boundaries, which are few, are then paired in order.
    """
    g = list(group)
    present = df.select(*g, F.col(offset).alias("_o")).distinct()
    bounds = present.groupBy(*g).agg(F.min("_o").alias("_lo"), F.max("_o").alias("_hi"))
    starts = (present.select(*g, (F.col("_o") + 1).alias("_o"))
              .join(present, on=g + ["_o"], how="left_anti")
              .join(bounds, on=g).where(F.col("_o") < F.col("_hi"))
              .select(*g, F.col("_o").alias("gap_start")))
    ends = (present.select(*g, (F.col("_o") - 1).alias("_o"))
            .join(present, on=g + ["_o"], how="left_anti")
            .join(bounds, on=g).where(F.col("_o") > F.col("_lo"))
            .select(*g, F.col("_o").alias("gap_end")))
    ws = Window.partitionBy(*g).orderBy("gap_start")
    we = Window.partitionBy(*g).orderBy("gap_end")
    return (starts.withColumn("_n", F.row_number().over(ws))
            .join(ends.withColumn("_n", F.row_number().over(we)), on=g + ["_n"])
            .select(*g, "gap_start", "gap_end",
                    (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing")))


def value_runs(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
               bucket: Column, run_no: str = "version_no") -> DataFrame:
    """Number consecutive rows with equal ``value`` (NULL equals NULL) as runs
    within each key, in ``order``; adds ``run_no`` from 1.

    ``bucket`` must not decrease along ``order`` (e.g. the hour of a time
    column). Rows are scanned per (key, bucket), so a key holding a large
    share of the rows is split across tasks; a small per-bucket summary
    carries the run count and the last value from one bucket to the next.
    """
    k = list(key)
    w_in = Window.partitionBy(*k, "_b").orderBy(*order)
    rows = (df.withColumn("_b", bucket)
            .withColumn("_prev", F.lag(value).over(w_in))
            .withColumn("_pos", F.row_number().over(w_in)))
    inner_change = (F.col("_pos") > 1) & ~F.col(value).eqNullSafe(F.col("_prev"))
    rows = (rows.withColumn("_chg", F.when(inner_change, 1).otherwise(0))
            .withColumn("_inner", F.sum("_chg").over(
                w_in.rowsBetween(Window.unboundedPreceding, 0))))
    ordered = [F.col(c) for c in order] + [F.col(value).alias("_v")]
    summary = rows.groupBy(*k, "_b").agg(
        F.min(F.struct(*ordered)).getField("_v").alias("_first"),
        F.max(F.struct(*ordered)).getField("_v").alias("_last"),
        F.sum("_chg").alias("_n"))
    w_b = Window.partitionBy(*k).orderBy("_b")
    starts = ~F.lag(F.lit(1)).over(w_b).isNotNull() | \
        ~F.col("_first").eqNullSafe(F.lag("_last").over(w_b))
    summary = (summary.withColumn("_start", F.when(starts, 1).otherwise(0))
               .withColumn("_base", F.coalesce(F.sum(F.col("_start") + F.col("_n")).over(
                   w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*k, "_b", "_base", "_start"))
    return (rows.join(summary, on=[*k, "_b"])
            .withColumn(run_no, (F.col("_base") + F.col("_start") + F.col("_inner")).cast("int"))
            .drop("_b", "_prev", "_pos", "_chg", "_inner", "_base", "_start"))
