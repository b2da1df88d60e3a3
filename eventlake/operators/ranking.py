"""Latest row per key and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], time: str, tiebreak: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """For each key the row with the latest ``time`` (NULL last), ties broken
    by the greater ``tiebreak`` (byte order for strings).

    Written as ``max(struct(time, tiebreak, ...))`` rather than a window, so
    it aggregates partially before the shuffle: a key that holds a large
    share of the rows is reduced map-side instead of landing in one task.
    NULL keys form one group.
    """
    rest = [c for c in (columns or df.columns) if c not in keys and c not in (time, tiebreak)]
    packed = F.struct(F.col(time).alias("_t"), F.col(tiebreak).alias("_k"),
                      *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    wanted = list(columns or df.columns)
    exprs = []
    for c in wanted:
        if c in keys:
            exprs.append(F.col(c))
        elif c == time:
            exprs.append(F.col("_w._t").alias(c))
        elif c == tiebreak:
            exprs.append(F.col("_w._k").alias(c))
        else:
            exprs.append(F.col(f"_w.{c}").alias(c))
    return out.select(*exprs)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties get distinct
    ranks in ``order``'s sequence). Apply to aggregated rows."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))
