"""De-duplication: keyed first-wins for streams, ordered representatives for batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stream_dedup(df: DataFrame, keys: Sequence[str], arrival: str | None = None,
                 horizon: str | None = None) -> DataFrame:
    """One row per key (NULL keys count as one key).

    On a stream the seen keys live in checkpointed state for the life of the
    checkpoint, so a key delivered again in any later run is dropped. On a
    batch it is an aggregate with map-side combine, so a key holding many
    rows (NULL included) is reduced before the shuffle.

    With ``horizon`` (e.g. ``"30 days"``) a stream keeps a key only until the
    watermark on the ``arrival`` time column passes its first arrival plus
    the horizon, which bounds the state; a copy arriving later than that is
    kept again.
    """
    if horizon is None:
        return df.dropDuplicates(list(keys))
    if arrival is None:
        raise ValueError("a horizon needs an arrival time column")
    return df.withWatermark(arrival, horizon).dropDuplicatesWithinWatermark(list(keys))


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """For each key, the row that sorts first by ``order``.

    Meant for keys that are close to unique, such as event ids with a few
    redeliveries: rows shuffle once by key and each key's rows are sorted
    locally; Spark turns ``row_number() = 1`` into a group limit.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))
