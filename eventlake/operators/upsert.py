"""Keyed upserts (merge) expressed as joins.

Semantics follow an SQL ``MERGE`` on ``target.key = source.key`` with
update-all on match and insert-all otherwise: NULL keys never match, so a
source row with a NULL key is always inserted. Source keys must be unique
(pick one row per key first, e.g. with ``latest_per_key``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_keys_set(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _merge(target: DataFrame, source: DataFrame, keys: Sequence[str], time: str | None) -> DataFrame:
    """Both sides of every row of the merged table: each column as ``_old_*`` and
    ``_new_*``, with ``_in_target`` and ``_in_source`` (NULL where a side has no row)."""
    others = [c for c in target.columns if c not in keys]
    side = lambda df, mark, flag: df.select(
        *keys, *[F.col(c).alias(f"{mark}{c}") for c in others], F.lit(True).alias(flag))
    old, new = side(target, "_old_", "_in_target"), side(source, "_new_", "_in_source")
    # Rows with a NULL key never match, so they skip the join instead of all hashing to one task.
    keyed = _all_keys_set(keys)
    joined = old.where(keyed).join(new.where(keyed), on=list(keys), how="full_outer")
    joined = (joined.unionByName(old.where(~keyed), allowMissingColumns=True)
              .unionByName(new.where(~keyed), allowMissingColumns=True))
    take = F.col("_in_source").isNotNull()
    if time is not None:
        take = take & (F.col(f"_old_{time}").isNull() | F.coalesce(F.col(f"_new_{time}") > F.col(f"_old_{time}"), F.lit(False)))
    return joined.select("*", *[F.when(take, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in others])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], time: str | None = None) -> DataFrame:
    """The target after the merge: every row whose key the source has takes the source's
    values, however many rows share the key, and source rows without a match are added.

    With ``time``, a source row replaces a matching one only if the stored ``time`` is
    NULL or earlier than its own, so that no older event overwrites a newer one.
    """
    return _merge(target, source, keys, time).select(*target.columns)


def row_changes(target: DataFrame, source: DataFrame, keys: Sequence[str], value: str,
                time: str | None = None) -> DataFrame:
    """What :func:`upsert` does to each row: the keys, ``change`` ('inserted', or 'updated'
    where ``value`` differs from before) and the old and new value. Rows that stay as they
    are give nothing. Only target rows that the source has the key of are merged."""
    touched = target.join(source.where(_all_keys_set(keys)).select(*keys), on=list(keys), how="left_semi")
    inserted = F.col("_in_target").isNull()
    return (_merge(touched.select(*target.columns), source, keys, time)
            .where(inserted | ~F.col(value).eqNullSafe(F.col(f"_old_{value}")))
            .select(*keys, F.when(inserted, F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
                    F.col(f"_old_{value}").alias("old_value"), F.col(value).alias("new_value")))
