"""Repair of the curated zone: dates that lost, gained or repeated rows are rebuilt.

The staging zone holds what the curated zone should. Both are summed up by event date in
digests that don't depend on the order of rows or on files, so a date is compared without
a join of its rows. Only the dates that differ are written anew, beside the zone (see
``RepairableZone``); the consolidation stream and its checkpoint notice nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.sinks.zones import RepairableZone

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def row_digests(rows: DataFrame, by: str) -> DataFrame:
    """``n_rows`` and two sums of row hashes for each value of ``by``. Equal multisets of
    rows have equal digests; others differ but for an accident in 128 bits."""
    # As text with names, so that a NULL in one column isn't mistaken for one in the next.
    text = F.to_json(F.struct(*rows.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    total = lambda h: F.sum(h.cast("decimal(38,0)"))
    return rows.select(by, text.alias("row")).groupBy(by).agg(
        F.count("*").alias("n_rows"), total(F.xxhash64("row")).alias("first_sum"),
        total(F.xxhash64(F.lit(1), "row")).alias("second_sum"))


def differing_values(one: DataFrame, other: DataFrame, by: str) -> list:
    """Values of ``by``, NULL included, whose rows are not the same multiset in both."""
    a, b = row_digests(one, by).alias("a"), row_digests(other, by).alias("b")
    same = F.lit(True)
    for column in ("n_rows", "first_sum", "second_sum"):
        same = same & F.col(f"a.{column}").eqNullSafe(F.col(f"b.{column}"))
    both = a.join(b, F.col(f"a.{by}").eqNullSafe(F.col(f"b.{by}")), "full_outer").where(~same)
    return [r[0] for r in both.select(F.coalesce(f"a.{by}", f"b.{by}")).collect()]


def repair_curated(staging: DataFrame, curated: RepairableZone) -> list:
    """Rebuild the dates of ``curated`` that differ from ``staging``; returns them.
    Files of all other dates stay, and without a difference nothing is written."""
    damaged = differing_values(staging, curated.read(), curated.by)
    if not damaged:
        return []
    date = F.col(curated.by)
    chosen = date.isin([d for d in damaged if d is not None])
    if None in damaged:
        chosen = F.coalesce(chosen, F.lit(True))
    names = {NULL_PARTITION if d is None else str(d) for d in damaged}
    curated.replace([f for f in curated.files() if curated.value_of(f) in names], staging.where(chosen))
    return damaged
