"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.work_tables import written


def _attach_to_lowest(pairs: DataFrame) -> DataFrame:
    """For each node ``u`` of ``pairs`` (u, v), links every v to the lowest of
    u and its partners. The lowest partner is a partial aggregate; the join
    back on ``u`` is one that adaptive execution can split when u is hot."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    lowest = lowest.select("u", F.least("u", "low").alias("low"))
    return pairs.join(lowest, "u")


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (u > v)."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (_attach_to_lowest(both).where("v > u")
             .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
    small = _attach_to_lowest(large)
    return (small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(small.select("u", F.col("low").alias("v")))
            .where("u > v").distinct())


def linked_groups(links: DataFrame) -> DataFrame:
    """Members (``u``) and the lowest member (``v``) of each connected group.

    ``links`` has two columns ``u`` and ``v`` of one orderable type; direction,
    repeats and self-links don't matter, and links with a NULL end are ignored.
    The lowest member itself is not listed as ``u``. Alternating large-star and
    small-star steps halve long chains in each round, so the number of rounds
    grows with the logarithm of the longest chain. Each round is written to the
    shared folder; only a row count and a checksum come to the driver.
    """
    stars = written(
        links.where("u != v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links")
    state = None
    while True:
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state or new[0] == 0:
            return stars
        state = new
        stars = written(_star_round(stars), "links")
