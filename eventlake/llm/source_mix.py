"""Mixing document sources to target weights, as Spark expressions.

Sizes are counted in words. A source's share of the mix follows its weight, but
no source is repeated more than ``MAX_RATE`` times; what it can't fill goes to the
others. A document then occurs floor(rate) times, and once more if a hash of its
content falls below the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.work_tables import written
from eventlake.sources.tables import read_table

#: Weights of the sources in their order, repeating.
WEIGHTS = (5, 2, 1)
MAX_RATE = 3
#: Hash seeds that are tried for each source; the one nearest its target is used.
SEEDS = 16
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _draw_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _copies(rate: Column, draw_key: Column, seed: Column | int) -> Column:
    """floor(rate), plus 1 with the fraction's probability."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    draw = F.pmod(F.xxhash64(draw_key, seed), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """``target`` words for each row (source, source_size).

    All sources together get as many words as they have. Filling by weight until
    none exceeds its limit is the same as finding one level: sources whose limit
    is below level x weight get their limit, the others level x weight. This works
    on one small row for each source.
    """
    ranked = sizes.select("source", "source_size", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())).alias("place"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights))
    limited = ranked.select("*", weight.alias("weight"), (max_rate * F.col("source_size")).alias("limit"))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.select("*", ((F.sum("source_size").over(everything) - filled) / open_weight).alias("level"))
    first_open = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(first_open, ignorenulls=True).over(everything)
    return levels.select("source", "source_size", F.coalesce(
        F.least("limit", level * F.col("weight")), F.col("limit")).cast("double").alias("target"))


def mixing_rates(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> tuple[DataFrame, DataFrame]:
    """Written tables of document sizes, and of each source's rate and hash seed."""
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                _draw_key().alias("draw_key")), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(per_source, weights, max_rate).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "targets")
    tried = (sizes.join(targets, sizes.source.eqNullSafe(targets.source)).groupBy(targets.source)
             .agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                  F.first("rate").alias("rate"), *[
                      F.sum(F.col("size") * _copies(F.col("rate"), F.col("draw_key"), seed)).alias(f"taken{seed}")
                      for seed in range(SEEDS)]))
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken{seed}") - F.col("target")), F.lit(seed).alias("seed")) for seed in range(SEEDS)]))
    return sizes, written(tried.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")), "rates")


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """For every document: size, source_size, target, copies, and words taken.

    Reruns agree, since draws depend on doc_id and text only; repeated rows are
    drawn alike. A NULL source is a source of its own, placed last. NULL, empty and
    blank texts have size 0. An empty table gives an empty plan.
    """
    sizes, rates = mixing_rates(docs, weights, max_rate)
    copies = _copies(F.col("rate"), F.col("draw_key"), F.col("seed"))
    return (sizes.join(rates, sizes.source.eqNullSafe(rates.source))
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken")))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """The mix itself: each document's row as often as the plan takes it."""
    _, rates = mixing_rates(docs, weights, max_rate)
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), _draw_key().alias("draw_key"))
    copies = _copies(F.col("rate"), F.col("draw_key"), F.col("seed")).cast("int")
    return (rows.join(rates.select("source", "rate", "seed"), F.col("of").eqNullSafe(F.col("source")))
            .select("row", F.explode(F.array_repeat(F.lit(True), copies)).alias("taken"))
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document of the ``documents`` table."""
    return mixing_plan(read_table(spark, tables_dir, "documents"))
