"""Counting aggregates: grouped totals and conditional counts in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Company codes the transmission report counts as outcomes.
SUCCESS_COMPANY = 341
ERROR_COMPANY = 350


def grouped_count(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """``COUNT(*)`` per group (NULL keys form groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def conditional_counts(df: DataFrame, keys: Sequence[str | Column],
                       measures: Mapping[str, Column], total: str | None = "n") -> DataFrame:
    """Total and ``COUNT(CASE WHEN predicate THEN 1 END)`` measures in one
    aggregate; a NULL predicate counts as false, a group without matches 0."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(pred).cast("bigint").alias(name) for name, pred in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def outcome_measures(company: Column) -> dict[str, Column]:
    """Success (company 341) and error (company 350) predicates."""
    return {"n_success": company == F.lit(SUCCESS_COMPANY),
            "n_error": company == F.lit(ERROR_COMPANY)}


def outcome_counts(df: DataFrame, keys: Sequence[str | Column], company: Column) -> DataFrame:
    """n_events, n_success and n_error per group."""
    return conditional_counts(df, keys, outcome_measures(company), total="n_events")
