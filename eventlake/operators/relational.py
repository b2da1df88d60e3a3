"""Small relational helpers: nested selection, filter-then-drop, SQL over a stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select dotted struct paths under new names, e.g. {"product_code":
    "payload.data.product_code"}; Spark prunes the unread nested fields."""
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def filter_and_drop(df: DataFrame, predicate: Column, columns: Sequence[str]) -> DataFrame:
    """Keep rows matching ``predicate``, then drop helper columns."""
    return df.where(predicate).drop(*columns)


def sql_over_stream(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name a (streaming or batch) DataFrame and query it in SQL."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def pack_record(columns: Sequence[str], name: str = "data") -> Column:
    """``{name: {col: value, ...}}``: the columns packed into a record, then
    wrapped in an outer record, as message payloads are shaped."""
    return F.struct(F.struct(*[F.col(c) for c in columns]).alias(name))
