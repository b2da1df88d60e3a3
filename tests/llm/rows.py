"""Small documents that the tests build, odd ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Extra columns use names that operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, fp long, spans string, row int"


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    rows = [(i, text, None, source[0] if source else None, None, 1, 2, "x", 3) for i, text, *source in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(60_000))
ODD = [
    (None, None, None), (None, "no id", "a"), (1, None, "a"), (2, "", "b"), (3, " \t\n ", "b"), (4, "one", None),
    (5, "same text in rows", "a"), (5, "same text in rows", "a"), (6, "same text in rows", "b"), (7, LONG, "c"),
    (8, "naïve Ünïcode 😀 text, odd\x1cseparator here", "c"), (-9, "below zero", "a"),
]
