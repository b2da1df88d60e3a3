"""Parsing of landed user-event JSON lines under the declared schema.

Each line should be a JSON object with ``id``, ``event_time``, ``user_code``
and ``user_name``. Parsing is JVM-side (``from_json``); a line that is not a
JSON object yields NULL fields and ``is_object = false`` rather than an
error, and an unparsable time yields a NULL time with the other fields kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_EVENT_FIELDS = ("id", "event_time", "user_code", "user_name")
# Fields are read as text; event_time is typed strictly afterwards.
USER_EVENT_JSON_SCHEMA = "id string, event_time string, user_code string, user_name string"
# Event times are UTC wall-clock text with up to six fraction digits.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a UTC timestamp, else NULL."""
    return F.when(text.rlike(EVENT_TIME_REGEX),
                  F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN)))


def parse_user_event_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``is_object`` and the four typed event fields parsed from ``line``."""
    text = F.col(line)
    parsed = F.from_json(text, USER_EVENT_JSON_SCHEMA)
    # The JSON functions stop after the first value; wrapping the line in an
    # array makes anything after it (e.g. "{}}") a parse error.
    single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    is_object = F.coalesce(F.json_object_keys(text).isNotNull() & single_value, F.lit(False))
    return (lines
            .withColumn("is_object", is_object)
            .withColumn("_j", F.when(F.col("is_object"), parsed))
            .withColumn("id", F.col("_j.id"))
            .withColumn("event_time", parse_event_time(F.col("_j.event_time")))
            .withColumn("user_code", F.col("_j.user_code"))
            .withColumn("user_name", F.col("_j.user_name"))
            .drop("_j"))
