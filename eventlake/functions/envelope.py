"""Column functions for message envelopes carried in record headers.

A record from a message-broker source carries its event envelope (a set of
CloudEvents-style attributes) as an ordered ``array<struct<key, value>>`` of
headers. These helpers read and build that array with built-in Spark
expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The ten envelope attributes of a transmitted-filing event, in the order
# producers write them.
ENVELOPE_ATTRIBUTES = (
    "specversion", "type", "source", "id", "time",
    "messageversion", "eventversion", "transactionid", "correlationid",
    "datacontenttype",
)

# ISO-8601 instant with an explicit zone: 'Z' or +-hh:mm, optional fraction.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

# Outbound report envelope: header keys and their fixed values, in order.
# The 'id' and 'time' entries are filled per message.
REPORT_SOURCE = "urn:sigla:gerar-relatorio-transmissao-job"
REPORT_HEADER_LAYOUT = (
    ("specversion", "1"),
    ("type", ""),
    ("source", REPORT_SOURCE),
    ("id", None),
    ("time", None),
    ("messageversion", "1"),
    ("transactionid", ""),
    ("correlationid", ""),
    ("datacontenttype", "application/avro"),
)

HEADER_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    headers ARRAY<STRUCT<key: STRING, value: BINARY>>, header_name STRING)
RETURNS BINARY
RETURN get(headers.value, array_position(headers.key, header_name) - 1)
"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def header_value(headers: Column | str, name: str | Column) -> Column:
    """Binary value of the first header whose key equals ``name`` exactly.

    NULL when no header has that key, the list is NULL, or the value is NULL.
    ``array_position`` finds the first occurrence, so repeated keys yield the
    first value; ``get`` returns NULL for the missing (-1) position.
    """
    h = _col(headers)
    key = name if isinstance(name, Column) else F.lit(name)
    return F.get(h.getField("value"), F.array_position(h.getField("key"), key) - 1)


def header_text(headers: Column | str, name: str) -> Column:
    """UTF-8 text of the first header keyed ``name`` (see :func:`header_value`)."""
    return header_value(headers, name).cast("string")


def header_at(headers: Column | str, position: int) -> Column:
    """UTF-8 text of the header at a zero-based position, whatever its key."""
    return F.get(_col(headers).getField("value"), F.lit(position)).cast("string")


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with a 'Z' or +-hh:mm zone as a UTC timestamp, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_REGEX),
                  F.try_to_timestamp(t, F.lit(ISO_INSTANT_PATTERN)))


def event_date(time: Column | str) -> Column:
    """Calendar date of an instant, in the session time zone (UTC by design)."""
    return F.to_date(_col(time))


def flatten_envelope(records: DataFrame, headers: str = "headers",
                     attributes: Sequence[str] = ENVELOPE_ATTRIBUTES,
                     keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Record position plus each envelope attribute looked up by name.

    ``time`` is typed as a UTC timestamp and ``date`` is its calendar date.
    """
    cols = [F.col(c) for c in keep]
    for a in attributes:
        text = header_text(headers, a)
        cols.append((parse_instant(text) if a == "time" else text).alias(a))
    out = records.select(*cols)
    if "time" in attributes:
        out = out.withColumn("date", event_date("time"))
    return out


def envelope_by_position(records: DataFrame, headers: str = "headers") -> DataFrame:
    """Envelope read the legacy way: ``specversion`` by name, the other nine
    attributes by fixed zero-based positions 1..9 whatever their keys."""
    h = F.col(headers)
    positional = [a for a in ENVELOPE_ATTRIBUTES if a != "specversion"]
    cols = [F.col("topic"), F.col("partition"), F.col("offset"),
            header_text(h, "specversion").alias("specversion")]
    for pos, a in enumerate(positional, start=1):
        name = "time_text" if a == "time" else a
        cols.append(header_at(h, pos).alias(name))
        if a == "time":
            cols.append(parse_instant(header_at(h, pos)).alias("time"))
    return records.select(*cols)


def register_header_function(spark: SparkSession, name: str = "find_header_value") -> None:
    """Register ``name(headers, header_name) -> binary`` for SQL in this session.

    The body is a SQL expression, so calls stay in the JVM and are code
    generated; no Python runs per row.
    """
    spark.sql(HEADER_FUNCTION_SQL.format(name=name))


def build_headers(entries: Iterable[tuple[str, Column | str | None]]) -> Column:
    """Ordered ``array<struct<key string, value binary>>`` from (key, value)
    pairs; string values are literals, Columns are cast to binary."""
    items = []
    for key, value in entries:
        v = F.lit(value) if isinstance(value, str) else value
        items.append(F.struct(F.lit(key).alias("key"), v.cast("binary").alias("value")))
    return F.array(*items)


def message_id() -> Column:
    """A random UUID text per row."""
    return F.expr("uuid()")


def emission_time(clock: Column | None = None) -> Column:
    """Instant as ISO-8601 text with milliseconds and a literal 'Z'.

    The session time zone must be UTC for the 'Z' to be true; the jobs set it.
    """
    c = F.current_timestamp() if clock is None else clock
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def report_headers(id_col: Column | None = None, time_col: Column | None = None) -> Column:
    """The nine outbound report headers, with a fresh id and emission time."""
    fill = {"id": message_id() if id_col is None else id_col,
            "time": emission_time() if time_col is None else time_col}
    return build_headers((k, fill[k] if v is None else v) for k, v in REPORT_HEADER_LAYOUT)
