"""Wire framing of message values: magic byte, 4-byte schema id, body.

Values on the topic are framed as byte 0x00, the big-endian id of the
registered schema the body was written with, then the Avro body. These are
plain binary expressions, so they run JVM-side and code generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAGIC_BYTE = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frame_magic(value: Column | str) -> Column:
    """First byte as 0..255; NULL for a NULL or empty value."""
    v = _col(value)
    return F.when(F.length(v) >= 1,
                  F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def frame_schema_id(value: Column | str) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer; NULL below five bytes."""
    v = _col(value)
    return F.when(F.length(v) >= 5,
                  F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def frame_body(value: Column | str) -> Column:
    """Bytes from the sixth on (empty for a five-byte value); NULL below five."""
    v = _col(value)
    return F.when(F.length(v) >= 5, F.substring(v, 6, 2147483647))


def is_framed(value: Column | str) -> Column:
    """True when the value has at least five bytes and starts with 0x00."""
    v = _col(value)
    return (F.length(v) >= 5) & (F.substring(v, 1, 1) == F.unhex(F.lit("00")))


def unframe_messages(records: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Split every value into magic byte, schema id and body hex, unchecked."""
    return records.select(
        *keep,
        frame_magic(value).alias("magic"),
        frame_schema_id(value).alias("schema_id"),
        F.hex(frame_body(value)).alias("body_hex"),
    )


def frame_prefix(schema_id: int) -> bytes:
    """Magic byte and big-endian schema id, as every framed value starts."""
    if not 0 <= schema_id < 1 << 32:
        raise ValueError("schema id must fit in four unsigned bytes")
    return bytes([MAGIC_BYTE]) + schema_id.to_bytes(4, "big")


def frame_messages(body: Column | str, schema_id: int) -> Column:
    """Prefix Avro bodies with the magic byte and a 4-byte big-endian id."""
    return F.concat(F.unhex(F.lit(frame_prefix(schema_id).hex())), _col(body))
