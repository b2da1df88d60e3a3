"""Payloads of framed values, decoded and encoded with registered schemas.

Each framed value names the registered schema its body was written with; it is read
under the subject's latest schema. Schemas come from a registry table (``schema_id,
subject, version, schema``). A subject has a handful of versions, which the expressions
are generated from.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions import avro
from eventlake.functions.frames import frame_messages, frame_prefix


@dataclass(frozen=True)
class SubjectSchemas:
    """The registered schemas of one subject."""

    subject: str
    latest_id: int
    latest_schema: str
    writers: dict[int, str] = field(default_factory=dict)

    @property
    def reader_type(self) -> T.StructType:
        return avro.spark_type(self.latest_schema)


def subject_schemas(registry: DataFrame, subject: str) -> SubjectSchemas:
    """All versions of ``subject``; the highest version is the reader schema."""
    rows = (registry.where(F.col("subject") == subject)
            .select("schema_id", "version", "schema")
            .collect())
    if not rows:
        raise ValueError(f"no registered schema for subject {subject!r}")
    latest = max(rows, key=lambda r: r["version"])
    return SubjectSchemas(subject, int(latest["schema_id"]), latest["schema"],
                          {int(r["schema_id"]): r["schema"] for r in rows})


@cache
def _record_in(value: str, start: int, writer: str, reader: str) -> Column:
    """``avro.read_record`` of a named column. Building it takes a call to the JVM for each
    of its many nodes, so that jobs that run again and again keep it."""
    return avro.read_record(F.col(value), start, writer, reader)


def decode_payloads(records: DataFrame, schemas: SubjectSchemas,
                    value: str = "value") -> DataFrame:
    """Add ``decoded`` and the typed ``payload`` of framed values.

    ``decoded`` is true for a NULL value (NULL payload) and for a value that is byte
    0x00, the id of one of the subject's schemas, and exactly one valid body under it;
    otherwise false with a NULL payload. So is a value whose schema the latest one
    can't read.
    """
    framed = F.col(value)
    payload = F.lit(None).cast(schemas.reader_type)
    for schema_id, writer in schemas.writers.items():
        prefix = frame_prefix(schema_id)
        try:
            body = _record_in(value, len(prefix) + 1, writer, schemas.latest_schema)
        except avro.SchemaError:
            continue
        named = F.substring(framed, 1, len(prefix)) == F.unhex(F.lit(prefix.hex()))
        payload = F.when(named, body).otherwise(payload)
    return (records.withColumn("payload", payload)
            .withColumn("decoded", framed.isNull() | F.col("payload").isNotNull()))


def encode_framed(record: Column, schemas: SubjectSchemas) -> Column:
    """Framed value of a struct column under the subject's latest schema."""
    return frame_messages(avro.write_record(record, schemas.latest_schema), schemas.latest_id)
