"""Avro bodies read and written by column expressions.

The expressions are generated from the schemas: records, nested at will, of int,
long and string fields, each of which may be nullable. A field starts where the one
before it ends, so every step yields a value and the position after it, and the
next step is built on that. A step that meets malformed bytes yields NULL, and so
does everything after it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPARK_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "string": T.StringType()}
#: Bytes that a number of each kind can take, and the bits that the last one can't have.
NUMBER_BYTES = {"int": (5, 0xF0), "long": (10, 0xFE)}


class SchemaError(ValueError):
    """A schema, or a pair of writer and reader schema, that can't be used."""


@dataclass(frozen=True)
class Field:
    """One field: a record's fields, or the kind of a plain value."""

    name: str
    kind: str
    fields: tuple[Field, ...] = ()
    null_branch: int | None = None
    has_default: bool = False
    default: object = None


def _field(name: str, declared, **options) -> Field:
    if isinstance(declared, dict) and declared["type"] != "record":
        return _field(name, declared["type"], **options)
    if isinstance(declared, dict):
        return Field(name, "record", record_fields(declared), **options)
    if isinstance(declared, list):
        if len(declared) != 2 or "null" not in declared:
            raise SchemaError("only unions of null and one other type are supported")
        null_branch = declared.index("null")
        found = _field(name, declared[1 - null_branch], null_branch=null_branch, **options)
        if found.kind == "record":
            raise SchemaError("nullable records are not supported")
        return found
    if declared not in SPARK_TYPES:
        raise SchemaError(f"unsupported type {declared!r}")
    return Field(name, declared, **options)


def record_fields(schema: str | dict) -> tuple[Field, ...]:
    """The fields of a record schema, in the order in which they are written."""
    declared = json.loads(schema) if isinstance(schema, str) else schema
    if not isinstance(declared, dict) or declared.get("type") != "record":
        raise SchemaError("a message must be a record")
    return tuple(_field(f["name"], f["type"], has_default="default" in f, default=f.get("default"))
                 for f in declared["fields"])


def spark_type(schema: str | dict) -> T.StructType:
    """The struct that a record of the schema is read into."""
    def struct(fields: tuple[Field, ...]) -> T.StructType:
        return T.StructType([
            T.StructField(f.name, struct(f.fields) if f.kind == "record" else SPARK_TYPES[f.kind])
            for f in fields])
    return struct(record_fields(schema))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _step(after: Column, value: Column) -> Column:
    return F.struct(after.cast("int").alias("after"), value.alias("value"))


def _long(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _number(body: Column, at: Column, kind: str) -> Column:
    """The zigzag number at a position: seven bits a byte, the lowest first, with the
    high bit set on all but the last byte."""
    def five_bytes(start: Column) -> Column:
        digits = F.rpad(F.hex(F.substring(body, start, F.lit(5))), 10, "0")
        return F.conv(digits, 16, 10).cast("long")

    if kind == "long":
        return _once(five_bytes(at), lambda low: _once(
            five_bytes(at + 5), lambda high: _number_in([low, high], at, kind)))
    return _once(five_bytes(at), lambda low: _number_in([low], at, kind))


def _number_in(parts: list[Column], at: Column, kind: str) -> Column:
    """The number that starts the given runs of five bytes."""
    size, barred_last = NUMBER_BYTES[kind]
    bits = found = None
    for i in range(size):
        part, low_bit = parts[i // 5], 8 * (4 - i % 5)
        left = 7 * i - low_bit
        moved = F.shiftleft(part, left) if left >= 0 else F.shiftrightunsigned(part, -left)
        seven = moved.bitwiseAND(_long((0x7F << 7 * i) % (1 << 64)))
        bits = seven if bits is None else bits.bitwiseOR(seven)
        number = F.shiftrightunsigned(bits, 1).bitwiseXOR(-bits.bitwiseAND(_long(1)))
        barred = (barred_last if i == size - 1 else 0x80) << low_bit
        ends = part.bitwiseAND(_long(barred)) == _long(0)
        step = _step(at + i + 1, number)
        found = F.when(ends, step) if found is None else found.when(ends, step)
    return found


def _text(body: Column, at: Column) -> Column:
    def decoded(size: Column) -> Column:
        start, length = size["after"], size["value"]
        text = F.substring(body, start, length.cast("int")).cast("string")
        return F.when((length >= 0) & (length <= F.length(body) - start + 1) & F.is_valid_utf8(text),
                      _step(start + length, text))

    return _once(_number(body, at, "int"), decoded)


def _plain(body: Column, at: Column, field: Field) -> Column:
    if field.kind == "string":
        return _text(body, at)
    return _once(_number(body, at, field.kind),
                 lambda n: F.when(n.isNotNull(),
                                  _step(n["after"], n["value"].cast(SPARK_TYPES[field.kind]))))


def _value(body: Column, at: Column, field: Field) -> Column:
    if field.null_branch is None:
        return _plain(body, at, field)
    return _once(_number(body, at, "int"), lambda branch: F.when(
        branch["value"] == field.null_branch,
        _step(branch["after"], F.lit(None).cast(SPARK_TYPES[field.kind]))).when(
        branch["value"] == 1 - field.null_branch, _plain(body, branch["after"], field)))


def _plain_fields(fields: tuple[Field, ...], path: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], Field]]:
    found = []
    for f in fields:
        inner = (*path, f.name)
        found += _plain_fields(f.fields, inner) if f.kind == "record" else [(inner, f)]
    return found


def _check_readable(writer: tuple[Field, ...], reader: tuple[Field, ...]) -> None:
    written = {f.name: f for f in writer}
    for field in reader:
        source = written.get(field.name)
        if source is None:
            if field.kind == "record" or not field.has_default:
                raise SchemaError(f"reader field {field.name!r} has no default")
        elif field.kind == source.kind == "record":
            _check_readable(source.fields, field.fields)
        elif field.kind != source.kind and (source.kind, field.kind) != ("int", "long"):
            raise SchemaError(f"cannot read {source.kind} as {field.kind}")
        elif source.null_branch is not None and field.null_branch is None:
            raise SchemaError(f"field {field.name!r} can be null but its reader's can't")


def read_record(body: Column, start: int, writer: str, reader: str) -> Column:
    """The record that fills ``body`` from byte ``start`` (from 1) to its end, written
    under one schema and read under another; NULL unless it is exactly one record."""
    wanted = record_fields(reader)
    written = record_fields(writer)
    _check_readable(written, wanted)

    def struct(fields: tuple[Field, ...], values: dict, path: tuple[str, ...] = ()) -> Column:
        columns = []
        for f in fields:
            inner = (*path, f.name)
            if f.kind == "record":
                column = struct(f.fields, values, inner)
            else:
                column = values.get(inner, F.lit(f.default)).cast(SPARK_TYPES[f.kind])
            columns.append(column.alias(f.name))
        return F.struct(*columns)

    def rest(fields: list, at: Column, values: dict) -> Column:
        if not fields:
            return F.when(at == F.length(body) + 1, struct(wanted, values))
        (path, field), *later = fields
        return _once(_value(body, at, field),
                     lambda step: rest(later, step["after"], {**values, path: step["value"]}))

    return rest(_plain_fields(written), F.lit(start), {})


def _number_digits(number: Column) -> Column:
    """Hex digits of a zigzag number."""
    size, _ = NUMBER_BYTES["long"]

    def digits(bits: Column) -> Column:
        parts = []
        for i in range(size):
            left = F.shiftrightunsigned(bits, 7 * i)
            more = F.shiftrightunsigned(left, 7) != 0
            byte = left.bitwiseAND(F.lit(0x7F)) + F.when(more, 0x80).otherwise(0)
            part = F.lpad(F.hex(byte), 2, "0")
            parts.append(part if i == 0 else F.when(left != 0, part).otherwise(""))
        return F.concat(*parts)

    wide = number.cast("long")
    return _once(F.shiftleft(wide, 1).bitwiseXOR(F.shiftright(wide, 63)), digits)


def write_record(record: Column, schema: str) -> Column:
    """The body of a struct column whose fields are named as in the schema. A NULL in
    a field that can't be null stops the job."""
    parts = []
    for path, field in _plain_fields(record_fields(schema)):
        value = record
        for name in path:
            value = value[name]
        digits = _number_digits(value) if field.kind != "string" else F.concat(
            _number_digits(F.octet_length(value)), F.hex(value))
        if field.null_branch is None:
            absent = F.raise_error(F.lit(f"{'.'.join(path)} can't be null")).cast("string")
        else:
            absent = _number_digits(F.lit(field.null_branch))
            digits = F.concat(_number_digits(F.lit(1 - field.null_branch)), digits)
        parts.append(F.when(value.isNull(), absent).otherwise(digits))
    return F.unhex(F.concat(*parts))
