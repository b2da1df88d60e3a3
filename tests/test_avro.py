"""Avro bodies: the same bytes as Java Avro's, schema resolution, malformed input."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from eventlake.functions import avro

EVENT_V1 = ('{"type":"record","name":"E","fields":[{"name":"data","type":{"type":"record",'
            '"name":"D","fields":[{"name":"product_code","type":"int"},'
            '{"name":"company_code","type":"int"}]}}]}')
EVENT_V2 = ('{"type":"record","name":"E","fields":[{"name":"data","type":{"type":"record",'
            '"name":"D","fields":[{"name":"product_code","type":"int"},'
            '{"name":"company_code","type":"int"},'
            '{"name":"channel","type":["null","string"],"default":null}]}}]}')
REPORT = ('{"type":"record","name":"R","fields":[{"name":"data","type":{"type":"record",'
          '"name":"RD","fields":[{"name":"product_code","type":"int"},'
          '{"name":"n_events","type":"long"},{"name":"n_success","type":"long"},'
          '{"name":"n_error","type":"long"}]}}]}')
# A made-up schema with strings between numbers and both orders of nullable types.
MIXED = ('{"type":"record","name":"M","fields":[{"name":"a","type":"string"},'
         '{"name":"b","type":["long","null"]},{"name":"c","type":["null","string"]},'
         '{"name":"d","type":"long"}]}')


def read(spark, bodies, writer, reader):
    rows = spark.createDataFrame([(i, bytes.fromhex(b)) for i, b in enumerate(bodies)],
                                 "i int, body binary")
    found = rows.select("i", avro.read_record(F.col("body"), 1, writer, reader).alias("r"))
    return [None if r["r"] is None else r["r"].asDict(recursive=True)
            for r in sorted(found.collect())]


def event(p, c, channel=None):
    return {"data": {"product_code": p, "company_code": c, "channel": channel}}


def test_known_bodies(spark):
    assert read(spark, ["02AA05", "02BC05", "04CE0F", "0100"], EVENT_V1, EVENT_V2) == [
        event(1, 341), event(1, 350), event(2, 999), event(-1, 0)]
    assert read(spark, ["02AA0500", "02AA0502046F6B", "02AA050200"], EVENT_V2, EVENT_V2) == [
        event(1, 341), event(1, 341, "ok"), event(1, 341, "")]


def test_malformed_bodies_are_null(spark):
    # Made-up damage: cut short, bad branch, bad length, bytes left over, number out of
    # range or without an end, text that isn't UTF-8.
    bodies = ["", "02", "02AA", "02AA05", "02AA0501", "02AA0504", "02AA05FF", "02AA050000",
              "02AA0502066F6B", "02AA0502016F", "FFFFFFFF7F0200", "FFFFFFFFFFFF010200",
              "02AA050202FF", "02AA0502FEFFFFFF0F"]
    assert read(spark, bodies, EVENT_V2, EVENT_V2) == [None] * len(bodies)


def test_schemas_that_cannot_be_read(spark):
    with pytest.raises(avro.SchemaError):
        avro.read_record(F.col("body"), 1, EVENT_V1, EVENT_V2.replace(',"default":null', ""))
    with pytest.raises(avro.SchemaError):
        avro.spark_type(EVENT_V1.replace('"int"', '"double"'))


def test_spark_type_of_latest_schema():
    assert avro.spark_type(EVENT_V2).simpleString() == \
        "struct<data:struct<product_code:int,company_code:int,channel:string>>"


def java_body(spark, schema_text, values):
    """The body that the Avro library on Spark's class path writes."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_text)
    unions = {"b": "long", "c": "string"}
    text = json.dumps({k: {unions[k]: v} if k in unions and v is not None else v
                       for k, v in values.items()})
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().jsonDecoder(schema, text)
    record = jvm.org.apache.avro.generic.GenericDatumReader(schema).read(None, decoder)
    stream = jvm.java.io.ByteArrayOutputStream()
    encoder = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(stream, None)
    jvm.org.apache.avro.generic.GenericDatumWriter(schema).write(record, encoder)
    encoder.flush()
    return bytes(stream.toByteArray())


def test_bodies_match_the_java_library_and_read_back(spark):
    rng = random.Random(7)
    edges = [0, -1, 1, 63, 64, -64, -65, (1 << 31) - 1, -(1 << 31), (1 << 63) - 1, -(1 << 63)]
    numbers = edges + [rng.randrange(-(1 << s), 1 << s) for s in range(1, 63, 3)]
    texts = ["", "ok", "Portal ", "çãé", "日本語", "🙂", "x" * 200, "\x00"]
    rows = [{"a": rng.choice(texts), "b": rng.choice([None, *numbers]),
             "c": rng.choice([None, *texts]), "d": n} for n in numbers * 3]
    typed = spark.createDataFrame([(i, r) for i, r in enumerate(rows)],
                                  "i int, r struct<a:string,b:bigint,c:string,d:bigint>")
    bodies = typed.select("i", avro.write_record(F.col("r"), MIXED).alias("body"))
    written = [bytes(r["body"]) for r in sorted(bodies.collect())]
    assert written == [java_body(spark, MIXED, r) for r in rows]
    assert read(spark, [b.hex() for b in written], MIXED, MIXED) == rows


def test_null_in_a_required_field_stops_the_job(spark):
    rows = spark.createDataFrame([((None, None, None, 1),)],
                                 "r struct<a:string,b:bigint,c:string,d:bigint>")
    with pytest.raises(Exception, match="a can't be null"):
        rows.select(avro.write_record(F.col("r"), MIXED)).collect()
