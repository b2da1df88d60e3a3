"""Framing of values: magic byte, schema id and body."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlake.functions.frames import frame_messages, unframe_messages


def test_unframe_edge_cases(spark):
    rows = [(1, None), (2, b""), (3, b"\x00\x00"), (4, b"\x00\x00\x00\x01\x02"),
            (5, b"\x00\x00\x00\x07\xf9\x02\xaa\x05"), (6, b"{\"a\":1}")]
    df = spark.createDataFrame(rows, "offset int, value binary") \
        .withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
    out = {r["offset"]: r for r in unframe_messages(df).collect()}
    assert (out[1]["magic"], out[1]["schema_id"], out[1]["body_hex"]) == (None, None, None)
    assert (out[2]["magic"], out[2]["schema_id"], out[2]["body_hex"]) == (None, None, None)
    assert (out[3]["magic"], out[3]["schema_id"], out[3]["body_hex"]) == (0, None, None)
    assert (out[4]["magic"], out[4]["schema_id"], out[4]["body_hex"]) == (0, 258, "")
    assert (out[5]["schema_id"], out[5]["body_hex"]) == (2041, "02AA05")
    assert out[6]["magic"] == ord("{")


def test_frame_prefix(spark):
    df = spark.createDataFrame([(bytes.fromhex("02040202"),)], "b binary")
    got = df.select(F.hex(frame_messages("b", 258))).first()[0]
    assert got == "000000010202040202"
