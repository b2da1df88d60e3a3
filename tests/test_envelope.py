"""Header lookups, instant parsing and the SQL header function."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.functions.envelope import (
    envelope_by_position, flatten_envelope, header_text, parse_instant,
    register_header_function, report_headers,
)
from eventlake.sources.topic import RECORD_SCHEMA

# Made-up envelope attributes for the tests.
FULL = [("specversion", "1.0"), ("type", "t"), ("source", "s"), ("id", "e1"),
        ("time", "2024-01-01T23:30:00.000-03:00"), ("messageversion", "1"),
        ("eventversion", "2"), ("transactionid", "x"), ("correlationid", ""),
        ("datacontenttype", "application/avro")]


def record(offset, headers):
    hs = None if headers is None else [(k, None if v is None else v.encode()) for k, v in headers]
    return (None, None, "filing.transmitted", 0, offset, dt.datetime(2024, 1, 1), 0, hs)


@pytest.fixture()
def records(spark):
    rows = [
        record(1, FULL),
        record(2, list(reversed(FULL))),                               # reordered
        record(3, FULL + [("specversion", "9.9")]),                    # repeated key
        record(4, [h for h in FULL if h[0] != "type"]),                # missing key
        record(5, None),                                               # NULL list
        record(6, []),                                                 # empty list
        record(7, [("id", None), ("id", "later")] + FULL[4:]),         # NULL value first
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_lookup_by_name_ignores_order_and_repeats(records):
    out = by_offset(flatten_envelope(records))
    assert out[1]["type"] == out[2]["type"] == "t"
    assert out[3]["specversion"] == "1.0"
    assert out[4]["type"] is None and out[4]["source"] == "s"
    assert out[5]["id"] is None and out[6]["id"] is None
    assert out[7]["id"] is None
    assert out[1]["correlationid"] == ""
    assert out[1]["time"] == dt.datetime(2024, 1, 2, 2, 30)
    assert out[1]["date"] == dt.date(2024, 1, 2)


def test_positional_reading_shifts_with_layout(records):
    out = by_offset(envelope_by_position(records))
    assert out[1]["type"] == "t" and out[1]["time_text"] == FULL[4][1]
    assert out[2]["type"] == ""
    assert out[4]["type"] == "s"
    assert out[5]["type"] is None and out[6]["source"] is None


@pytest.mark.parametrize("text, expected", [
    ("2024-03-01T02:40:13.978Z", dt.datetime(2024, 3, 1, 2, 40, 13, 978000)),
    ("2024-03-01T00:10:02-03:00", dt.datetime(2024, 3, 1, 3, 10, 2)),
    ("2024-03-01T00:10:02.123456+00:00", dt.datetime(2024, 3, 1, 0, 10, 2, 123456)),
    ("N/A", None), ("", None), ("yesterday", None), ("05/03/2024 10:00", None),
    ("2024-02-30T10:00:00Z", None), ("2024-03-01T00:10:02", None), (None, None),
])
def test_parse_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_instant("t")).first()[0]
    assert got == expected


def test_sql_header_function(spark, records):
    register_header_function(spark)
    records.createOrReplaceTempView("recs")
    out = {r[0]: r[1] for r in spark.sql(
        "SELECT offset, hex(find_header_value(headers, 'specversion')) FROM recs").collect()}
    assert out[1] == "312E30" and out[3] == "312E30" and out[5] is None and out[6] is None
    assert spark.sql("SELECT find_header_value(headers, NULL) FROM recs").first()[0] is None


def test_report_headers_layout(spark):
    row = spark.range(1).select(report_headers(F.lit("i"), F.lit("t")).alias("h")).first()
    keys = [h["key"] for h in row["h"]]
    assert keys == ["specversion", "type", "source", "id", "time", "messageversion",
                    "transactionid", "correlationid", "datacontenttype"]
    assert bytes(row["h"][2]["value"]) == b"urn:sigla:gerar-relatorio-transmissao-job"


def test_header_text_is_codegen_friendly(records):
    plan = records.select(header_text("headers", "id"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
