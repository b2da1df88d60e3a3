"""Operators, sinks and streaming helpers on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlake.operators.aggregates import conditional_counts, grouped_count
from eventlake.operators.dedup import first_by_order, stream_dedup
from eventlake.operators.ranking import latest_per_key, top_k_per_group
from eventlake.operators.relational import (
    filter_and_drop, pack_record, select_nested, sql_over_stream,
)
from eventlake.operators.sequences import offset_gaps, value_runs
from eventlake.operators.upsert import row_changes, upsert
from eventlake.sinks.files import changelog_sink, partitioned_parquet_sink
from eventlake.sinks.tables import create_table, table_append_sink
from eventlake.streaming.runner import run_available

T0 = dt.datetime(2024, 3, 1)


def test_latest_per_key_orders_null_last_and_breaks_ties(spark):
    rows = [("u1", None, "z", "a"), ("u1", T0, "b", "b"), ("u1", T0, "c", "c"),
            ("u2", None, "x", "d"), ("u2", None, "y", "e"), (None, T0, "n", "f")]
    df = spark.createDataFrame(rows, "k string, t timestamp, id string, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], "t", "id").collect()}
    assert got == {"u1": "c", "u2": "e", None: "f"}


def test_upsert_merge_semantics(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("a", 10), ("c", 30), (None, 40)], "k string, v int")
    got = sorted(map(tuple, upsert(target, source, ["k"]).collect()), key=str)
    assert got == sorted([("a", 10), ("b", 2), (None, 3), ("c", 30), (None, 40)], key=str)


def test_upsert_updates_every_row_of_a_key(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 5), (None, 3), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("a", 2), ("b", None), ("c", 7), (None, 3)], "k string, v int")
    got = sorted(map(tuple, upsert(target, source, ["k"]).collect()), key=str)
    assert got == sorted([("a", 2)] * 3 + [("b", None), ("c", 7)] + [(None, 3)] * 3, key=str)
    changes = sorted(map(tuple, row_changes(target, source, ["k"], "v").collect()), key=str)
    assert changes == sorted([("a", "updated", 1, 2)] * 2 + [("b", "updated", 5, None), ("c", "inserted", None, 7),
                                                            (None, "inserted", None, 3)], key=str)


def test_guarded_upsert(spark):
    target = spark.createDataFrame([("a", "old", T0), ("b", "keep", T0), ("c", "p", None)],
                                   "k string, v string, t timestamp")
    later, earlier = T0 + dt.timedelta(hours=1), T0 - dt.timedelta(hours=1)
    source = spark.createDataFrame([("a", "new", later), ("b", "stale", earlier),
                                    ("c", "set", None), ("d", "ins", None)],
                                   "k string, v string, t timestamp")
    got = {r["k"]: r["v"] for r in upsert(target, source, ["k"], "t").collect()}
    assert {r["k"]: r["change"] for r in row_changes(target, source, ["k"], "v", "t").collect()} == {
        "a": "updated", "c": "updated", "d": "inserted"}
    assert got == {"a": "new", "b": "keep", "c": "set", "d": "ins"}


def test_first_by_order_and_dedup(spark):
    df = spark.createDataFrame([("x", 2, "late"), ("x", 1, "early"), (None, 1, "n1"),
                                (None, 2, "n2")], "id string, o int, v string")
    assert {r["v"] for r in first_by_order(df.where("id is not null"), ["id"],
                                          [F.col("o")]).collect()} == {"early"}
    assert stream_dedup(df, ["id"]).count() == 2


def test_counts_and_top_k(spark):
    df = spark.createDataFrame([(1, 341), (1, 350), (1, 7), (2, None)], "p int, c int")
    assert {tuple(r) for r in grouped_count(df, ["p"]).collect()} == {(1, 3), (2, 1)}
    got = {r["p"]: (r["n"], r["ok"]) for r in
           conditional_counts(df, ["p"], {"ok": F.col("c") == 341}).collect()}
    assert got == {1: (3, 1), 2: (1, 0)}
    ranked = top_k_per_group(spark.createDataFrame([(1, 5, 2), (1, 6, 2), (1, 7, 9)],
                                                   "p int, c int, n int"),
                             ["p"], [F.col("n").desc(), F.col("c")], 2).collect()
    assert [(r["c"], r["rank"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [(7, 1), (5, 2)]


def test_offset_gaps_and_runs(spark):
    df = spark.createDataFrame([("t", 0, o) for o in (5, 6, 9, 9, 10, 14)] + [("t", 1, 3)],
                               "topic string, partition int, offset bigint")
    gaps = sorted(tuple(r)[2:] for r in offset_gaps(df, ["topic", "partition"]).collect())
    assert gaps == [(7, 8, 2), (11, 13, 3)]
    names = spark.createDataFrame([("u", 1, "a"), ("u", 2, "a"), ("u", 3, None), ("u", 4, None),
                                   ("u", 5, "a"), ("u", 6, "a"), ("u", 7, "b"), ("v", 1, "a")],
                                  "k string, t int, v string")
    want = {("u", 1): 1, ("u", 2): 1, ("u", 3): 2, ("u", 4): 2, ("u", 5): 3, ("u", 6): 3,
            ("u", 7): 4, ("v", 1): 1}
    for width in (1, 2, 3, 100):
        runs = value_runs(names, ["k"], ["t"], "v", bucket=F.floor(F.col("t") / width))
        assert {(r["k"], r["t"]): r["version_no"] for r in runs.collect()} == want


def test_relational_helpers(spark):
    df = spark.createDataFrame([((1, 2), "x")], "p struct<a:int,b:int>, s string")
    assert select_nested(df, {"b": "p.b"}).first()[0] == 2
    assert filter_and_drop(df, F.col("s") == "x", ["s"]).columns == ["p"]
    assert sql_over_stream(df, "packed", "SELECT p.a FROM packed").first()[0] == 1
    rec = df.select(pack_record(["s"]).alias("r")).first()["r"]
    assert rec["data"]["s"] == "x"


def test_table_sinks(spark, work):
    src = f"{work}/src"
    spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string").write.parquet(src)
    stream = spark.readStream.schema("n int, s string").parquet(src)
    name = "events_" + work.rsplit("-", 1)[-1]
    create_table(spark, name, stream.schema, location=f"{work}/table")
    table_append_sink(stream, name, f"{work}/ck1").awaitTermination()
    assert spark.table(name).count() == 2
    counts = stream.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    run_available(changelog_sink(counts, f"{work}/log", f"{work}/ck2"))
    assert spark.read.parquet(f"{work}/log").count() == 2
    run_available(partitioned_parquet_sink(stream, f"{work}/zone", ["s"], f"{work}/ck3"))
    assert sorted(r["s"] for r in spark.read.parquet(f"{work}/zone").collect()) == ["a", "b"]
