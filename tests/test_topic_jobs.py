"""Capture, consolidation and report jobs over hand-built records, run by run."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from eventlake.functions.payloads import SubjectSchemas
from eventlake.plans.capture import (
    archived_topic, capture_events, capture_stream, read_zone, run_capture, run_captured, staging_schema)
from eventlake.plans.consolidate import read_date_range, run_consolidate
from eventlake.plans.report import latest_totals, read_changelog, run_report
from eventlake.sources.topic import RECORD_SCHEMA
from eventlake.streaming.runner import run_available
from test_avro import EVENT_V1, EVENT_V2, REPORT

SCHEMAS = SubjectSchemas("filing.transmitted-value", 2087, EVENT_V2, {2041: EVENT_V1, 2087: EVENT_V2})
REPORT_SCHEMAS = SubjectSchemas("transmission.report-value", 2044, REPORT, {2044: REPORT})
# Known version-1 bodies: (product, company) -> hex.
BODIES = {(1, 341): "02AA05", (1, 350): "02BC05", (2, 999): "04CE0F"}


def rec(offset, event_id, time, body, ts=dt.datetime(2024, 3, 1, 12)):
    # Made-up envelope for the tests.
    headers = [("specversion", b"1.0"), ("type", b"t"), ("source", b"s"),
               ("id", None if event_id is None else event_id.encode()), ("time", time.encode()),
               ("messageversion", b"1"), ("eventversion", b"1"), ("transactionid", b""),
               ("correlationid", b""), ("datacontenttype", b"application/avro")]
    value = None if body is None else bytes.fromhex("00000007F9" + body)
    return (b"k", value, "filing.transmitted", 0, offset, ts, 0, headers)


def land(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(folder)


def capture(spark, work):
    return run_capture(spark, archived_topic(spark, f"{work}/landing"), SCHEMAS,
                       f"{work}/staging", f"{work}/ck/capture")


def report(spark, work):
    return run_report(spark, f"{work}/staging", f"{work}/report", f"{work}/ck/report",
                      schema=staging_schema(SCHEMAS), message_schemas=REPORT_SCHEMAS)


def test_capture_report_two_runs(spark, work):
    land(spark, f"{work}/landing", [
        rec(1, "a", "2024-03-01T10:00:00Z", BODIES[(1, 341)]),
        rec(2, "b", "2024-03-01T10:00:00.000-03:00", BODIES[(1, 350)]),
        rec(3, "c", "2021-01-01T00:00:00Z", BODIES[(2, 999)]),
        rec(4, "a", "2024-03-01T10:00:00Z", BODIES[(1, 341)]),
        rec(5, None, "N/A", None),
        rec(6, None, "N/A", None),
        # Recorded in a non-UTC zone: event date shifts to the next UTC day.
        rec(7, "d", "2024-01-01T23:30:00.000-03:00", BODIES[(2, 999)]),
    ])
    first = capture(spark, work)
    assert first.state_rows_updated == 5
    r1 = report(spark, work)
    staging = read_zone(spark, f"{work}/staging", SCHEMAS)
    rows = {r["id"]: r for r in staging.collect()}
    assert sorted(k for k in rows if k) == ["a", "b", "c", "d"] and None in rows
    assert rows["c"]["date"] == dt.date(2021, 1, 1)
    assert rows["d"]["date"] == dt.date(2024, 1, 2)
    assert rows[None]["date"] is None and rows[None]["payload"] is None
    assert rows["a"]["payload"]["data"]["channel"] is None

    land(spark, f"{work}/landing", [rec(8, "a", "2024-03-02T10:00:00Z", BODIES[(1, 341)]),
                                    rec(9, "e", "2024-03-02T10:00:00Z", BODIES[(1, 341)])])
    second = capture(spark, work)
    assert second.state_rows_updated == 1
    r2 = report(spark, work)
    r3 = report(spark, work)
    assert r3.batches == 0
    log = read_changelog(spark, f"{work}/report")
    by_batch = {}
    for r in log.collect():
        by_batch.setdefault(r["batch_id"], set()).add(
            (r["product_code"], r["n_events"], r["n_success"], r["n_error"]))
    assert by_batch[r1.batch_ids[0]] == {(1, 2, 1, 1), (2, 2, 0, 0), (None, 1, 0, 0)}
    assert by_batch[r2.batch_ids[0]] == {(1, 3, 2, 1)}
    totals = {r["product_code"]: tuple(r)[1:] for r in latest_totals(log, ["product_code"]).collect()}
    assert totals[1] == (3, 2, 1)
    msgs = spark.read.parquet(f"{work}/report/messages").where(F.col("product_code") == 1) \
        .orderBy("batch_id").collect()
    assert bytes(msgs[-1]["value"]).hex().upper() == "00000007FC" + "02060402"
    assert [h["key"] for h in msgs[-1]["headers"]][0] == "specversion"


def test_consolidation_copies_each_row_once(spark, work):
    land(spark, f"{work}/landing", [rec(i, f"id{i}", f"2024-03-{1 + i % 3:02d}T10:00:00Z",
                                        BODIES[(1, 341)]) for i in range(30)])
    capture(spark, work)
    schema = staging_schema(SCHEMAS)
    run_consolidate(spark, f"{work}/staging", f"{work}/curated", f"{work}/ck/cons", schema)
    again = run_consolidate(spark, f"{work}/staging", f"{work}/curated", f"{work}/ck/cons", schema)
    assert again.batches == 0
    land(spark, f"{work}/landing", [rec(99, "late", "2024-03-01T11:00:00Z", BODIES[(1, 350)])])
    capture(spark, work)
    run_consolidate(spark, f"{work}/staging", f"{work}/curated", f"{work}/ck/cons", schema)
    staging = read_zone(spark, f"{work}/staging", SCHEMAS)
    curated = read_zone(spark, f"{work}/curated", SCHEMAS)
    assert sorted(map(tuple, curated.collect()), key=str) == sorted(map(tuple, staging.collect()), key=str)


def test_date_range_read_prunes_partitions(spark, work):
    land(spark, f"{work}/landing", [rec(i, f"id{i}", f"2024-03-{10 + i % 5:02d}T10:00:00Z",
                                        BODIES[(1, 341)]) for i in range(20)])
    capture(spark, work)
    run_consolidate(spark, f"{work}/staging", f"{work}/curated", f"{work}/ck/cons",
                    staging_schema(SCHEMAS))
    df = read_date_range(spark, f"{work}/curated", "2024-03-10", "2024-03-12",
                         staging_schema(SCHEMAS))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert {r["date"] for r in df.collect()} == {dt.date(2024, 3, d) for d in (10, 11, 12)}


def test_report_scan_reads_only_two_payload_leaves(spark, work):
    land(spark, f"{work}/landing", [rec(1, "a", "2024-03-01T10:00:00Z", BODIES[(1, 341)])])
    capture(spark, work)
    from eventlake.plans.report import running_counts
    from eventlake.sources.files import parquet_stream_scan
    batch = spark.read.schema(staging_schema(SCHEMAS)).parquet(f"{work}/staging")
    plan = running_counts(batch)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payload:struct<data:struct<product_code:int,company_code:int>>>" in plan
    assert parquet_stream_scan(spark, f"{work}/staging").isStreaming


def test_bounded_dedup_state(spark, work):
    land(spark, f"{work}/landing", [rec(1, "a", "2024-03-01T10:00:00Z", BODIES[(1, 341)]),
                                    rec(2, "a", "2024-03-01T10:00:00Z", BODIES[(1, 341)],
                                        ts=dt.datetime(2024, 3, 1, 13))])
    stream = archived_topic(spark, f"{work}/landing")
    from eventlake.plans.capture import capture_stream
    bounded = capture_stream(stream, SCHEMAS, dedup_horizon="30 days")
    assert "DeduplicateWithinWatermark" in bounded._jdf.queryExecution().logical().toString()
    run_capture(spark, stream, SCHEMAS, f"{work}/staging", f"{work}/ck/b", dedup_horizon="30 days")
    assert read_zone(spark, f"{work}/staging", SCHEMAS).count() == 1


def test_capture_can_cluster_files_per_date(spark, work):
    land(spark, f"{work}/landing", [rec(i, f"id{i}", f"2024-03-{1 + i % 2:02d}T10:00:00Z",
                                        BODIES[(1, 341)]) for i in range(40)])
    run_capture(spark, archived_topic(spark, f"{work}/landing"), SCHEMAS, f"{work}/staging",
                f"{work}/ck", files_per_date=1)
    staged = read_zone(spark, f"{work}/staging", SCHEMAS)
    files = staged.groupBy("date").agg(F.countDistinct("_metadata.file_path").alias("n")).collect()
    assert staged.count() == 40 and all(r["n"] == 1 for r in files)


def test_capture_reads_a_table_stored_as_a_folder(spark, sf001, work):
    tables = f"{work}/tables"
    for name in ("topic_records", "schema_versions"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    ids = [sorted(r["id"] or "" for r in capture_events(spark, d).select("id").collect()) for d in (sf001, tables)]
    assert ids[0] and ids[0] == ids[1]


def test_a_long_run_reports_every_batch(spark, work):
    for i in range(120):
        with open(f"{spark_path(work)}/{i:04}.txt", "w") as f:
            f.write(f"{i}\n")
    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{spark_path(work)}/")
    run = run_available(stream.writeStream.format("noop"), f"{work}/checkpoint")
    assert (run.batches, run.input_rows) == (120, 120)


def spark_path(work):
    """The local folder of this test's input files."""
    path = Path(work.removeprefix("file:")) / "input"
    path.mkdir(parents=True, exist_ok=True)
    return path


def test_runs_of_one_stream_write_a_file_for_each_date_and_range_of_offsets(spark, work):
    rows = [rec(i, f"e{i}", f"2024-03-{1 + i % 10:02d}T10:00:00Z", BODIES[(1, 341)]) for i in range(400)]
    land(spark, f"{work}/landing", rows[:200])
    events = capture_stream(archived_topic(spark, f"{work}/landing"), SCHEMAS)
    run = lambda: run_captured(spark, events, f"{work}/staging", f"{work}/ck/capture", offsets_per_file=100)
    assert run().state_rows_updated == 200
    land(spark, f"{work}/landing", rows[150:])
    assert run().state_rows_updated == 200
    assert run().batches == 0
    found = (read_zone(spark, f"{work}/staging", SCHEMAS).groupBy("date", F.floor(F.col("offset") / 100))
             .agg(F.countDistinct("id").alias("ids"), F.count("payload.data.product_code").alias("decoded"),
                  F.countDistinct("_metadata.file_path").alias("files")).collect())
    assert sum(r["ids"] for r in found) == sum(r["decoded"] for r in found) == 400
    assert len(found) == 10 * 4 and all(r["files"] == 1 for r in found)
