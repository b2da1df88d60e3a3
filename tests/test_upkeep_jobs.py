"""Repairs of the curated zone, and what runs record of themselves."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from eventlake.plans.capture import archived_topic, read_zone, run_capture, staging_schema
from eventlake.plans.consolidate import run_consolidate
from eventlake.plans.repair import differing_values, repair_curated
from eventlake.sinks.zones import RepairableZone
from eventlake.streaming.ledger import file_sizes_by_run, observe_offsets, partition_lag, read_ledger, record_run
from test_topic_jobs import BODIES, SCHEMAS, capture, land, rec

SCHEMA = staging_schema(SCHEMAS)


def multiset(df):
    return collections.Counter(map(str, df.collect()))


def consolidate(spark, work):
    return run_consolidate(spark, f"{work}/staging", f"{work}/curated", f"{work}/ck/cons", SCHEMA)


def test_only_damaged_dates_are_rebuilt(spark, work):
    land(spark, f"{work}/landing", [rec(i, f"id{i}", f"2024-03-{1 + i % 5:02d}T10:00:00Z" if i % 6 else "N/A",
                                        BODIES[(1, 341)]) for i in range(60)])
    capture(spark, work)
    consolidate(spark, work)
    staging, zone = read_zone(spark, f"{work}/staging", SCHEMAS), RepairableZone(spark, f"{work}/curated", SCHEMA)
    sound = zone.files()
    assert repair_curated(staging, zone) == [] and zone.files() == sound
    # Made-up damage: a date and all rows without one are lost, another date stands twice.
    lost = ("2024-03-02", "__HIVE_DEFAULT_PARTITION__")
    zone.replace([f for f in sound if zone.value_of(f) in lost], zone.read().where("date = '2024-03-03'"))
    assert multiset(zone.read()) != multiset(staging)
    damaged = zone.files()
    assert {str(d) for d in repair_curated(staging, zone)} == {"None", "2024-03-02", "2024-03-03"}
    assert multiset(zone.read()) == multiset(staging)
    kept = {f for f in damaged if zone.value_of(f) in ("2024-03-01", "2024-03-04", "2024-03-05")}
    assert kept and kept <= set(zone.files())
    repaired = zone.files()
    assert repair_curated(staging, zone) == [] and zone.files() == repaired

    land(spark, f"{work}/landing", [rec(99, "late", "2024-03-02T11:00:00Z", BODIES[(1, 350)])])
    capture(spark, work)
    assert consolidate(spark, work).input_rows == 1
    assert multiset(zone.read()) == multiset(read_zone(spark, f"{work}/staging", SCHEMAS))
    assert repair_curated(read_zone(spark, f"{work}/staging", SCHEMAS), zone) == []


def test_digests_tell_columns_and_repeats_apart(spark):
    table = lambda *rows: spark.createDataFrame(rows, "date string, a string, b string")
    differ = lambda one, other: sorted(map(str, differing_values(table(*one), table(*other), "date")))
    x, y = ("d", "v", None), ("d", None, "v")
    assert differ([x, y], [y, x]) == [] and differ([x], [y]) == ["d"] and differ([x, x], [x]) == ["d"]
    assert differ([x, x, y, y], [x, y, y, y]) == ["d"]
    assert differ([x, (None, "1", "1")], [x, ("e", "1", "1")]) == ["None", "e"]


def test_runs_record_offsets_and_files(spark, work):
    def record(offset, partition, event_id, date):
        row = list(rec(offset, event_id, f"2024-03-{date:02d}T10:00:00Z", BODIES[(1, 341)]))
        row[3] = partition
        return tuple(row)

    def run():
        stream = observe_offsets(archived_topic(spark, f"{work}/landing"), [0, 1, 2])
        result = run_capture(spark, stream, SCHEMAS, f"{work}/staging", f"{work}/ck/capture")
        record_run(spark, f"{work}/ledger", result, f"{work}/staging", SCHEMA)
        return result.batch_ids[0] if result.batch_ids else None

    first = [record(5, 0, "a", 1), record(6, 0, "b", 1), record(8, 1, "c", 2)]
    second = [record(9, 0, "a", 1), record(12, 1, "d", 1), record(3, 2, "e", 2)]
    batches = []
    for rows in (first, second):
        land(spark, f"{work}/landing", rows)
        batches.append(run())
    batches.append(run())
    assert batches[2] is None
    ledger = read_ledger(spark, f"{work}/ledger")
    runs = spark.createDataFrame(list(enumerate(batches)), "run_no int, first_batch long")
    lag = partition_lag(spark.read.parquet(f"{work}/landing"), runs, ledger).collect()
    assert {(r["run_no"], r["partition"]): (r["next_offset"], r["committed_offset"], r["lag"]) for r in lag} == {
        (0, 0): (10, 7, 3), (0, 1): (13, 9, 4), (0, 2): (4, 3, 1),
        **{(run, p): (end, end, 0) for run in (1, 2) for p, end in enumerate((10, 13, 4))}}
    sizes = file_sizes_by_run(read_zone(spark, f"{work}/staging", SCHEMAS), "date", ledger).collect()
    assert {(r["first_batch"], r["date"].day): r["n_rows"] for r in sizes} == {
        (batches[0], 1): 2, (batches[0], 2): 1, (batches[1], 1): 1, (batches[1], 2): 1}
    assert all(r["min_file_rows"] * r["n_files"] <= r["n_rows"] <= r["max_file_rows"] * r["n_files"] for r in sizes)
    assert sum(len(r["files"]) for r in ledger.collect()) == sum(r["n_files"] for r in sizes)
