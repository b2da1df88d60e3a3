"""Hourly topic traffic and the resolution of failed transmissions."""

from __future__ import annotations

import bisect
import collections
import datetime as dt

import pandas as pd

import brute
from compare import multiset
from eventlake.plans.error_resolution import next_successes, transmission_error_resolution
from eventlake.plans.traffic import run_traffic, topic_traffic_hourly, traffic_totals
from eventlake.sources.topic import RECORD_SCHEMA, topic_scan


def test_hourly_traffic_of_the_archive(spark, sf001):
    records = pd.read_parquet(f"{sf001}/topic_records.parquet")
    sizes = records.value.map(lambda v: None if v is None else len(v))
    grouped = pd.DataFrame({
        "topic": records.topic, "partition": records.partition,
        "hour": records.timestamp.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h"),
        "empty": sizes.isna().astype(int), "size": sizes.fillna(0).astype(int)}) \
        .groupby(["topic", "partition", "hour"]).agg(n=("size", "size"), nulls=("empty", "sum"),
                                                     total=("size", "sum"), top=("size", "max"))
    want = [(t, p, h.to_pydatetime(), *map(int, row)) for (t, p, h), row in
            zip(grouped.index, grouped.itertuples(index=False))]
    assert multiset(topic_traffic_hourly(spark, sf001).collect()) == multiset(want)


def test_traffic_runs_write_only_what_changed(spark, work):
    def land(*rows):
        # Made-up records: partition, offset, hour and value.
        spark.createDataFrame([(None, v, "t", p, o, dt.datetime(2024, 3, 1, h, 30), 0, None)
                               for p, o, h, v in rows], RECORD_SCHEMA) \
            .write.mode("append").parquet(f"{work}/landing")

    def run():
        return run_traffic(spark, topic_scan(spark, None, path=f"{work}/landing"), f"{work}/out",
                           f"{work}/ck")

    land((0, 1, 10, b"abc"), (0, 2, 10, None), (1, 1, 11, b""))
    run()
    land((0, 3, 10, b"abcde"))
    run()
    assert run().batches == 0
    assert spark.read.parquet(f"{work}/out").where("batch_id > 0").count() == 1
    hour = dt.datetime(2024, 3, 1, 10)
    assert multiset(traffic_totals(spark, f"{work}/out").collect()) == multiset([
        ("t", 0, hour, 3, 1, 8, 5), ("t", 1, hour + dt.timedelta(hours=1), 1, 0, 0, 0)])


def resolved(events):
    """Errors with their next success, searched one by one."""
    successes = collections.defaultdict(list)
    for e in events:
        if e["company_code"] == 341 and e["time"] is not None:
            successes[e["declarant"], e["product_code"]].append((e["time"], e["id"]))
    for found in successes.values():
        found.sort()
    for e in events:
        if e["company_code"] != 350:
            continue
        hit = (None, None)
        if None not in (e["declarant"], e["product_code"], e["time"]):
            found = successes[e["declarant"], e["product_code"]]
            at = bisect.bisect_right(found, (e["time"], "\U0010ffff"))
            hit = found[at] if at < len(found) else hit
        yield (e["id"], e["declarant"], e["product_code"], e["time"], hit[1], hit[0])


def test_errors_of_the_archive_and_their_next_success(spark, sf001):
    events = [{**e, "declarant": None if e["key"] is None else bytes(e["key"]).decode()}
              for e in brute.events(sf001)]
    found = transmission_error_resolution(spark, sf001).collect()
    assert multiset(tuple(r)[:6] for r in found) == multiset(resolved(events))
    assert any(r["next_success_id"] for r in found)
    for r in found:
        if r["next_success_time"] is not None:
            assert abs(r["hours_to_success"] * 3600
                       - (r["next_success_time"] - r["error_time"]).total_seconds()) < 1e-3


def test_next_success_on_ties_nulls_and_hour_borders(spark):
    def at(hour, minute=0):
        return dt.datetime(2024, 3, 1, hour, minute)

    # Made-up outcomes: equal times, neighbouring hours, missing fields.
    rows = [("e1", "d", 1, 350, at(10)), ("e2", "d", 1, 350, at(10, 59)), ("e3", "d", 1, 350, at(15)),
            ("s0", "d", 1, 341, at(10)), ("s2", "d", 1, 341, at(10, 30)), ("s1", "d", 1, 341, at(10, 30)),
            ("s3", "d", 1, 341, at(14)), ("s4", "d", 2, 341, at(16)), ("s5", "d", 1, 341, None),
            ("e4", None, 1, 350, at(9)), ("e5", "d", None, 350, at(9)), ("e6", "d", 1, 350, None),
            ("x", "d", 1, 7, at(12))]
    events = spark.createDataFrame(
        rows, "id string, declarant string, product_code int, company_code int, time timestamp")
    found = {r["id"]: r["next_success_id"] for r in next_successes(events).collect()}
    assert found == {"e1": "s1", "e2": "s3", "e3": None, "e4": None, "e5": None, "e6": None}
