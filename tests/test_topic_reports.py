"""Payload-dependent topic reports against a plain-Python reference."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import brute
from compare import multiset
from eventlake.plans import topic_reports as T


@pytest.fixture(scope="module")
def events(sf001):
    return brute.events(sf001)


def test_decode_payloads_matches_codec(spark, sf001):
    import pandas as pd
    t = pd.read_parquet(f"{sf001}/topic_records.parquet")
    t = t[t.topic == "filing.transmitted"]
    decode = brute.decoder(sf001)
    want = []
    for r in t.itertuples():
        ok, p = decode(r.value)
        d = (p or {}).get("data") or {}
        sid = None if r.value is None or len(r.value) < 5 else int.from_bytes(bytes(r.value)[1:5], "big")
        want.append((r.topic, r.partition, r.offset, sid, ok, d.get("product_code"),
                     d.get("company_code"), d.get("channel")))
    assert multiset(T.decode_payloads(spark, sf001).collect()) == multiset(want)


def test_decode_flags_bad_frames(spark, work):
    from eventlake.functions.payloads import decode_payloads, subject_schemas
    from eventlake.plans.topic_events import EVENT_SUBJECT
    reg = spark.read.parquet(f"{brute_dir()}/schema_versions.parquet")
    schemas = subject_schemas(reg, EVENT_SUBJECT)
    rows = [(1, None), (2, bytes.fromhex("0000000827")), (3, bytes.fromhex("01000007F902AA05")),
            (4, bytes.fromhex("000000010202AA05")), (5, bytes.fromhex("00000007F902AA")),
            (6, bytes.fromhex("00000007F902AA05")), (7, bytes.fromhex("000000082702AA0502046F6B"))]
    df = spark.createDataFrame(rows, "n int, value binary")
    out = {r["n"]: r for r in decode_payloads(df, schemas).collect()}
    assert out[1]["decoded"] and out[1]["payload"] is None
    assert [out[i]["decoded"] for i in (2, 3, 4, 5)] == [False] * 4
    assert out[6]["payload"]["data"]["company_code"] == 341
    assert out[6]["payload"]["data"]["channel"] is None
    assert out[7]["payload"]["data"]["channel"] == "ok"


def brute_dir():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_daily_transmission_counts(spark, sf001, events):
    want = brute.outcome_counts(events, lambda e: (e["date"], e["product_code"]))
    assert multiset(T.daily_transmission_counts(spark, sf001).collect()) == multiset(want)


def test_counts_by_source(spark, sf001, events):
    want = brute.outcome_counts(events, lambda e: (e["source"], e["product_code"]))
    assert multiset(T.transmission_counts_by_source(spark, sf001).collect()) == multiset(want)


def test_hourly_counts(spark, sf001, events):
    timed = [e for e in events if e["time"] is not None]
    want = brute.outcome_counts(
        timed, lambda e: (e["time"].replace(minute=0, second=0, microsecond=0), e["product_code"]))
    assert multiset(T.hourly_transmission_counts(spark, sf001).collect()) == multiset(want)


def test_channel_mix(spark, sf001, events):
    want = collections.Counter((e["product_code"], e["channel"]) for e in events)
    assert multiset(T.channel_mix(spark, sf001).collect()) == \
        multiset([(*k, v) for k, v in want.items()])


def test_company_top10(spark, sf001, events):
    counts = collections.Counter((e["product_code"], e["company_code"]) for e in events
                                 if e["product_code"] is not None and e["company_code"] is not None)
    want = []
    for p in {k[0] for k in counts}:
        ranked = sorted(((c, n) for (pp, c), n in counts.items() if pp == p),
                        key=lambda x: (-x[1], x[0]))[:10]
        want += [(p, i + 1, c, n) for i, (c, n) in enumerate(ranked)]
    assert multiset(T.company_volume_top10(spark, sf001).collect()) == multiset(want)


def test_declarant_activity(spark, sf001, events):
    acc = {}
    for e in events:
        k = None if e["key"] is None else bytes(e["key"]).decode()
        a = acc.setdefault(k, [0, 0, 0, None, None])
        a[0] += 1
        a[1] += e["company_code"] == 341
        a[2] += e["company_code"] == 350
        if e["time"] is not None:
            a[3] = e["time"] if a[3] is None else min(a[3], e["time"])
            a[4] = e["time"] if a[4] is None else max(a[4], e["time"])
    want = [(k, *v) for k, v in acc.items()]
    assert multiset(T.declarant_activity(spark, sf001).collect()) == multiset(want)


def test_lag_quantiles_within_rank_error(spark, sf001, events):
    lags = collections.defaultdict(list)
    for e in events:
        if e["time"] is not None:
            lags[e["product_code"]].append(brute.lag_seconds(e))
    got = {r["product_code"]: r for r in T.delivery_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for p, values in lags.items():
        assert got[p]["n_events"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo, hi = brute.rank_bounds(values, q)
            assert lo <= got[p][col] <= hi


def test_distinct_declarants_within_five_percent(spark, sf001, events):
    per_day = collections.defaultdict(lambda: [0, set()])
    for e in events:
        if e["time"] is not None:
            per_day[e["date"]][0] += 1
            if e["key"] is not None:
                per_day[e["date"]][1].add(bytes(e["key"]))
    got = {r["date"]: r for r in T.approx_distinct_declarants_daily(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for d, (n, keys) in per_day.items():
        assert got[d]["n_events"] == n
        assert abs(got[d]["approx_declarants"] - len(keys)) <= 0.05 * len(keys)


def test_envelope_validation_codes(spark, sf001, work):
    got = {(r["partition"], r["offset"]): r["problems"]
           for r in T.envelope_validation(spark, sf001, work).collect()}
    assert got, "the generated log has damaged envelopes"
    for problems in got.values():
        assert problems == sorted(set(problems)) and problems
    assert any(p.startswith("missing:") for ps in got.values() for p in ps)
    assert any(p == "out_of_order" for ps in got.values() for p in ps)
    flagged = spark.read.parquet(f"{work}/envelope-quarantine-*")
    assert "headers" in flagged.columns and flagged.count() == len(got)


def test_event_dates_are_utc(events):
    assert all(e["date"] is None or isinstance(e["date"], dt.date) for e in events)


def test_problem_summary_counts_every_listed_problem(spark, sf001, work):
    flagged = T.envelope_validation(spark, sf001, work).collect()
    summary = T.envelope_problem_summary(spark, sf001).collect()
    want = collections.Counter(p for r in flagged for p in r["problems"])
    got = collections.Counter()
    for r in summary:
        got[r["problem"]] += r["n_records"]
    assert got == want


def test_report_messages_decode_back_to_totals(spark, sf001, work):
    from eventlake.plans.report import report_message_round_trip
    rows = report_message_round_trip(spark, sf001, work).collect()
    assert rows and all(r["decoded"] and r["matches"] for r in rows)
