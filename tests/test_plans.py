"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import re

import pytest

from eventlake.plans import topic_reports as T
from eventlake.plans.topic_events import event_schemas, records, transmitted_events


@pytest.fixture()
def no_aqe(spark):
    """Inspect the static plan (adaptive execution re-plans at run time)."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return len(re.findall(r"\bExchange\b", plan(df)))


def test_events_shuffle_once_by_id(no_aqe, sf001):
    """Building the events shuffles the main topic once, by id; the scan
    keeps only the main topic's needed columns."""
    recs = records(no_aqe, sf001)
    df = transmitted_events(recs, event_schemas(no_aqe, sf001))
    p = plan(df)
    assert exchanges(df) == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,filing.transmitted)]" in p
    assert "timestampType" not in re.search(r"ReadSchema: ([^\n]*)", p).group(1)


@pytest.mark.parametrize("report", [T.daily_transmission_counts, T.declarant_activity,
                                    T.channel_mix, T.event_type_mix])
def test_event_reports_shuffle_by_id_and_for_the_result(no_aqe, sf001, report):
    """Reports start from the archived topic: one shuffle finds each event's
    earliest delivery, one makes the (partially pre-aggregated) result."""
    df = report(no_aqe, sf001)
    assert exchanges(df) == 2
    assert "topic_records.parquet" in plan(df)


def test_decoding_runs_after_deduplication(no_aqe, sf001):
    recs = records(no_aqe, sf001)
    p = plan(transmitted_events(recs, event_schemas(no_aqe, sf001)))
    assert p.index("WHEN (substring(value") < p.index("Window")  # printed top-down
