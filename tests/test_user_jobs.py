"""History and current-state jobs over hand-written landed files, run by run."""

from __future__ import annotations

import collections
import json
import os

import pytest

from eventlake.plans.current import (
    INITIAL_BATCH, current_table, read_audit, read_changes, run_current_state, run_summaries, stale_overwrites,
)
from eventlake.plans.history import HISTORY_SCHEMA, compact_history, history_table, run_history
from eventlake.sinks import fs
from eventlake.sinks.tables import ManifestTable, TableChanged
from eventlake.streaming.runner import RunFailed

# Made-up user events. Times are hours of one day.
RUN1 = [("e1", 10, "u1", "a"), ("e2", 11, "u1", "b"), ("e3", 10, "u2", "c"),
        ("e4", 10, None, "n1")]
RUN2 = [("e2", 12, "u1", "dup"), ("e5", 9, "u2", "stale"), ("e6", 10, "u3", "x"),
        ("e7", 10, "u3", "y"), ("e8", 10, None, "n2")]


def line(e):
    eid, hour, code, name = e
    return json.dumps({"id": eid, "event_time": f"2024-03-01 {hour:02d}:00:00",
                       "user_code": code, "user_name": name})


def land(folder, name, lines):
    path = folder.replace("file:", "")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def multiset(rows):
    return collections.Counter(tuple(r) for r in rows)


@pytest.fixture()
def landing(work):
    return f"{work}/landing"


def run_both(spark, work, landing, guarded=False):
    h = run_history(spark, landing, f"{work}/history", f"{work}/ck/history")
    c = run_current_state(spark, landing, f"{work}/current", f"{work}/ck/current",
                          guarded=guarded)
    return h, c


def test_two_runs_follow_merge_semantics(spark, work, landing):
    land(landing, "run1.json", [line(e) for e in RUN1])
    run_both(spark, work, landing)
    current = current_table(spark, f"{work}/current")
    history = history_table(spark, f"{work}/history")
    assert multiset(current.read().collect()) == multiset(
        [("u1", "b"), ("u2", "c"), (None, "n1")])
    assert history.read().count() == 4

    land(landing, "run2.json", [line(e) for e in RUN2])
    run_both(spark, work, landing)
    assert multiset(current.read().collect()) == multiset(
        [("u1", "b"), ("u2", "stale"), ("u3", "y"), (None, "n1"), (None, "n2")])
    assert history.read().count() == 8

    versions = current.latest_version()
    h, c = run_both(spark, work, landing)
    assert (h.batches, c.batches) == (0, 0)
    assert current.latest_version() == versions
    assert current.read().count() == 5

    audit = read_audit(spark, f"{work}/current")
    summary = {r["batch_id"]: r for r in run_summaries(audit, 0).collect()}
    assert (summary[0]["n_winners"], summary[0]["n_inserted"], summary[0]["n_null_inserted"]) == (3, 2, 1)
    assert (summary[1]["n_updated"], summary[1]["n_inserted"], summary[1]["n_rows_after"]) == (1, 1, 5)
    stale = stale_overwrites(audit).collect()
    assert [(r["user_code"], r["applied_id"], r["previous_id"]) for r in stale] == [("u2", "e5", "e3")]


def test_guarded_upsert_keeps_newer_names(spark, work, landing):
    land(landing, "run1.json", [line(e) for e in RUN1])
    run_current_state(spark, landing, f"{work}/current", f"{work}/ck", guarded=True)
    land(landing, "run2.json", [line(e) for e in RUN2])
    run_current_state(spark, landing, f"{work}/current", f"{work}/ck", guarded=True)
    rows = {(r["user_code"], r["user_name"]) for r in
            current_table(spark, f"{work}/current", guarded=True).read().collect()}
    assert ("u2", "c") in rows and ("u2", "stale") not in rows and ("u3", "y") in rows


def test_initial_table_is_updated_not_replaced(spark, work, landing):
    initial = spark.createDataFrame([("u1", "old"), ("u9", "keep"), (None, "x"), (None, "x")],
                                    "user_code string, user_name string")
    land(landing, "run1.json", [line(e) for e in RUN1])
    run_current_state(spark, landing, f"{work}/current", f"{work}/ck", initial=initial)
    assert multiset(current_table(spark, f"{work}/current").read().collect()) == multiset(
        [("u1", "b"), ("u9", "keep"), (None, "x"), (None, "x"), ("u2", "c"), (None, "n1")])


def test_replayed_batch_is_applied_once(spark, work, landing):
    land(landing, "run1.json", [line(e) for e in RUN1])
    run_current_state(spark, landing, f"{work}/current", f"{work}/ck")
    land(landing, "run2.json", [line(e) for e in RUN2])

    def stop(batch_id):
        raise RuntimeError("stopped before commit")

    with pytest.raises(RunFailed):
        run_current_state(spark, landing, f"{work}/current", f"{work}/ck", on_batch_written=stop)
    run_current_state(spark, landing, f"{work}/current", f"{work}/ck")
    rows = current_table(spark, f"{work}/current").read().collect()
    assert multiset(rows) == multiset(
        [("u1", "b"), ("u2", "stale"), ("u3", "y"), (None, "n1"), (None, "n2")])
    assert read_audit(spark, f"{work}/current").count() == 3 + 3


def test_dirty_lines(spark, work, landing):
    # Made-up malformed lines: a bad time, lines without ids, non-objects.
    land(landing, "dirty.json", [
        json.dumps({"id": "d1", "event_time": "2024-02-30 10:00:00", "user_code": "u1",
                    "user_name": "n"}),
        json.dumps({"event_time": "2024-03-01 10:00:00", "user_code": "u2"}),
        "not json at all", "{}}", "[1, 2]",
    ])
    run_history(spark, landing, f"{work}/history", f"{work}/ck")
    rows = history_table(spark, f"{work}/history").read().collect()
    assert len(rows) == 2
    bad_time = [r for r in rows if r["id"] == "d1"][0]
    assert bad_time["event_time"] is None and bad_time["user_code"] == "u1"
    assert len([r for r in rows if r["id"] is None]) == 1


def test_manifest_lists_live_files_and_compaction(spark, work, landing):
    for i, batch in enumerate((RUN1, RUN2)):
        land(landing, f"run{i}.json", [line(e) for e in batch])
        run_history(spark, landing, f"{work}/history", f"{work}/ck")
    table = history_table(spark, f"{work}/history")
    files = table.live_files()
    assert len(files) == len(set(files)) and all(fs.exists(spark, f) for f in files)
    assert not table.publish(files)
    before = multiset(table.read().collect())
    compact_history(spark, f"{work}/history", target_file_bytes=1 << 30)
    after_files = table.live_files()
    assert len(after_files) <= len(files) and not set(after_files) & set(files)
    assert multiset(table.read().collect()) == before
    land(landing, "run3.json", [line(("e9", 13, "u4", "z")), line(RUN1[0])])
    run_history(spark, landing, f"{work}/history", f"{work}/ck")
    assert table.read().count() == len(list(before.elements())) + 1
    assert "SymlinkTextInputFormat" in table.external_table_ddl("history_ext")
    assert fs.read_text(spark, f"{work}/history/manifest/manifest").split() == table.live_files()


def table_of(spark, work, name=None):
    return ManifestTable(spark, f"{work}/t", HISTORY_SCHEMA, name)


def events(spark, *ids):
    return spark.createDataFrame([(i, None, None, None) for i in ids], HISTORY_SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_batch_replayed_after_compaction_is_not_added_again(spark, work):
    table = table_of(spark, work)
    table.append_batch(events(spark, "a", "b"), 0)
    table.append_batch(events(spark, "c"), 1)
    table.compact()
    table.append_batch(events(spark, "c"), 1)
    assert ids(table.read()) == ["a", "b", "c"]
    assert ids(table.read(table.version_after(0))) == ["a", "b"]


def test_half_written_batch_is_written_anew(spark, work):
    table = table_of(spark, work)
    # A made-up crash: data files without the marker of a finished write.
    (events(spark, "a", "b").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(table.batch_folder(0)))
    assert not table.is_committed(0)
    table.append_batch(events(spark, "a", "b"), 0)
    assert ids(table.read()) == ["a", "b"]


def test_publish_from_an_old_version_is_refused(spark, work):
    table = table_of(spark, work)
    table.append_batch(events(spark, "a"), 0)
    old = table.version()
    table.append_batch(events(spark, "b"), 1)
    with pytest.raises(TableChanged):
        table.publish(old.files[:0], old)
    assert ids(table.read()) == ["a", "b"]


def test_catalog_view_follows_the_table(spark, work):
    name = "followed_events"
    table = table_of(spark, work, name)
    try:
        table.publish([])
        assert spark.table(name).count() == 0
        table.append_batch(events(spark, "a"), 0)
        table.append_batch(events(spark, "b"), 1)
        assert ids(spark.table(name)) == ["a", "b"]
        table.compact()
        assert ids(spark.table(name)) == ["a", "b"]
    finally:
        spark.sql(f"DROP VIEW IF EXISTS {name}")


def test_change_feed_rebuilds_the_table(spark, work, landing):
    initial = spark.createDataFrame([("u1", "old"), ("u1", "b"), ("u1", "old"), ("u9", "keep"), (None, "x")],
                                    "user_code string, user_name string")

    def run(stop=None):
        run_current_state(spark, landing, f"{work}/current", f"{work}/ck", initial=initial, feed=True, on_batch_written=stop)

    def fail(batch_id):
        raise RuntimeError("stopped before commit")

    land(landing, "run1.json", [line(e) for e in RUN1])
    run()
    land(landing, "run2.json", [line(e) for e in RUN2])
    with pytest.raises(RunFailed):
        run(fail)
    run()
    run()
    table = collections.Counter(tuple(r) for r in initial.collect())
    feed = read_changes(spark, f"{work}/current").orderBy("batch_id").collect()
    for r in feed:
        if r["change"] == "updated":
            table[r["user_code"], r["old_name"]] -= 1
        table[r["user_code"], r["new_name"]] += 1
    assert +table == multiset(current_table(spark, f"{work}/current").read().collect())
    # u1 gets its name again in the second run, which is no change.
    assert multiset((r["batch_id"], r["user_code"], r["change"]) for r in feed) == multiset(
        [(0, "u1", "updated")] * 2 + [(0, "u2", "inserted"), (0, None, "inserted"), (1, "u2", "updated"),
                                      (1, "u3", "inserted"), (1, None, "inserted")])


@pytest.mark.parametrize("guarded", [False, True])
def test_runs_replace_only_the_files_of_their_users(spark, work, landing, guarded):
    initial = spark.createDataFrame([*((f"u{i}", "old") for i in range(300)), ("u7", "twin"), (None, "x"), (None, "x")],
                                    "user_code string, user_name string")
    batches = [RUN1, [("f1", 12, "u7", "seven"), ("f2", 12, "new", "n")], [("f3", 13, None, "z")], RUN2]
    for i, batch in enumerate(batches):
        land(landing, f"run{i}.json", [line(e) for e in batch])
        tables = []
        for name, buckets in (("whole", None), ("parts", 64)):
            before = set(current_table(spark, f"{work}/{name}", guarded).live_files())
            run_current_state(spark, landing, f"{work}/{name}", f"{work}/ck/{name}", initial=initial, guarded=guarded, buckets=buckets)
            tables.append(current_table(spark, f"{work}/{name}", guarded))
        assert multiset(tables[0].read().collect()) == multiset(tables[1].read().collect())
        after = set(tables[1].live_files())
        codes = {code for _, _, code, _ in batch}
        new = {f for f in after - before if tables[1].batch_of(f) != INITIAL_BATCH}     # beside the first layout
        assert len(after) <= 65 and 0 < len(new) <= len(codes)
        if i:
            assert len(before - after) <= len(codes)
    assert multiset(tables[1].read_manifest().collect()) == multiset(tables[1].read().collect())


def test_unused_files_are_deleted(spark, work, landing):
    for i, batch in enumerate((RUN1, RUN2)):
        land(landing, f"run{i}.json", [line(e) for e in batch])
        run_both(spark, work, landing)
    compact_history(spark, f"{work}/history")
    for table in (history_table(spark, f"{work}/history"), current_table(spark, f"{work}/current")):
        before, live = multiset(table.read().collect()), table.live_files()
        assert len(table.stored_files()) > len(live) and table.delete_unused()
        assert table.stored_files() == live and not table.delete_unused()
        assert multiset(table.read_manifest().collect()) == before
    land(landing, "run3.json", [line(("e9", 13, "u4", "z")), line(RUN1[0])])
    run_both(spark, work, landing)
    assert history_table(spark, f"{work}/history").read().count() == 9
    assert ("u4", "z") in map(tuple, current_table(spark, f"{work}/current").read().collect())


def test_files_of_other_processes_stay(spark, work):
    table = table_of(spark, work)
    table.append_batch(events(spark, "a"), 0)
    events(spark, "b").write.parquet(f"{table.root}/data/batch=7")
    assert table.delete_unused() == [] and len(table.stored_files()) > len(table.live_files())


def test_view_reads_what_the_manifest_lists(spark, work):
    table = table_of(spark, work)
    for i in range(5):
        table.append_batch(events(spark, f"e{i}"), i)
    view = table.publish_view("listed_events")
    assert ids(view) == [f"e{i}" for i in range(5)]
    assert view._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    fs.write_text(spark, f"{table.root}/manifest/manifest", "".join(f"{p}\n" for p in table.batch_files(3)), replace=True)
    assert ids(table.publish_view("listed_events")) == ["e3"]
