import re

import pytest
from pyspark.sql import functions as F

from eventlake.llm import source_mix as sm
from rows import ODD, documents


def plain_targets(sizes):
    """Excess over three times a source's size is shared again until none is left."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, is_open = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while is_open and left > 1e-9:
        total, share = sum(weight[s] for s in is_open), left
        left = 0.0
        for s in list(is_open):
            target[s] += share * weight[s] / total
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                is_open.discard(s)
    return target


def size_of(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def check(plan, rows):
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + size_of(text)
    targets = plain_targets(sizes)
    got = plan.collect()
    assert len(got) == len(rows)
    assert sorted((str(r["doc_id"]), r["size"], r["source_size"]) for r in got) == sorted(
        (str(i), size_of(text), sizes[s]) for i, text, s in rows)
    assert sorted(r["target"] for r in got) == pytest.approx(sorted(targets[s] for *_, s in rows))
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3 for r in got)
    return got, targets, sizes


def test_odd_documents(spark):
    got, *_ = check(sm.mixing_plan(documents(spark, ODD)), ODD)
    again = sm.mixing_plan(documents(spark, ODD[::-1])).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_documents_table_comes_near_its_targets(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    got, targets, sizes = check(sm.document_mix(spark, sf001), rows)
    source_of = {i: s for i, _, s in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        taken[source_of[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 0.15 * sizes[s] for s in sizes)


def test_rows_of_the_mix_follow_the_plan(spark):
    docs = documents(spark, ODD)
    mix = sm.mixed(docs)
    assert mix.columns == docs.columns
    planned = sm.mixing_plan(docs).agg(F.sum("copies"), F.sum("taken")).first()
    assert tuple(planned) == tuple(mix.agg(F.count("*"), F.sum(sm.word_count(F.col("text")))).first())


def test_empty_table_and_empty_texts(spark):
    assert sm.mixing_plan(documents(spark, [])).count() == 0
    assert [r["target"] for r in sm.mixing_plan(documents(spark, [(1, "", "a"), (2, None, "b")])).collect()] == [0, 0]


def test_no_python_on_the_main_path(spark):
    plan = sm.mixing_plan(documents(spark, ODD))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
