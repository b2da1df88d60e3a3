"""Runs of words against a search by their definition."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from eventlake.llm import word_runs as module
from eventlake.llm.word_runs import find_runs, run_report, with_word_runs
from rows import ODD, documents


def by_definition(words, least):
    """Every period's longest stretches, without those that a smaller period explains."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                smaller = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, period))
                if not smaller:
                    found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(60))]
    for _ in range(draw.randrange(3)):
        part = [draw.randrange(4) for _ in range(draw.randrange(1, 9))]
        at = draw.randrange(len(words) + 1)
        words[at:at] = (part * draw.randrange(2, 9))[draw.randrange(3):]
    return words


def test_equals_the_definition():
    draw = random.Random(2)
    for _ in range(1500):
        words, least = random_words(draw), draw.choice([2, 4, 7, 12])
        assert find_runs(np.array(words, dtype=np.int64), least) == by_definition(words, least), (words, least)


def test_texts_do_not_mix(spark, monkeypatch):
    monkeypatch.setattr(module, "WORDS_AT_ONCE", 200)
    draw = random.Random(3)
    texts = [[f"w{x}" for x in random_words(draw)] for _ in range(200)]
    rows = [(i, draw.choice([" ", "\n", " \t"]).join(words)) for i, words in enumerate(texts)]
    found = with_word_runs(documents(spark, rows)).collect()
    for row in found:
        words = texts[row["doc_id"]]
        runs = by_definition(words, 12)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_long_texts():
    assert find_runs(np.zeros(200_000, dtype=np.int64)) == [(0, 200_000, 1)]
    once = np.random.default_rng(1).integers(0, 1000, 30_000)
    assert find_runs(np.tile(once, 7)) == [(0, 210_000, 30_000)]
    lines = np.concatenate([[*range(20), 100 + i] for i in range(5000)])
    assert find_runs(lines) == []


def test_report(spark):
    rows = {r["doc_id"]: r for r in run_report(documents(spark, [
        *ODD, (30, "x " + "a b c " * 5 + "y " + "d " * 15), (31, "a " * 11)])).collect() if r["doc_id"] is not None}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert tuple(rows[30]) == (30, 2, 1, 15, 3, 5000, digest("1,15,3\n17,15,1\n"), digest("x a b c y d"))
    for i in (1, 2, 3):
        assert tuple(rows[i]) == (i, 0, None, None, None, None, digest(""), digest(""))
    assert rows[31]["n_runs"] == 0 and rows[31]["collapsed_sha256"] == digest("a " * 10 + "a")
    assert run_report(documents(spark, ODD)).count() == len(ODD)
    assert run_report(documents(spark, ODD).limit(0)).collect() == []
