import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import toxicity as tx
from rows import ODD, documents

# Made-up words; the "insults" and all forms of one stem mark toxic texts.
INSULTS = ["grobnik", "snarlop"]
STEM = "vexu"


def labelled(n, seed):
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "un", "sha", "pro", "del", "ist", "or"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(5, 400))]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice([*INSULTS, STEM + word()])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = labelled(1500, 1)
    return tx.train([t for _, t, _ in rows], [y for *_, y in rows])


def test_held_out_accuracy(model):
    rows = labelled(600, 2)
    predicted = model.score([t for _, t, _ in rows]) >= 0.5
    toxic = np.array([y for *_, y in rows]) == 1
    assert (predicted & toxic).sum() >= 0.95 * toxic.sum()
    assert (predicted & ~toxic).sum() <= 0.01 * (~toxic).sum()


def test_one_insult_anywhere_in_a_very_long_text_counts(model):
    clean = " ".join(t for _, t, y in labelled(3000, 3) if not y)
    assert len(clean) > 2 * tx._SLICE
    cut = len(clean) // 2
    scores = model.score([clean, f"{clean} {INSULTS[0]}", f"{clean[:cut]} {INSULTS[1].upper()}!! {clean[cut:]}", "", None, " \n"])
    assert scores[0] < 0.5 and scores[1] > 0.5 and scores[2] > 0.5
    assert scores[3] == scores[4] == scores[5] < 0.5


def test_gradients_match_differences():
    network = tx.Network(3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows = np.random.default_rng(1).normal(size=(5, 6, tx.INPUTS))
    slope = np.arange(1.0, 6.0)
    grads = network.gradients(slope, network.forward(windows)[1])
    for name, weight in network.weights.items():
        at = tuple(n // 2 for n in weight.shape)
        value, sides = weight[at], []
        for step in (1e-3, -1e-3):
            weight[at] = value + step
            sides.append(float(slope @ network.forward(windows)[0]))
        weight[at] = value
        assert grads[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-3, rel=0.02, abs=1e-3), name


def test_queries_on_odd_documents(spark):
    rows = labelled(400, 4)
    docs = documents(spark, [(i + 100, t) for i, t, _ in rows] + ODD)
    labels = spark.createDataFrame([(i + 100, y) for i, _, y in rows] + [(None, 1), (1, None), (100, 1), (100, 1)],
                                   "doc_id long, toxic int")
    scored = tx.with_toxicity(docs, labels).collect()
    assert len(scored) == len(rows) + len(ODD)
    for r in scored:
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
        assert r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
    kept = tx.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["predicted"] == 0 for r in scored)
    assert tx.with_toxicity(docs.limit(0), labels).count() == 0


def test_held_out_rows_never_train(spark):
    rows = labelled(300, 5)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    sample = tx.training_sample(documents(spark, [(i, t) for i, t, _ in rows]), labels, rows=50)
    assert 20 <= len(sample) <= 100
    assert all(zlib.crc32(str(i).encode()) % 5 for i in sample["doc_id"])
    assert documents(spark, []).where(tx.held_out(F.col("doc_id"))).count() == 0


def test_changed_insults_are_found(model):
    """Forms that no label covers: changed at the start, with a digit, inside a compound."""
    clean = next(t for _, t, y in labelled(30, 6) if not y)
    changed = ["xgrobnik", "rgrobnik", "grobn1k", "snarl0p", "snarloppy", "kasnarlop"]
    scores = dict(zip(changed, model.score([f"{clean} {word} {clean}" for word in changed])))
    assert all(s > 0.5 for s in scores.values()), scores
    assert model.score([clean])[0] < 0.5


def test_words_keep_their_texts_and_strings():
    texts = ["One two", "", None, " \n", "two m0re", "é two"]
    hashes = list(tx.by_text(texts, lambda w: w.hashes[w.which], np.zeros(0, dtype=np.uint64)))
    assert [len(h) for h in hashes] == [2, 0, 0, 0, 2, 2]
    assert hashes[0][1] == hashes[4][0] == hashes[5][1] and len(set(np.concatenate(hashes).tolist())) == 4
    found = tx.Words([(0, b"abcde abcde xy")])
    size = lambda word: sum(max(0, len(word) + 2 - n) for n in tx.GRAMS)
    assert sorted(np.bincount(found.owners, minlength=2).tolist()) == sorted([size("abcde"), size("xy")])
