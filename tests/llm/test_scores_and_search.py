"""Domain scores against plain counts, and vector search against all products."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import domain_scores as dm
from eventlake.llm import vector_search as vs
from rows import ODD, documents


def plain_loss(corpus, words, text):
    """Mean loss of a text under a smoothed pair model of ``corpus``."""
    chain = lambda t: ["<edge>", *(t or "").lower().split(), "<edge>"]
    pairs = Counter(p for t in corpus for p in zip(chain(t), chain(t)[1:]))
    single, before = Counter(), Counter()
    for (a, b), n in pairs.items():
        single[b] += n
        before[a] += n
    total, size = sum(single.values()), len(words) + 1
    found = list(zip(chain(text), chain(text)[1:]))
    return sum(-math.log((pairs[a, b] + dm.BACKOFF * (single[b] + 1) / (total + size)) / (before[a] + dm.BACKOFF))
               for a, b in found) / len(found)


def without(corpus, text):
    at = corpus.index(text)
    return corpus[:at] + corpus[at + 1:]


def check_scores(scores, rows, target, chosen=()):
    """Every word of both corpora counts, however rare, but for the scored text's own."""
    corpus = [t for _, t in rows]
    words = {w for t in corpus + target for w in (t or "").lower().split()}
    expected = sorted((str(i), len((t or "").split()) + 1, plain_loss(without(target, t) if i in chosen else target, words, t),
                       plain_loss(without(corpus, t), words, t)) for i, t in rows)
    got = sorted((str(r["doc_id"]), r["n_tokens"], r["target_loss"], r["background_loss"]) for r in scores)
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert np.array([r[2:] for r in got]) == pytest.approx(np.array([r[2:] for r in expected]), rel=1e-9)
    assert all(r["difference"] == pytest.approx(r["target_loss"] - r["background_loss"]) for r in scores)


@pytest.mark.parametrize("block_tokens", [dm.BLOCK_TOKENS, 5])
def test_domain_scores_match_plain_counts(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(dm, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(dm, "TOKENS_AT_ONCE", block_tokens)
    rows = [(i, t) for i, t, *_ in ODD] + [(50, "the cat sat on the mat"), (51, "the dog sat")]
    target = ["the cat sat", None, "on the mat the cat", "elsewhere unseen"]
    docs = documents(spark, rows)
    check_scores(dm.with_domain_scores(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect(),
                 rows, target)
    chosen = spark.createDataFrame([(5,), (7,), (7,), (50,), (None,), (99,)], "doc_id long")
    check_scores(dm.with_scores_towards(docs, chosen).collect(), rows, [t for i, t in rows if i in (5, 7, 50)], (5, 7, 50))
    empty = documents(spark, [])
    check_scores(dm.with_domain_scores(docs, empty).collect(), rows, [])
    assert dm.with_domain_scores(empty, empty).count() == 0


def test_being_in_the_target_is_no_advantage(spark):
    """Texts of one kind score alike, whether they are in the target corpus or not."""
    draw = np.random.default_rng(9)
    text = lambda kind: " ".join(f"{kind}{min(int(x), 40)}" for x in draw.zipf(1.5, 60))
    rows = [(i, text("a" if i % 2 else "b")) for i in range(400)]
    chosen = spark.createDataFrame([(i,) for i in range(1, 400, 4)], "doc_id long")
    found = {r["doc_id"]: r["difference"] for r in dm.with_scores_towards(documents(spark, rows), chosen).collect()}
    median = lambda begin, step: np.median([found[i] for i in range(begin, 400, step)])
    in_target, alike, others = median(1, 4), median(3, 4), median(0, 2)
    assert abs(in_target - alike) < 0.1 * (others - alike)


def plain_matches(rows, every, top=5):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in {(i, tuple(v)) for i, v in usable if i % every == 0}:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:top]
        out |= {(q, k, i, -s) for k, (s, i) in enumerate(scored, 1)}
    return out


def search(spark, rows, every):
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, query_no int")
    return {tuple(r) for r in vs.top_inner_products(vectors.repartition(3), F.col("vec_id") % every == 0).collect()}


def test_matches_equal_all_products(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.3 * draw.normal(size=16)).astype(np.float32).tolist()) for i in range(900)]
    rows += [(901, None), (902, [None] * 16), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (None, [9.0] * 16),
             (905, [1.0, 2.0]), (906, []), (907, rows[3][1]), (908, rows[3][1])]
    assert search(spark, rows, 50) == plain_matches(rows, 50)


def test_shares_of_the_vectors_give_the_same_matches(spark, monkeypatch):
    """With queries that Spark doesn't broadcast, dealt out with shares of the vectors."""
    monkeypatch.setattr(vs, "VECTORS_TOGETHER", 100)
    monkeypatch.setattr(vs, "QUERY_BLOCK", 10)
    rows = [(i, np.random.default_rng(i).normal(size=8).astype(np.float32).tolist()) for i in range(700)]
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        assert search(spark, rows, 20) == plain_matches(rows, 20)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_few_and_tied_vectors(spark):
    rows = [(0, [1.0, -1.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (-4, [-1.0, 0.0])]
    assert search(spark, rows, 4) == plain_matches(rows, 4)
    assert search(spark, rows[:1], 4) == set() == search(spark, rows[1:2], 4)


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2 ** 20 + i * 2 ** 4), float(-(2 ** 21))]) for i in range(12)]
    assert search(spark, rows, 6) == plain_matches(rows, 6)


def test_embeddings_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in vs.embedding_matches(spark, sf001).collect()} == plain_matches(rows, 50)
