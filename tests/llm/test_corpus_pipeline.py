"""The stages from raw documents to packed sequences, on documents built here."""

from __future__ import annotations

import random

import corpus_pipeline
from eventlake.llm.secrets_scan import MASK
from eventlake.sources.tables import read_table
from rows import ODD, documents

# Made-up words and credentials.
INSULT = "grobnik"
SECRET = "password=hunter22abc"


def test_odd_documents_through_all_stages(spark, work):
    draw = random.Random(4)
    text = lambda n: " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "un", "sha"], k=3)) for _ in range(n))
    toxic = [(1000 + i, f"{text(40)} {INSULT} {text(20)} {INSULT}", "a") for i in range(60)]
    clean = [(2000 + i, text(60), "ab"[i % 2]) for i in range(240)]
    copies = [(3000 + i, clean[0][1], "b") for i in range(20)]
    rows = [*ODD, *toxic, *clean, *copies, (4000, f"{text(30)} {SECRET}", "a")]
    docs = documents(spark, rows)
    docs.write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(i, int(i < 2000)) for i, *_ in toxic + clean], "doc_id long, toxic int") \
        .write.parquet(f"{work}/labels.parquet")
    found, now = {}, read_table(spark, work, "documents")
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, work)
        found[name] = now.collect()
        if name != "packing":
            assert now.columns == docs.columns
            now = spark.createDataFrame(found[name], docs.schema)
    ids = lambda name: [r["doc_id"] for r in found[name]]
    assert not set(ids("toxicity")) & {i for i, *_ in toxic}
    assert {i for i, *_ in clean} <= set(ids("toxicity"))
    assert len(set(ids("near_copies")) & {2000, *(i for i, *_ in copies)}) == 1
    assert {i for i, *_ in clean[1:]} <= set(ids("near_copies"))
    masked = {r["doc_id"]: r["text"] for r in found["secrets"]}
    assert masked[4000].endswith(MASK) and SECRET not in masked[4000]
    assert set(ids("packing")) == set(ids("source_mix")) <= set(ids("secrets"))
    assert all(0 <= r["offset"] and r["offset"] + r["length"] <= 1024 for r in found["packing"])
