import hashlib
import re

from eventlake.llm import secrets_scan as ss
from rows import ODD, documents

# All credentials here are made up for the tests.
ACCESS = "AKIA" + "ABCDEFGH12345678"
BARE = "aB3" * 12
CASES = [
    (20, f"password=hunter22 Token: 'short' api_key = \"{'0a' * 15}\" then {ACCESS} and {'ab' * 13}"),
    (21, "secret=token:abcdef API-KEY=nothing123 apikey:xyz.=/+- PASSWD=éé"),
    (22, f"AKIA123 AKIAAKIA{'Z' * 30} {'f' * 23} {'f' * 24}{'g' * 3}"),
    (23, f"😀 password=abcdef {ACCESS} {BARE} https://store.example/x"),
    (24, f"{BARE} and https://store.example/x without any other part"),
    (25, ACCESS + " x" * 3000 + " " + BARE + " https://far.example/"),
    (26, f"{ACCESS} https://alone.example/ no secret here"),
    (27, f"token={'k' * 40}" + f" {ACCESS}" * 50),
    (28, "password=hunter22 for https://store.example/x"),
    (29, "password=hunter22" + " x" * 3000 + " https://store.example/x"),
    (30, f"see https://store.example/{BARE} only"),
    (31, f"{ACCESS} https://store.example/{BARE}"),
    (32, f"{BARE} alone"),
]
BASE = {
    "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A),
    "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+"),
}


def plain_spans(text):
    spans = []
    for place, (kind, pattern) in enumerate(BASE.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                spans.append((m.start(), place, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def check(df, rows):
    got = {(str(r["doc_id"]), r["base_sha256"], r["n_assign"], r["n_access"], r["n_hex"]) for r in df.collect()}
    expected = set()
    for i, text, *_ in rows:
        spans = plain_spans(text)
        counts = [sum(s.startswith(k) for s in spans) for k in BASE]
        expected.add((str(i), hashlib.sha256(",".join(spans).encode()).hexdigest(), *counts))
    assert got == expected
    assert df.count() == len(rows)


def test_base_spans_match_a_plain_version(spark):
    check(ss.secret_report(documents(spark, ODD + CASES)), ODD + CASES)


def test_documents_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(ss.document_secrets(spark, sf001), rows)


def test_weak_parts_count_only_with_the_others_in_scope(spark):
    spans = {r["doc_id"]: r["spans"] for r in ss.secret_report(documents(spark, CASES + CASES[:4])).collect()}
    kinds = {i: {s.split(":")[0] for s in text.split(",") if s} for i, text in spans.items()}
    assert {"key", "endpoint", "assign", "access"} <= kinds[23]
    assert kinds[24] == {"key", "endpoint"} and kinds[25] == {"access", "key", "endpoint"} and kinds[26] == {"access"}
    assert kinds[28] == {"assign", "endpoint"} and kinds[29] == {"assign"}
    assert kinds[30] == set() == kinds[32] and kinds[31] == {"access", "key", "endpoint"}
    starts = [int(s.split(":")[1]) for s in spans[23].split(",")]
    assert starts == sorted(starts)


def test_masked_texts_keep_everything_else(spark):
    docs = documents(spark, ODD + CASES)
    masked = ss.with_secrets_masked(docs)
    assert masked.columns == docs.columns
    texts = {(r["doc_id"], r["text"]) for r in masked.collect()}
    assert {(i, text) for i, text, *_ in ODD} <= texts
    by_id = dict(t for t in texts if t[0] is not None)
    assert by_id[23] == "😀 [SECRET] [SECRET] [SECRET] [SECRET]"
    assert by_id[24] == "[SECRET] and [SECRET] without any other part"
    assert by_id[28] == "[SECRET] for [SECRET]"
    assert by_id[26] == "[SECRET] https://alone.example/ no secret here"
    assert by_id[27] == "[SECRET]" + " [SECRET]" * 50


def test_empty_table_and_plan_without_python(spark):
    report = ss.secret_report(documents(spark, []))
    assert report.count() == 0
    plan = report._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_thousands_of_secrets_in_one_text(spark):
    """A checksum list: its time must not grow with the square of its length."""
    sums = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(40_000)]
    text = "".join(f"{s}  é{i}.parquet\n" + ("token=" + s[:9] + "\n") * (i % 7 == 0) for i, s in enumerate(sums))
    check(ss.secret_report(documents(spark, [(1, text)])), [(1, text)])
    masked = ss.with_secrets_masked(documents(spark, [(1, text)])).first()["text"]
    spans = [tuple(map(int, s.split(":")[1:])) for s in plain_spans(text)]
    pieces, at = [], 0
    for start, end in spans:
        if start >= at:
            pieces += [text[at:start], ss.MASK]
        at = max(at, end)
    assert masked == "".join(pieces) + text[at:]
