from collections import defaultdict

from eventlake.llm import quality_rules as qr
from rows import ODD, documents

REPEATED = [
    (30, "a b c a b c d"), (31, "x x x x x"), (32, "a b c\n\na b c\n \na b c \nd"), (33, "a b c d a b c e b c d"),
    (34, "## %% a|b <i>"), (35, "a b"), (36, "a b c"), (37, "a b c d"), (38, "the cat " * 200),
    (39, " ".join(f"the word{i}" for i in range(60))), (40, "\n".join(["same line of words here"] * 30)),
]


def plain_measures(text):
    for c in "\t\v\f\r":
        text = (text or "").replace(c, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return words, len(repeated)


def check(df, rows):
    got = sorted((str(r["doc_id"]), r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
                  r["n_repeat_words"], r["base_failed"]) for r in df.collect())
    expected = []
    for i, text, *_ in rows:
        words, repeated = plain_measures(text)
        lines = [x for x in (text or "").split("\n") if any(c not in " \t\n\v\f\r" for c in x)]
        expected.append((str(i), len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                         len(lines) - len(set(lines)), repeated, len(words) < 50 or 100 * repeated > 50 * len(words)))
    assert [x for x in zip(got, sorted(expected), strict=True) if x[0] != x[1]][:3] == []
    assert df.where("base_failed AND kept").count() == 0


def test_measures_match_a_plain_version(spark):
    check(qr.judged(documents(spark, ODD + REPEATED)), ODD + REPEATED)


def test_documents_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(qr.document_quality(spark, sf001), rows)


def test_verdicts_name_their_rules(spark):
    failed = {r["doc_id"]: (r["kept"], r["failed_rules"]) for r in qr.judged(documents(spark, REPEATED)).collect()}
    assert failed[39] == (True, [])
    assert failed[38] == (False, ["repeated_words"])
    assert failed[40] == (False, ["repeated_words", "repeated_lines"])


def test_good_documents_are_kept(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1")
    verdicts = qr.document_quality(spark, sf001).join(labels, "doc_id").where("NOT base_failed")
    assert verdicts.where("kept").count() >= 0.97 * verdicts.count()


def test_empty_table_and_plan_without_python(spark):
    judged = qr.judged(documents(spark, []))
    assert judged.count() == 0
    plan = judged._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
