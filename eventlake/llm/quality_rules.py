"""Quality rules for documents: a table of thresholds, compiled into one projection.

The measures are Spark expressions over the words and lines of a whole text; each
rule keeps a ratio of them between two limits. Changing a rule means changing the
table, and every document also says which rules it failed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "auf das den der des die ein in ist mit nicht sich und von zu "
    "dans de des en est et la le les pour que qui un une "
    "con de del el en es la las los para por que se un una y"
).split()


@dataclass(frozen=True)
class Rule:
    """``part`` is between ``least`` and ``most`` times ``whole``."""

    name: str
    part: str
    whole: str | None = None
    least: float | None = None
    most: float | None = None

    def failed(self) -> Column:
        whole = F.col(self.whole) if self.whole else F.lit(1)
        failed = F.lit(False)
        if self.least is not None:
            failed = failed | (F.col(self.part) < self.least * whole)
        if self.most is not None:
            failed = failed | (F.col(self.part) > self.most * whole)
        return failed


#: Every document has to pass these.
BASE_RULES = (
    Rule("few_words", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.2),
    Rule("capitals", "n_capital_words", "n_words", most=0.4),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.6),
)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures that rules can use, for every document.

    Words are separated by ASCII white space, lines by line feeds; lines without
    words don't count. A NULL text has no words. Rows are measured on their own, so
    repeated rows and other columns make no difference.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split("text", _SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = (docs.select("doc_id", text.alias("text")).select("*", words.alias("words"), lines.alias("lines"))
             .select("doc_id", "text", "words", "lines", F.length(F.bin(F.size("words"))).alias("bits")))

    def window(i: Column) -> Column:
        grams = F.xxhash64(*[F.get("words", i + k) for k in range(3)])
        return F.call_function("shiftleft", grams, F.col("bits")).bitwiseOR(i.cast("long"))

    # A window as one number: a hash above its place, which takes ``bits`` bits.
    # Sorted, equal windows are neighbours.
    windows = F.when(F.size("words") > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)))
    split = split.select("*", windows.alias("windows"))
    hashed = lambda x: F.call_function("shiftright", x, F.col("bits"))
    repeats = F.filter("windows", lambda x, i: (hashed(x) == hashed(F.get("windows", i + 1)))
                       | (hashed(x) == hashed(F.get("windows", i - 1))))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    split = split.select("*", F.sort_array(F.transform(repeats, place)).alias("repeats"))
    # Each repeated window adds the words up to the next one, three at most.
    added = F.transform("repeats", lambda x, i: F.least(F.lit(3).cast("long"), F.get("repeats", i + 1) - x))
    stop = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    capital = F.filter("words", lambda w: (F.length(w) > 1) & (w == F.upper(w)) & (w != F.lower(w)))
    # A generator, since later filters on a measure would otherwise be pushed into
    # the projections above, and the arrays computed anew for each of their items.
    return split.select("doc_id", F.inline(F.array(F.struct(*[c.cast("long").alias(name) for name, c in {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length("text") - F.length(F.regexp_replace("text", _SYMBOLS, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0)),
        "n_stop_words": F.size(stop),
        "n_capital_words": F.size(capital),
    }.items()]))))


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES, base_rules: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """The measures of every document, ``base_failed``, the names of all failed
    rules, and whether the document is ``kept``."""
    names = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in (*base_rules, *rules)]))
    base_failed = F.lit(False)
    for rule in base_rules:
        base_failed = base_failed | rule.failed()
    return measured(docs).select("*", base_failed.alias("base_failed"), names.alias("failed_rules")).withColumn(
        "kept", F.size("failed_rules") == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    return judged(read_table(spark, tables_dir, "documents"))
