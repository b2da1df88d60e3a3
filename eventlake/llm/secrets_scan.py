"""Secrets in texts, as Spark expressions.

Assigned secrets, access key identifiers and long hexadecimal strings are
reported wherever they stand. Bare keys and endpoints (URLs) are weak candidates:
alone they are mostly harmless, so they are reported only where the other parts of
a credential stand near them in the same text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.work_tables import written
from eventlake.sources.tables import read_table

#: kind, pattern, group with the secret part, its least length.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WEAK_KINDS = (
    ("key", r"(?<![A-Za-z0-9+/])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}", 0, 32),
    ("endpoint", r"""(?<![a-z0-9+.-])[a-z][a-z0-9+.-]{1,20}://[^\x20\x09-\x0D"'<>]+""", 0, 8),
)
#: Matches endpoints, too, so that its group finds only keys that are no part of one.
_FREE_KEY = ("key", f"{WEAK_KINDS[1][1]}|({WEAK_KINDS[0][1]})", 1, WEAK_KINDS[0][3])
#: Parts of one credential start at most so many characters apart.
SCOPE = 2000
#: Texts without any of these hold no parts that could be linked.
_MARKS = ("AKIA", "://")
MASK = "[SECRET]"
#: Arrays and texts are gone through in parts of so many matches. Spark copies an array to
#: append to it and counts characters from a text's start, so that one pass would take a
#: time that grows with the square of the matches.
_AT_ONCE = 256
_SPAN = "struct<start:int,place:int,end:int,kind:string>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _in_parts(items: Column) -> Column:
    """An array cut into arrays of ``_AT_ONCE`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _AT_ONCE).cast("int")),
                       lambda k: F.slice(items, k * _AT_ONCE + 1, F.lit(_AT_ONCE)))


def _starts(parts: Column) -> Column:
    """Where each part begins, from the lengths ``at`` of those before it."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(parts, begin, lambda state, part: F.struct(
        (state["at"] + part["at"]).alias("at"), F.array_append(state["starts"], state["at"]).alias("starts")))["starts"]


def _spans(df: DataFrame, kinds: tuple, first_place: int) -> DataFrame:
    """``df`` (with a column ``text``) and an array column of spans for each kind.

    Spark gives matches without their positions, so these are summed up from the
    lengths of the matches and of the pieces between them.
    """
    for place, (kind, pattern, group, least) in enumerate(kinds, first_place):
        regex = F.lit(pattern)
        df = df.withColumn("_found", F.regexp_extract_all("text", regex, F.lit(0)))
        parts = F.arrays_zip(F.split("text", pattern).alias("before"), F.col("_found").alias("match"),
                             F.regexp_extract_all("text", regex, F.lit(group)).alias("part"))

        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["before"])
            end = start + F.length(x["match"])
            span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
            return F.struct(F.coalesce(end, start).alias("at"), F.when(
                F.length(x["part"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

        def all_spans(parts: Column) -> Column:
            counted = F.transform(_in_parts(parts), lambda some: F.aggregate(some, start, step))
            return _once(counted, lambda found: F.flatten(F.zip_with(found, _starts(found), lambda part, first: F.transform(
                part["spans"], lambda x: F.struct((x["start"] + first).alias("start"), x["place"].alias("place"),
                                                  (x["end"] + first).alias("end"), x["kind"].alias("kind"))))))

        df = df.withColumn(kind, F.when(F.size("_found") > 0, _once(parts, all_spans))
                           .otherwise(F.array().cast(f"array<{_SPAN}>"))).drop("_found")
    return df


def _may_link(text: Column) -> Column:
    return text.contains(_MARKS[0]) | text.contains(_MARKS[1])


def _text_key(text: Column) -> Column:
    """Names a text. Only texts with an access key or an endpoint can have linked
    parts, and only those need a key without collisions."""
    return F.when(_may_link(text), F.sha2(text, 256)).otherwise(F.hex(F.xxhash64(text)))


def linked_parts(docs: DataFrame) -> DataFrame:
    """Weak spans with complementary parts in scope, by ``text_key``.

    A bare key counts near an access key identifier or an endpoint; an endpoint
    counts near a secret, which is an assigned one or a bare key. A long path can
    look like a key, so a key inside an endpoint counts only near an identifier.
    Parts are joined by text and by cells as long as a scope, with a part's own cell
    and both neighbours. A cell is summed up by its first and last part of each
    role, which decide whether one is in scope, so the join makes at most three rows
    for each part however many stand together.
    """
    texts = (docs.select("text").where(_may_link(F.col("text")))
             .select(_text_key(F.col("text")).alias("text_key"), "text"))
    found = _spans(_spans(texts, KINDS, 0), WEAK_KINDS, len(KINDS)).withColumnRenamed("key", "any_key")
    found = _spans(found, (_FREE_KEY,), len(KINDS)).drop("text")
    weak = [kind for kind, *_ in WEAK_KINDS]
    has = lambda name: F.size(name) > 0
    found = found.where((has("access") & has("any_key")) | (has("endpoint") & (has("assign") | has("any_key"))))
    found = found.dropDuplicates(["text_key"]).withColumn("inner_key", F.array_except("any_key", "key"))

    def with_role(name: str) -> Column:
        return F.transform(name, lambda part: F.struct(part.alias("part"), F.lit(name).alias("role")))

    roles = F.concat(*map(with_role, ("assign", "access", "key", "inner_key", "endpoint")))
    parts = written(found.select("text_key", F.explode(roles).alias("found")).select("text_key", "found.*")
                    .select("*", F.col("part.start").alias("start"),
                            F.floor(F.col("part.start") / SCOPE).alias("cell")), "parts")

    def ends(name: str, *roles: str) -> list[Column]:
        start = F.when(F.col("role").isin(*roles), F.col("start"))
        return [F.min(start).alias(f"first_{name}"), F.max(start).alias(f"last_{name}")]

    cells = parts.groupBy("text_key", "cell").agg(
        *ends("identifier", "access"), *ends("secret", "assign", "key"), *ends("inner", "inner_key"),
        *ends("endpoint", "endpoint"))
    near = lambda name: F.coalesce(F.bool_or(
        (F.abs(F.col(f"first_{name}") - F.col("start")) <= SCOPE)
        | (F.abs(F.col(f"last_{name}") - F.col("start")) <= SCOPE)), F.lit(False))
    around = F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("cell")
    names = ("identifier", "secret", "inner", "endpoint")
    key = F.col("identifier") | (F.col("endpoint") & (F.col("role") == "key"))
    endpoint = F.col("secret") | (F.col("identifier") & F.col("inner"))
    return (parts.where(F.col("part.kind").isin(*weak)).select("text_key", "part", "role", "start", around)
            .join(cells, ["text_key", "cell"]).groupBy("text_key", "part", "role")
            .agg(*[near(name).alias(name) for name in names])
            .where(F.when(F.col("role") == "endpoint", endpoint).otherwise(key))
            .groupBy("text_key").agg(F.collect_list("part").alias("linked")))


def with_secret_spans(docs: DataFrame) -> DataFrame:
    """Columns ``row`` (the document), ``text``, one array of spans for each kind,
    and ``spans`` with all of them and the linked weak ones, by start and kind.

    Positions count characters from 0, ends are exclusive. A NULL text counts as
    empty; repeated rows get equal spans; spans of different kinds may overlap.
    """
    linked = written(linked_parts(docs), "linked").withColumnRenamed("text_key", "linked_key")
    text = F.coalesce(F.col("text"), F.lit(""))
    found = _spans(docs.select(F.struct("*").alias("row"), text.alias("text")), KINDS, 0)
    kinds = [kind for kind, *_ in KINDS]
    joined = found.join(linked, _text_key(F.col("text")) == F.col("linked_key"), "left")
    none = F.array().cast(f"array<{_SPAN}>")
    return joined.select("row", "text", *kinds, F.sort_array(
        F.concat(*kinds, F.coalesce("linked", none))).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind and all spans of every document, as text."""
    kinds = [kind for kind, *_ in KINDS]
    return with_secret_spans(docs).select(
        "row.doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(_listed(F.sort_array(F.concat(*kinds))), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def with_secrets_masked(docs: DataFrame) -> DataFrame:
    """The documents with each secret in ``text`` replaced by a mask.

    Overlapping spans get one mask. Texts without secrets, NULL ones too, and all
    other columns stay as they are.
    """

    def masked_part(text: Column, begin: Column, spans: Column) -> Column:
        """The text from ``begin`` to the last of some spans."""
        def step(state: Column, span: Column) -> Column:
            gap = F.substring(text, state["at"] - begin + 1, span["start"] - state["at"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
                span["start"] >= state["at"], F.concat(state["pieces"], F.array(gap, F.lit(MASK)))
            ).otherwise(state["pieces"]).alias("pieces"))

        start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("pieces"))
        return F.aggregate(spans, start, step)

    def add_part(state: Column, spans: Column) -> Column:
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        near = F.substring(F.col("text"), state["at"] + 1, F.greatest(end - state["at"], F.lit(0)))
        return _once(near, lambda text: _once(masked_part(text, state["at"], spans), lambda part: F.struct(
            part["at"].alias("at"), F.array_append(state["pieces"], F.array_join(part["pieces"], "")).alias("pieces"))))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    rest = lambda state: F.concat(F.array_join(state["pieces"], ""), F.substring(
        F.col("text"), state["at"] + 1, F.length("text")))
    masked = F.when(F.size("spans") > 0, F.aggregate(_once(F.col("spans"), _in_parts), start, add_part, rest)) \
        .otherwise(F.col("row.text"))
    return with_secret_spans(docs).select(*[
        masked.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table."""
    return secret_report(read_table(spark, tables_dir, "documents"))
