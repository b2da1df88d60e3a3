"""How much a document reads like a target corpus: cross-entropy difference.

Two word-pair models of the same form, one of the target and one of the background
corpus, share one vocabulary: every word of either. A document's score is the mean
over its tokens of the target model's loss minus the background model's; the lower,
the closer to the target. Both models count every document of their corpus.

A document is no evidence for itself: whichever corpus holds it, its own words and pairs
are taken out of that model's counts before it is scored. Otherwise the score would tell
which documents are in the target corpus, and not which ones resemble it.

The counts grow with the corpora, so no process ever holds a whole model. Documents
are read once into blocks of numbered words. Each block sends its distinct words and
pairs to buckets by hash, and every bucket answers with the counts of what was sent,
in the same order, so that a very common pair is one number for each block. Words
and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.work_tables import written
from eventlake.sources.tables import read_table

#: Weight of the single-word model, in observed words, for each previous word.
BACKOFF = 50.0
#: A block is full at so many tokens; documents are never cut.
BLOCK_TOKENS = 1 << 22
#: Tokens of the corpora for each bucket of hashes, and the least number of buckets.
BUCKET_TOKENS = 1 << 21
LEAST_BUCKETS = 64
#: Documents with about so many tokens are scored at once.
TOKENS_AT_ONCE = 1 << 18
#: Stands for a text's edge; no word has white space.
_EDGE = " "
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BLOCKS = "block long, doc_ids array<long>, lengths array<int>, n_words long, words binary, n_tokens long, tokens binary"
_SENT = "bucket int, block long, n long, grams binary, background binary, target binary"
_ANSWERS = "bucket int, block long, n long, background binary, target binary"
_SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double, difference double"


def _table(schema: str, rows: list[tuple]) -> dict:
    return dict(zip([c.split()[0] for c in schema.split(", ")], map(list, zip(*rows))))


_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
          "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes first, as the last are mostly 0."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, decompressed_size=n * size, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch], block_tokens: int) -> Iterator[pa.RecordBatch]:
    schema = _arrow(_BLOCKS)

    def block() -> pa.RecordBatch:
        tokens = np.concatenate(texts)
        # Common words get low numbers, which compress best.
        order = np.argsort(-np.bincount(tokens, minlength=len(numbers)), kind="stable")
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in numbers),
                             dtype=np.uint64, count=len(numbers))
        row = (uuid.uuid4().int >> 65, ids, [len(t) for t in texts], len(order), _packed(hashes[order]),
               len(tokens), _packed(rank[tokens]))
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

    numbers, ids, texts, held = {_EDGE: 0}, [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = (text.as_py() or "").lower().split()
            words.append(_EDGE)
            texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int32))
            ids.append(doc_id)
            held += len(words)
            if held >= block_tokens:
                yield block()
                numbers, ids, texts, held = {_EDGE: 0}, [], [], 0
    if texts:
        yield block()


def token_blocks(docs: DataFrame) -> DataFrame:
    """All documents (doc_id, text) in blocks: word hashes, and each text's words
    and its end as numbers of these."""
    full = BLOCK_TOKENS
    return written(docs.select("doc_id", "text").mapInArrow(lambda batches: _to_blocks(batches, full), _BLOCKS), "blocks")


class Grams:
    """Distinct words and neighbouring pairs of a block, each sorted by hash."""

    def __init__(self, block: dict):
        hashes = _unpacked(block["words"], block["n_words"], np.uint64)
        tokens = _unpacked(block["tokens"], block["n_tokens"], np.int32)
        order = np.argsort(hashes)
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        self.words = hashes[order]
        #: Places in ``words`` of each token and of what precedes it. Every text
        #: ends with the edge, which so precedes the next one.
        self.tokens = place[tokens]
        self.before = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        pairs = self.words[self.before] * _MULTIPLIER + self.words[self.tokens]
        #: Distinct pairs, and the place in them of each token's pair.
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)


def _cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket, an equal range of hashes, begins and ends in sorted ones."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def _send(blocks: DataFrame, buckets: int, scored: bool) -> DataFrame:
    """What each block counts of its words (buckets below 0) and pairs.

    ``in_target`` lists the places of a block's documents in the target corpus.
    Only blocks to be scored belong to the background and get answers."""
    schema = _arrow(_SENT)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                grams = Grams(block)
                chosen = np.full(len(block["lengths"]), not scored)
                chosen[np.array(block["in_target"] or [], dtype=np.int64)] = True
                chosen = np.repeat(chosen, block["lengths"])
                for sign, hashes, which in ((-1, grams.words, grams.tokens), (1, grams.pairs, grams.pair_of)):
                    target = np.bincount(which[chosen], minlength=len(hashes))
                    background = np.bincount(which, minlength=len(hashes)) * int(scored)
                    cuts = _cuts(hashes, buckets)
                    rows = [(sign * (k + 1), block["block"] if scored else None, int(b - a),
                             _packed(np.diff(hashes[a:b], prepend=np.uint64(0))),
                             _packed(background[a:b]), _packed(target[a:b]))
                            for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                    yield pa.RecordBatch.from_pydict(_table(_SENT, rows), schema)

    return blocks.select("block", "lengths", "n_words", "words", "n_tokens", "tokens", "in_target").mapInArrow(send, _SENT)


def _answer(sent: pa.Table) -> pa.Table:
    """Total counts of what each block sent to one bucket, and a row without a
    block for the number of distinct hashes."""
    sizes = sent.column("n").to_pylist()
    read = lambda name, kind: [_unpacked(x.as_py(), n, kind) for x, n in zip(sent.column(name), sizes)]
    found, which = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in read("grams", np.uint64)]),
                             return_inverse=True)
    totals = []
    for name in ("background", "target"):
        # Sums of whole numbers are exact in a double up to 2 ** 53.
        totals.append(np.bincount(which, weights=np.concatenate(read(name, np.int64))).astype(np.int64))
    bucket = sent.column("bucket")[0].as_py()
    rows, end = [(bucket, None, len(found), None, None)], 0
    for block, n in zip(sent.column("block").to_pylist(), sizes):
        begin, end = end, end + n
        if block is not None:
            rows.append((bucket, block, n, *(_packed(t[which[begin:end]]) for t in totals)))
    return pa.Table.from_pydict(_table(_ANSWERS, rows), _arrow(_ANSWERS))


def _own_counts(document: np.ndarray, items: np.ndarray, *asked: np.ndarray) -> list[np.ndarray]:
    """For each token and each array of items ``asked`` of it: how often that item is among
    the ``items`` of the token's document."""
    size = int(items.max()) + 1
    keys, counts = np.unique(document * size + items, return_counts=True)
    return [counts[np.searchsorted(keys, document * size + x)] for x in asked]


def _score(block: dict, answers: pa.Table, vocabulary: int, n_background: int, n_target: int) -> pa.Table:
    """Mean losses of a block's documents: -log P(word | previous word), smoothed
    towards the single-word model."""
    grams = Grams(block)
    answers = answers.sort_by("bucket")
    buckets = answers.column("bucket").to_numpy()
    # Buckets of words count down from -1.
    words, pairs = np.flatnonzero(buckets < 0)[::-1], np.flatnonzero(buckets > 0)
    sizes = answers.column("n")
    read = lambda column, rows: np.concatenate(
        [_unpacked(column[i].as_py(), sizes[i].as_py(), np.int64) for i in rows])
    lengths = np.array(block["lengths"], dtype=np.int64)
    in_target = np.zeros(len(lengths), dtype=np.int64)
    in_target[np.array(block["in_target"] or [], dtype=np.int64)] = 1
    models = [(total, own, read(answers.column(name), words), read(answers.column(name), pairs)) for name, total, own in (
        ("target", n_target, in_target), ("background", n_background, np.ones_like(lengths)))]
    losses = np.empty((2, len(lengths)))
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        # A few documents at once, so that their own counts need little memory.
        begin = int(ends[first] - lengths[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + TOKENS_AT_ONCE, side="right")))
        some, here = slice(first, last), slice(begin, int(ends[last - 1]))
        document = np.repeat(np.arange(last - first), lengths[some])
        tokens, before, pair_of = grams.tokens[here], grams.before[here], grams.pair_of[here]
        # Each text ends with the edge that precedes its first word, so that all are its own.
        own_words, own_before = _own_counts(document, tokens, tokens, before)
        own_pairs, = _own_counts(document, pair_of, pair_of)
        for loss, (total, own, single, both) in zip(losses, models):
            others, own = total - own[some] * lengths[some], own[some][document]
            found = BACKOFF * (single[tokens] - own * own_words + 1) / (others + vocabulary)[document]
            found += both[pair_of] - own * own_pairs
            found /= single[before] - own * own_before + BACKOFF
            loss[some] = -np.add.reduceat(np.log(found), ends[some] - lengths[some] - begin) / lengths[some]
        first = last
    return pa.Table.from_arrays([pa.array(block["doc_ids"], pa.int64()), pa.array(lengths), pa.array(losses[0]),
                                 pa.array(losses[1]), pa.array(losses[0] - losses[1])], schema=_arrow(_SCORES))


def _scores(blocks: DataFrame, marked: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Scores of all documents in ``blocks``. The target corpus is what ``marked``
    (block, in_target) lists of them, and all documents in ``others``."""
    size = lambda df: df.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    n_background, n_others = size(blocks), size(others) if others is not None else 0
    buckets = max(LEAST_BUCKETS, -(-(n_background + n_others) // BUCKET_TOKENS))
    sent = _send(blocks.join(marked.hint("merge"), "block", "left"), buckets, True)
    if others is not None:
        sent = sent.unionByName(_send(others.withColumn("in_target", F.lit(None).cast("array<int>")), buckets, False))
    answers = written(sent.groupBy("bucket").applyInArrow(_answer, _ANSWERS), "answers")
    vocabulary = answers.where("block IS NULL AND bucket < 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    chosen = F.aggregate("in_target", F.lit(0).cast("long"), lambda s, i: s + F.get("lengths", i))
    n_target = n_others + (blocks.select("block", "lengths").join(marked, "block")
                           .agg(F.coalesce(F.sum(chosen), F.lit(0))).first()[0])

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score(block.to_pylist()[0], counts, vocabulary, n_background, n_target)

    return (blocks.join(marked.hint("merge"), "block", "left").groupBy("block").cogroup(answers.where("block IS NOT NULL").groupBy("block"))
            .applyInArrow(score, _SCORES))


def with_domain_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_tokens, both models' mean losses and their difference.

    ``docs`` is the background corpus and is scored; of ``target``, only the
    column ``text`` is read. The end of a text counts as a token, so that empty and
    NULL texts have a score, too. Repeated rows count and are scored as often as
    they occur; each counts as evidence for the others. An empty target gives a model
    without preferences. A document of ``docs`` that ``target`` holds, too, keeps that copy
    as evidence; ``with_scores_towards`` takes it out.
    """
    none = docs.sparkSession.createDataFrame([], "block long, in_target array<int>")
    return _scores(token_blocks(docs), none, token_blocks(target.select(F.lit(None).cast("long").alias("doc_id"), "text")))


def with_scores_towards(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``with_domain_scores`` for a target that is part of ``docs``: the documents
    whose doc_id is in ``chosen``. Texts are read once and never joined."""
    blocks = token_blocks(docs)
    places = blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id"))
    # Chosen ids grow with the documents, so they are never broadcast.
    marked = places.join(chosen.select("doc_id").hint("merge"), "doc_id", "left_semi")
    return _scores(blocks, written(marked.groupBy("block").agg(F.collect_list("place").alias("in_target")), "marked"))


def document_domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, compared with those that are labelled as good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return with_scores_towards(read_table(spark, tables_dir, "documents"), good)
