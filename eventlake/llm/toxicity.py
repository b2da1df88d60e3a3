"""Toxicity scores from a small recurrent network over characters and words.

Each word enters as two learned numbers: the weight of the word itself, and the summed
weights of all short character strings in it, so that new endings, prefixes or a digit
in place of a letter leave most of a word's evidence in place. Both are learned from
whole labelled texts: a text's label is explained by its strongest words, and
gradients move only their weights. A bidirectional gated recurrent network reads
overlapping windows of words, an attention layer pools its states, and the most toxic
window gives the score of the text, so one insult in a very long text counts as much as
in a short one. Everything is numpy; training needs a bounded sample of labelled rows and
runs on Spark's driver, scoring runs on the executors over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlake.llm.work_tables import written
from eventlake.sources.tables import read_table

#: At most about so many labelled rows, and so many characters of each, train.
TRAINING_ROWS = 8000
TRAINING_CHARS = 20_000
#: One labelled row in so many is held out of all training.
FOLDS = 5

WINDOW = 32
STRIDE = 16
HIDDEN = 4
INPUTS = 3
#: Lengths of the character strings, in UTF-8 bytes; a mark before each word counts as one.
GRAMS = (4, 5, 6)
BUCKET_BITS = 20
FIRST = 0.3
#: Steps, rate and decay of learning the weights.
STEPS, RATE, DECAY = 4, 0.003, 0.1
_SLICE = 1 << 20          # bytes of texts whose words are looked up at once
_WINDOWS_AT_ONCE = 2048
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
#: Bytes that belong to words: a-z, digits and all of non-ASCII letters.
_IN_WORD = np.array([97 <= b <= 122 or 48 <= b <= 57 or b >= 128 for b in range(256)])
_MARK = ord("<")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_MULTIPLIER, 2 * _SLICE + 2)
_INVERSES = _powers(_INVERSE, 2 * _SLICE + 2)


def _sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any part follows."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * _POWERS[:len(data)], out=out[1:])
    return out


def _bucket(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_MULTIPLIER)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _parts(texts: Iterable[str | None]) -> Iterator[list[tuple[int, bytes]]]:
    """Texts with their numbers, about ``_SLICE`` bytes at once. Longer ones are cut
    between words, so that memory does not follow the length of a text."""
    waiting, held = [], 0
    for number, text in enumerate(texts):
        data = (text or "").lower().encode("utf-8", "surrogatepass")
        begin = 0
        while begin < len(data):
            end = min(begin + _SLICE, len(data))
            if end < len(data):
                gaps = np.flatnonzero(~_IN_WORD[np.frombuffer(data[end - 4096:end], dtype=np.uint8)])
                end = end - 4095 + int(gaps[-1]) if len(gaps) else end
            if held + end - begin > _SLICE:
                yield waiting
                waiting, held = [], 0
            waiting.append((number, data[begin:end]))
            held += end - begin + 1
            begin = end
    if waiting:
        yield waiting


class Words:
    """The words of some parts of texts, and the character strings in each different one."""

    def __init__(self, parts: list[tuple[int, bytes]]):
        data = np.frombuffer(b" ".join([b"", *(part for _, part in parts), b""]), dtype=np.uint8)
        steps = np.diff(_IN_WORD[data].astype(np.int8))
        first, last = np.flatnonzero(steps == 1) + 1, np.flatnonzero(steps == -1) + 1
        ends = np.cumsum([len(part) + 1 for _, part in parts])
        #: The text of each word, in order, and its place among the different words.
        self.texts = np.array([number for number, _ in parts])[np.searchsorted(ends, first)]
        sums = _sums(data)
        self.hashes, one, self.which = np.unique((sums[last] - sums[first]) * _INVERSES[first],
                                                 return_index=True, return_inverse=True)
        first, sizes = first[one], (last - first)[one] + 1
        ends = np.cumsum(sizes)
        self.owners = np.repeat(np.arange(len(sizes)), sizes)
        marked = data[np.arange(sizes.sum()) + np.repeat(first - 1 - ends + sizes, sizes)].copy()
        marked[ends - sizes] = _MARK
        sums, until, at = _sums(marked), np.repeat(ends, sizes), np.arange(len(marked))
        grams = [at[at + n <= until] for n in GRAMS]
        #: Buckets of all character strings, and the word that each is in.
        self.grams = np.concatenate([_bucket((sums[i + n] - sums[i]) * _INVERSES[i] + np.uint64(n))
                                     for i, n in zip(grams, GRAMS)])
        self.owners = self.owners[np.concatenate(grams)]


@dataclass
class Weights:
    """What words and character strings say about toxicity, by bucket."""

    words: np.ndarray
    grams: np.ndarray

    def inputs(self, found: Words) -> np.ndarray:
        """(words, INPUTS) of all words in order."""
        grams = self.grams[found.grams]
        total = np.bincount(found.owners, weights=grams, minlength=len(found.hashes))
        strongest = np.zeros(len(found.hashes), dtype=grams.dtype)
        np.maximum.at(strongest, found.owners, grams)
        inputs = np.stack([4 * self.words[_bucket(found.hashes)], total / 2, 4 * strongest], axis=1)
        return np.clip(inputs / 4, -1, 3).astype(np.float32)[found.which]


def by_text(texts: list[str | None], value: Callable[[Words], np.ndarray], empty: np.ndarray) -> Iterator[np.ndarray]:
    """``value`` of each text's words, in order."""
    number, pieces = 0, []
    for parts in _parts(texts):
        found = Words(parts)
        values = value(found)
        cuts = np.flatnonzero(np.diff(found.texts)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(values)]):
            if end > begin:
                while number < found.texts[begin]:
                    yield np.concatenate(pieces) if pieces else empty
                    number, pieces = number + 1, []
                pieces.append(values[begin:end])
    while number < len(texts):
        yield np.concatenate(pieces) if pieces else empty
        number, pieces = number + 1, []


def fit_weights(texts: list[str], toxic: np.ndarray) -> Weights:
    """Weights that explain labels by each text's strongest words.

    A text's evidence is the mean of its words' weights, each counted by how much it stands
    out (a softmax). All texts take part in each step, and steps are as long as the
    gradient: what many toxic texts share is learned long before the accidents of one.
    """
    hashes, sizes, grams, owners, in_text = [], [], [], [], []
    known = np.zeros(0, dtype=np.uint64)
    for parts in _parts(texts):
        found = Words(parts)
        new = ~np.isin(found.hashes, known)
        place = np.cumsum(new) - 1 + len(known)
        chosen = new[found.owners]
        grams.append(found.grams[chosen])
        owners.append(place[found.owners[chosen]])
        known = np.concatenate([known, found.hashes[new]])
        pairs = np.unique(found.texts.astype(np.int64) << 32 | found.which)
        in_text.append(np.stack([pairs >> 32, found.hashes[pairs & 0xFFFFFFFF].view(np.int64)]))
    weights = Weights(np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS))
    if not len(known):
        return weights
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    text, word = np.concatenate(in_text, axis=1)
    order = np.argsort(known)
    word = order[np.searchsorted(known[order], word.view(np.uint64))]
    begins = np.flatnonzero(np.append(True, np.diff(text) > 0))
    labels, text = toxic[text[begins]], np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(text))))
    buckets = _bucket(known)
    speed = [np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)]
    bias = bias_speed = 0.0
    bias -= 3
    rate = RATE * min(TRAINING_ROWS / len(labels), 16)     # few texts teach nearly as much as many
    # The first step starts from equal words. It is scaled by how much each slope varies
    # from text to text, so that common strings don't outrun telling ones.
    rest = labels.mean() - labels
    by_word, texts_with = np.bincount(word, weights=rest[text]), np.bincount(word)
    for weight, places, slopes, counts in ((weights.words, buckets, by_word, texts_with),
                                           (weights.grams, grams, by_word[owners], texts_with[owners])):
        spread = np.bincount(places, weights=counts, minlength=len(weight)) * rest.var() + 1
        weight -= FIRST * np.bincount(places, weights=slopes, minlength=len(weight)) / np.sqrt(spread)
    for _ in range(STEPS):
        strength = weights.words[buckets] + np.bincount(owners, weights=weights.grams[grams], minlength=len(known))
        strength = strength[word]
        share = np.exp(strength - np.maximum.reduceat(strength, begins)[text])
        share /= np.add.reduceat(share, begins)[text]
        slope = _sigmoid(bias + np.add.reduceat(share * strength, begins)) - labels
        by_word = np.bincount(word, weights=slope[text] * share, minlength=len(known))
        for weight, moved, places, slopes in ((weights.words, speed[0], buckets, by_word),
                                              (weights.grams, speed[1], grams, by_word[owners])):
            moved *= 0.9
            moved -= rate * (np.bincount(places, weights=slopes, minlength=len(weight)) + DECAY * weight)
            weight += moved
        bias_speed = 0.9 * bias_speed - 0.01 * rate * slope.sum()
        bias += bias_speed
    return weights


def windows_of(found: np.ndarray) -> np.ndarray:
    """(windows, WINDOW, INPUTS): all windows, ``STRIDE`` apart, zero-padded."""
    n = max(1, -(-max(0, len(found) - WINDOW) // STRIDE) + 1)
    padded = np.zeros(((n - 1) * STRIDE + WINDOW, INPUTS), dtype=np.float32)
    padded[:len(found)] = found
    view = np.lib.stride_tricks.sliding_window_view(padded, WINDOW, axis=0)[::STRIDE]
    return view.transpose(0, 2, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional GRU, attention pooling over its states, and one output.

    Weights of both directions are stacked in the leading axis, so one batched
    product serves both.
    """

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.4, shape).astype(np.float32)
        zeros = lambda *shape: np.zeros(shape, dtype=np.float32)
        self.weights = {
            "x": normal(2, INPUTS, 3 * HIDDEN), "h": normal(2, HIDDEN, 2 * HIDDEN),
            "c": normal(2, HIDDEN, HIDDEN), "b": zeros(2, 1, 3 * HIDDEN),
            "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": zeros(1),
        }

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of each window, and what ``gradients`` needs."""
        p, h = self.weights, HIDDEN
        by_step = windows.transpose(1, 0, 2)
        steps = np.stack([by_step, by_step[::-1]], axis=1)    # step, direction, window, input
        gates = steps @ p["x"] + p["b"]
        state = np.zeros((2, len(windows), h), dtype=np.float32)
        trace = []
        for t in range(windows.shape[1]):
            both = _sigmoid(gates[t, ..., :2 * h] + state @ p["h"])
            keep, reset = both[..., :h], both[..., h:]
            fresh = np.tanh(gates[t, ..., 2 * h:] + (reset * state) @ p["c"])
            trace.append((state, keep, reset, fresh))
            state = keep * state + (1 - keep) * fresh
        ends = np.stack([x[0] for x in trace[1:]] + [state], axis=2)
        states = np.concatenate([ends[0], ends[1][:, ::-1]], axis=2)  # window, step, 2 * hidden
        focus = states @ p["attend"]
        focus = np.exp(focus - focus.max(axis=1, keepdims=True))
        focus /= focus.sum(axis=1, keepdims=True)
        pooled = np.einsum("wt,wth->wh", focus, states)
        return pooled @ p["out"] + p["bias"], (steps, trace, states, focus, pooled)

    def gradients(self, slope: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradients of all weights, for the loss's slope at each logit."""
        p, h = self.weights, HIDDEN
        steps, trace, states, focus, pooled = kept
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        grad["out"], grad["bias"] = slope @ pooled, slope.sum(keepdims=True)
        d_pooled = slope[:, None] * p["out"]
        d_focus = np.einsum("wh,wth->wt", d_pooled, states)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=1, keepdims=True))
        grad["attend"] = np.einsum("wt,wth->h", d_focus, states)
        d_states = focus[..., None] * d_pooled[:, None] + d_focus[..., None] * p["attend"]
        d_ends = np.stack([d_states[..., :h], d_states[:, ::-1, h:]])
        d_state = np.zeros_like(trace[0][0])
        for t in reversed(range(len(trace))):
            state, keep, reset, fresh = trace[t]
            d_state = d_state + d_ends[:, :, t]
            d_fresh = d_state * (1 - keep) * (1 - fresh ** 2)
            d_keep = d_state * (state - fresh) * keep * (1 - keep)
            d_reset_state = d_fresh @ p["c"].transpose(0, 2, 1)
            d_reset = d_reset_state * state * reset * (1 - reset)
            d_both = np.concatenate([d_keep, d_reset], axis=2)
            d_gates = np.concatenate([d_both, d_fresh], axis=2)
            grad["c"] += (reset * state).transpose(0, 2, 1) @ d_fresh
            grad["h"] += state.transpose(0, 2, 1) @ d_both
            grad["x"] += steps[t].transpose(0, 2, 1) @ d_gates
            grad["b"] += d_gates.sum(axis=1, keepdims=True)
            d_state = d_state * keep + d_reset_state * reset + d_both @ p["h"].transpose(0, 2, 1)
        return grad

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int, seed: int = 7) -> None:
        """Adam on the logistic loss."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for begin in range(0, len(order), 128):
                rows = order[begin:begin + 128]
                logits, kept = self.forward(windows[rows])
                slope = ((_sigmoid(logits) - labels[rows]) / len(rows)).astype(np.float32)
                step += 1
                for k, g in self.gradients(slope, kept).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= (0.02 * (mean[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)


@dataclass
class ToxicityModel:
    weights: Weights
    network: Network

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """0 to 1 for each text: its most toxic window. NULL counts as empty."""
        waiting: list[np.ndarray] = []
        owners: list[np.ndarray] = []

        def flush() -> None:
            if waiting:
                logits, _ = self.network.forward(np.concatenate(waiting))
                np.maximum.at(scores, np.concatenate(owners), logits)
                waiting.clear()
                owners.clear()

        texts = list(texts)
        scores = np.full(len(texts), -np.inf)
        held = 0
        for i, found in enumerate(by_text(texts, self.weights.inputs, _NOTHING)):
            windows = windows_of(found)
            for begin in range(0, len(windows), _WINDOWS_AT_ONCE):
                part = windows[begin:begin + _WINDOWS_AT_ONCE]
                waiting.append(part)
                owners.append(np.full(len(part), i))
                held += len(part)
                if held >= _WINDOWS_AT_ONCE:
                    flush()
                    held = 0
        flush()
        return _sigmoid(scores)


_NOTHING = np.zeros((0, INPUTS), dtype=np.float32)


def _one_of_each_group(texts: list[str]) -> list[int]:
    """Positions of texts that are not near-copies of an earlier one: they share
    no minimum of three hash orders over their words. Copies would make the words
    of one text look like words of many."""
    seen: list[set[int]] = [set(), set(), set()]
    kept = []
    for i, words in enumerate(by_text(texts, lambda w: w.hashes[w.which], np.zeros(0, dtype=np.uint64))):
        if not len(words):
            continue
        pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) > 1 else words
        lows = [int((pairs * np.uint64(m)).min()) for m in (_MULTIPLIER, _INVERSE, 0xC2B2AE3D27D4EB4F)]
        if not any(low in s for low, s in zip(lows, seen)):
            kept.append(i)
        for low, s in zip(lows, seen):
            s.add(low)
    return kept


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fits a model to labelled texts (1: toxic); the result is reproducible.

    The network learns from weights that the other half of the texts gave, so
    it sees how far they can be trusted on new texts. From each text it gets
    the window with the strongest word, and one other of a clean text.
    """
    kept = _one_of_each_group(texts)
    texts = [texts[i] for i in kept]
    labels = np.array([toxic[i] for i in kept], dtype=np.float32)
    half = np.arange(len(texts)) % 2
    windows, targets = [np.zeros((WINDOW, INPUTS), dtype=np.float32)], [0.0]
    halves = [fit_weights([t for t, s in zip(texts, half) if s != side], labels[half != side]) for side in (0, 1)]
    for side, other in enumerate(halves):
        here = np.flatnonzero(half == side)
        for i, inputs in zip(here, by_text([texts[i] for i in here], other.inputs, _NOTHING)):
            found = windows_of(inputs)
            strength = found.max(axis=(1, 2))
            top = int(strength.argmax())
            if labels[i] == 0 or strength[top] > 0.25:
                windows.append(found[top])
                targets.append(labels[i])
            if labels[i] == 0:
                windows.append(found[i % len(found)])
                targets.append(0.0)
    network = Network()
    epochs = int(np.clip(100_000 // len(windows), 4, 60))
    network.fit(np.stack(windows), np.array(targets, dtype=np.float32), epochs)
    one, two = halves
    return ToxicityModel(Weights((one.words + two.words).astype(np.float32) / 2, (one.grams + two.grams).astype(np.float32) / 2), network)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, from its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """About ``rows`` labelled documents (text, toxic), at most twice as many.

    Chosen by a hash of the id among all labelled rows that are not held out;
    rows with a NULL id, text or label can't train. Texts beyond
    ``TRAINING_CHARS`` characters are not used for training.
    """
    usable = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = rows / max(usable.count(), rows)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    chosen = written(usable.where(draw).limit(2 * rows), "training-ids")
    texts = docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
    # ``chosen`` has at most 2 * rows rows of two numbers.
    return (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
            .limit(4 * rows).toPandas().sort_values(["doc_id", "text"]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model trained on a bounded sample of ``docs`` that ``labels`` marks."""
    sample = training_sample(docs, labels, rows)
    return train(sample["text"].tolist(), sample["toxic"].tolist())


def toxicity(model: ToxicityModel, spark: SparkSession) -> Callable[[Column], Column]:
    """A function that gives a text column's scores. The model (12 MB whatever it
    was trained on) is sent to each executor once."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return score


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from 0.5) of every document.

    Only texts are scored: an empty or NULL text like any other, repeated rows
    alike. A document without an id is never held out and never trains.
    """
    score = toxicity(fit(docs, labels), docs.sparkSession)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .select("*", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below 0.5, with all their columns."""
    score = toxicity(fit(docs, labels), docs.sparkSession)
    return docs.where(score(F.col("text")) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the ``labels`` table."""
    return with_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
