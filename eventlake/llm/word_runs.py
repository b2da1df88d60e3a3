"""Periodic runs of words: stretches that say the same thing twice or more in a row.

In a run of period q, the text from a word on goes on like the text q words later. So
equal continuations are searched: all places of a text are sorted by how it goes on
there, and neighbours in that order are united by falling number of words they share, as
edges are in Kruskal's algorithm. Each united class keeps its places in order. Two places
that become neighbours in it, and lie no further apart than the words they share, are the
seed of a run, as the shared words then continue without a gap.

Documents are independent, and one task looks through many at once. Only places whose
next few words occur again in the same document get as far as being united.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run. Every run repeats its period at least once.
LEAST_WORDS = 12
#: About so many words are looked through at once; texts are never cut.
WORDS_AT_ONCE = 1 << 19
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def shared_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``words`` (numbers), sorted by how the words go on there, and how many
    words each shares with the place before it in that order (0 if fewer than ``least``).

    Sorted prefixes double in length and only ties are sorted again. The ranks of tied
    places are kept for each length, and tell by halves how far two places agree.
    """
    n = len(words)
    order = np.argsort(words)
    first = np.append(True, words[order[1:]] != words[order[:-1]])
    rank = np.full(n + 1, -1)       # where the group of equal prefixes begins; none after the end
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, length = [(np.arange(n), rank[:n].copy())], 1
    near = ~first
    while True:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        places = order[tied]
        key = (rank[places] << 32) + rank[np.minimum(places + length, n)] + 1
        by_key = np.argsort(key)
        places, key = places[by_key], key[by_key]
        order[tied] = places
        first[tied[1:]] |= key[1:] != key[:-1]
        rank[places] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        length *= 2
        if length <= least:
            near = ~first
        by_place = np.sort(places)
        levels.append((by_place, rank[by_place]))
    shared = np.zeros(n, dtype=np.int64)
    at = np.flatnonzero(near)
    a, b, agree = order[at - 1], order[at], np.zeros(len(at), dtype=np.int64)
    for level, (places, ranks) in reversed(list(enumerate(levels))):
        i, j = (np.minimum(np.searchsorted(places, x + agree), len(places) - 1) for x in (a, b))
        alike = (places[i] == a + agree) & (places[j] == b + agree) & (ranks[i] == ranks[j])
        agree += alike * (1 << level)
    shared[at] = np.where(agree >= least, agree, 0)
    return order, shared


def _seeds(order: np.ndarray, shared: np.ndarray) -> list[tuple[int, int, int]]:
    """(end, period, start) of stretches with that period, the longest of each end and
    period among them."""
    seeds = []
    edges = np.flatnonzero(shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent: dict[int, int] = {}
    classes: dict[int, list[int]] = {}      # places below zero: most new ones come last

    def root(i: int) -> int:
        top = i
        while (up := parent.get(top, top)) != top:
            top = up
        while i != top:
            parent[i], i = top, parent.get(i, i)
        return top

    for edge, length in zip(edges.tolist(), shared[edges].tolist()):
        one, two = root(edge - 1), root(edge)
        few, many = (classes.pop(i, None) or [-int(order[i])] for i in (one, two))
        if len(few) > len(many):
            few, many = many, few
        if len(few) > 32 and 16 * len(few) > len(many):
            both = np.array(many + few)
            by_place = np.argsort(both, kind="stable")
            both, new = both[by_place], by_place >= len(many)
            met = np.flatnonzero((new[1:] != new[:-1]) & (np.diff(both) <= length))
            seeds += [(j + length, j - i, i) for i, j in zip((-both[met + 1]).tolist(), (-both[met]).tolist())]
            many = both.tolist()
        else:
            added = None
            for place in few:
                at = bisect_left(many, place)
                if at and many[at - 1] != added and place - many[at - 1] <= length:
                    seeds.append((length - many[at - 1], place - many[at - 1], -place))
                if at < len(many) and many[at] - place <= length:
                    seeds.append((length - place, many[at] - place, -many[at]))
                many.insert(at, place)
                added = place
        parent[one] = two
        classes[two] = many
    return seeds


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in ``words``, in order.

    A run has at least ``least`` words and twice its period, which is its smallest, and
    can't be extended.
    """
    if not len(words):
        return []
    found = []
    # A run's first place shares all but one period with the place a period later.
    for end, same_end in groupby(sorted(_seeds(*shared_prefixes(words, -(-least // 2)))), key=lambda s: s[0]):
        runs: list[tuple[int, int]] = []
        for period, seeds in groupby(same_end, key=lambda s: s[1]):
            start = next(seeds)[2]
            # While a class is being united, places can meet several periods apart.
            if not any(period % p == 0 and s <= start for s, p in runs):
                runs.append((start, period))
        found += [(s, end - s, p) for s, p in runs if end - s >= max(least, 2 * p)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _look_through(texts: list[list[str]], least: int) -> list[tuple[list, str]]:
    """Runs and collapsed text of each of several texts."""
    numbers, size = [], 0
    for words in texts:
        # Words of different texts get different numbers, so they never agree.
        own: dict[str, int] = {}
        numbers += [size + own.setdefault(w, len(own)) for w in words]
        size += len(own)
    runs = find_runs(np.array(numbers, dtype=np.int64), least)
    out, begin, i = [], 0, 0
    for words in texts:
        mine, until = [], begin + len(words)
        while i < len(runs) and runs[i][0] < until:
            mine.append({"start": runs[i][0] - begin, "length": runs[i][1], "period": runs[i][2]})
            i += 1
        if mine:
            kept = np.ones(len(words), dtype=bool)
            for run in mine:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        out.append((mine, " ".join(words)))
        begin = until
    return out


def with_word_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words) and the text ``collapsed`` of
    every row of ``docs``, repeated and NULL ids included.

    Of each run only the first period is left in the collapsed text, and single spaces
    part its words. NULL and empty texts have no run and collapse to an empty text.
    """
    at_once = WORDS_AT_ONCE

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = held = 0
            waiting: list[list[str]] = []
            for i, value in enumerate(batch.column(1), 1):
                waiting.append(_WORD.findall(value.as_py() or ""))
                held += len(waiting[-1])
                if held >= at_once or i == batch.num_rows:
                    runs, texts = zip(*_look_through(waiting, least))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, i - begin), pa.array(runs, pa.list_(_RUN)),
                                                      pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])
                    begin, held, waiting = i, 0, []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(look, f"doc_id {kind}, {_FOUND}")


def run_report(docs: DataFrame) -> DataFrame:
    """doc_id, the number of runs, the longest of them and digests of all runs and of
    the collapsed text, for every row of ``docs`` (repeated and NULL ids included).

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = with_word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
