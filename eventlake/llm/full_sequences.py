"""Packing documents into as few fixed-length token sequences as possible.

Minimum bin slack: each sequence takes the fullest combination of the lengths that
are left, found by a subset-sum search over bit sets. Only how many pieces there
are of each length matters for that, which is a small table whatever the number of
documents, so one plan packs all of them; pieces are then numbered within their
length and look up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.token_ids import tokenizer
from eventlake.llm.work_tables import written
from eventlake.sources.tables import read_table

CAPACITY = 1024
#: Ends each document.
END_ID = 2


def fullest_combination(counts: Counter[int], capacity: int) -> list[int]:
    """The lengths, the largest first, that leave the least of ``capacity``.

    The largest length is always taken, so that long pieces aren't left for the
    end. Bit n of a set says that some choice of the lengths so far sums to n.
    """
    largest = max(counts)
    room = capacity - largest
    inside = (1 << room + 1) - 1
    reached, before = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        before.append((length, reached))
        for _ in range(min(counts[length] - (length == largest), room // length)):
            reached |= reached << length & inside
        if reached >> room:
            break
    left = reached.bit_length() - 1
    chosen = [largest]
    for length, earlier in reversed(before):
        while not earlier >> left & 1:
            chosen.append(length)
            left -= length
    return sorted(chosen, reverse=True)


def packing_plan(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first, last, sequence, offset): the pieces of a length numbered
    first to last lie at ``offset`` in the sequences from ``sequence`` on.

    A combination is repeated while all its lengths last.
    """
    left = Counter({n: k for n, k in counts.items() if k})
    used: Counter[int] = Counter()
    sequence = 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[n] // k for n, k in Counter(chosen).items())
        offset = 0
        for n in chosen:
            yield n, used[n], used[n] + times - 1, sequence, offset
            used[n] += times
            left[n] -= times
            offset += n
        left = +left
        sequence += times


def _pieces(batches: Iterator[pa.RecordBatch], capacity: int, folder: str | None, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of each document, numbered within this task by length."""
    ids_of = tokenizer(folder).ids
    task = TaskContext.get().partitionId()
    seen: Counter[int] = Counter()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * keep_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * keep_ids]
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = ids_of(text.as_py(), END_ID)
            n = len(ids)
            start, stop = 0, (n - 1) % capacity + 1
            for piece in range(-(-n // capacity)):
                part = ids[start:stop].tobytes()
                length = stop - start
                rows.append((doc_id, piece, start, length, zlib.crc32(part), task, seen[length], *[part] * keep_ids))
                seen[length] += 1
                start, stop = stop, stop + capacity
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names)


def packed(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset, and the ids themselves (binary) if wanted.

    Only documents longer than a sequence are cut; all their pieces but the first
    fill a sequence. A NULL or empty text is its end id alone. Repeated rows are
    packed as often as they occur, a NULL doc_id is kept. Other columns aren't read.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids binary" * keep_ids
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, capacity, tokenizer_dir, keep_ids), schema), "pieces")
    in_task = written(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "lengths")
    # At most ``capacity`` rows, whatever the number of documents.
    counts = {r["length"]: r["n"] for r in in_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = list(packing_plan(counts, capacity))
    # Combinations use up lengths, so the plan is bounded by ``capacity``, too.
    places = docs.sparkSession.createDataFrame(
        plan, "length long, first long, last long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = in_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["task", "length"]).withColumn("number", F.col("before") + F.col("nth"))
    return (numbered.join(F.broadcast(places), "length").where(F.col("number").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset",
                    *["ids"] * keep_ids))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 1024 tokens."""
    return packed(read_table(spark, tables_dir, "documents"))
