"""Exact search for the vectors with the largest inner products.

MaxScore: each dimension is a query term, and the vectors to which it adds are its
postings. Terms are ordered by the most they can add in a block of vectors. The
last ones, which can't lift a vector into the result by themselves, are not
essential: only vectors that compete after the essential terms are probed for them,
term by term, while they can still get into the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.work_tables import written
from eventlake.sources.tables import read_table

TOP = 5
#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 256
QUERY_BLOCK = 4096
#: About so many vectors meet a query block in one place.
VECTORS_TOGETHER = 1 << 16
_FIRST = 256     # vectors that are scored in full for a first threshold
_PROBED = 4      # terms that are probed at once

_BLOCK = "vec_ids binary, vectors binary, n int"


def _to_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block of vectors for each batch, term by term; short ones end in zeros."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            terms = np.zeros((max(1, lengths.max()), batch.num_rows))
            values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False))
            rows = np.repeat(np.arange(batch.num_rows), lengths)
            terms[np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths), rows] = values
            ids = batch.column("vec_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.tobytes()], pa.binary()), pa.array([terms.tobytes()], pa.binary()),
                 pa.array([len(ids)], pa.int32())], ["vec_ids", "vectors", "n"])


def _of_block(ids: bytes, vectors: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, dtype=np.int64), np.frombuffer(vectors).reshape(-1, n)


def best_matches(terms: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int, top: int,
                 most: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, scores) of the ``top`` vectors, equal scores by smaller id.

    ``terms`` has a row for each dimension; ``most`` and ``least`` are the largest
    and smallest component of each.
    """
    bounds = np.maximum(np.maximum(query * most, query * least), 0)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)   # what the terms from i on can add
    first = query @ terms[:, :_FIRST]
    first = first[ids[:_FIRST] != own_id]
    enough = np.partition(first, -top)[-top] if len(first) >= top else -np.inf
    essential = int(np.argmax(rest < enough)) if rest[-1] < enough else len(order)
    scores = query[order[:essential]] @ terms[order[:essential]]
    competing = np.flatnonzero((scores + rest[essential] >= enough) & (ids != own_id))
    scores = scores[competing]
    for i in range(essential, len(order), _PROBED):
        probed = order[i:i + _PROBED]
        scores = scores + query[probed] @ terms[np.ix_(probed, competing)]
        keep = scores + rest[min(i + _PROBED, len(order))] >= enough
        competing, scores = competing[keep], scores[keep]
    best = np.lexsort((ids[competing], -scores))[:top]
    return competing[best], scores[best]


def _search(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    names = ["query_id", "query_block", "query_no", "vec_id", "score"]
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row].as_py()
            ids, terms = _of_block(value("vec_ids"), value("vectors"), value("n"))
            query_ids, queries = _of_block(value("query_ids"), value("queries"), value("n_queries"))
            shared = min(len(terms), len(queries))
            terms, queries = terms[:shared], queries[:shared]
            # Sums of integers are exact in the narrowest type that holds them all.
            largest = shared * np.abs(terms).max() * np.abs(queries).max()
            kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
            terms, queries = terms.astype(kind), queries.astype(kind)
            most, least = terms.max(axis=1), terms.min(axis=1)
            found = []
            for i, query_id in enumerate(query_ids):
                at, scores = best_matches(terms, ids, queries[:, i], query_id, top, most, least)
                found.append((np.full(len(at), query_id), np.full(len(at), value("query_block")), np.full(len(at), i), ids[at], scores.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], names)


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of each query's best other vectors.

    ``vectors`` has vec_id and embedding; rows with a NULL id, a NULL vector or a
    component that is NULL or not finite take no part. A vector isn't compared with
    rows of its own id. Repeated queries are asked once, repeated vectors can be
    found repeatedly. Vectors of different length are compared as far as both go.
    Queries go in blocks over blocks of vectors, and only each block's best results
    are shuffled. Every query block is copied for each of several shares of the vectors,
    so that no task gets all vectors, even if Spark can't broadcast the queries. Scores
    beyond 63 bits aren't supported.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
              .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    asked = usable.where(is_query).distinct()
    n_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # One task holds a block at a time; a partition may give several.
    queries = written(asked.repartition(n_blocks).mapInArrow(_to_block, _BLOCK).select(
        F.monotonically_increasing_id().alias("query_block"), F.col("vec_ids").alias("query_ids"),
        F.col("vectors").alias("queries"), F.col("n").alias("n_queries")), "queries")
    numbers = F.array(*[F.lit(r[0]) for r in queries.select("query_block").collect()]).cast("array<long>")
    shares = max(1, -(-usable.count() // VECTORS_TOGETHER))
    share = F.pmod(F.xxhash64("vec_ids"), F.lit(shares)).alias("share")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share")
    pairs = (usable.mapInArrow(_to_block, _BLOCK).select("*", share, F.explode(numbers).alias("query_block"))
             .join(queries.select("*", copies), ["query_block", "share"]))
    found = pairs.mapInArrow(lambda b: _search(b, top), "query_id long, query_block long, query_no long, vec_id long, score long")
    best = Window.partitionBy("query_block", "query_no").orderBy(F.desc("score"), "vec_id")
    return (found.select("*", F.row_number().over(best).alias("rank")).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th vector of the ``embeddings`` table."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
