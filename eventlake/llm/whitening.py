"""Whitening of vectors by shifted CholeskyQR.

The covariance of vectors that lie far from the origin, or close to a plane, loses
digits when it is summed up and then decomposed. So the centred vectors A are
orthogonalised instead: a Gram matrix gives a triangular factor R, and the vectors
solved by R are nearly orthonormal. The first factor comes from a slightly shifted
matrix, so that it always exists; repeating the step on the solved vectors, with the
factors multiplied, removes the shift and its errors. What is left to decompose is the
small matrix R, whose singular vectors are the components. Each pass reads the vectors
anew; only matrices as wide as a vector reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

COMPONENTS = 8
PASSES = 6
_ROUNDING = np.finfo(np.float64).eps / 2
#: Solved vectors whose Gram matrix is as close to the identity are orthonormal.
_SETTLED = 1e-12
_ROW = "row int, entries array<double>"


@dataclass(frozen=True)
class Whitening:
    """Centre and components of ``n`` vectors, by falling variance."""

    n: int
    sums: list                  # of each dimension, exact for whole numbers
    components: np.ndarray      # (dimensions, components), unit columns
    variances: np.ndarray       # 0 where rounding errors are all there is
    total_variance: float       # of all dimensions

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened vectors; NaN for components without variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (vectors - np.array(self.sums) / self.n) @ self.components / scale


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that are NULL, or hold a NULL or a component that is not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _gram(vectors: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The products of all columns of ``change(vectors)``, added up over all rows."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = change(_matrix(batch.column(0), width))
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total))],
                                             ["row", "entries"])

    entries = (vectors.select("embedding").mapInArrow(add_up, _ROW).select("row", F.posexplode("entries"))
               .groupBy("row", "pos").agg(F.sum("col").alias("entry")).toPandas())
    size = int(entries["row"].max()) + 1
    found = np.zeros((size, size))
    found[entries["row"], entries["pos"]] = entries["entry"]
    return (found + found.T) / 2


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the usable rows of ``vectors`` (column ``embedding``); None if
    there are none. Vectors must have one length. Repeated rows count repeatedly."""
    rows = usable_vectors(vectors).select("embedding")
    n, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n or not width:
        return None
    sums = [r["total"] for r in rows.select(F.posexplode("embedding")).groupBy("pos")
            .agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    mean = np.array(sums) / n
    factor = np.eye(width)
    total = None
    for _ in range(PASSES):
        solve = np.linalg.inv(factor)
        gram = _gram(rows, width, lambda x: (x - mean) @ solve)
        if total is None:
            total = float(np.trace(gram))
            if not total:
                break
        if np.abs(gram - np.eye(width)).max() < _SETTLED * width:
            break
        shift = 0.0
        if np.linalg.eigvalsh(gram)[0] < 0.5:
            shift = 11 * (n * width + width * (width + 1)) * _ROUNDING * np.trace(gram)
        factor = np.linalg.cholesky(gram + shift * np.eye(width)).T @ factor
    _, values, directions = np.linalg.svd(factor)
    found = directions[:components].T
    found = found * np.where(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])] < 0, -1, 1)
    # Rounding alone moves equal vectors away from their centre by so much.
    noise = max(values[0] * width * 1e-13, np.abs(mean).max() * np.sqrt(n * width) * 8 * _ROUNDING)
    values = np.where(values > noise, values, 0) * bool(total)
    return Whitening(n, sums, found, values[:components] ** 2 / n, total / n)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float | None:
    """The largest entry by which the covariance of the whitened vectors differs from the
    identity, measured in a pass of its own over components with variance."""
    real = fitted.variances > 0
    if not real.any():
        return None
    ones = lambda x: np.column_stack([fitted.project(x)[:, real], np.ones(len(x))])
    gram = _gram(usable_vectors(vectors), len(fitted.sums), ones) / fitted.n
    return float(np.abs(gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) - np.eye(real.sum())).max())


def whitened(fitted: Whitening) -> Callable[[Column], Column]:
    """A function that gives the whitened components of a column of usable vectors, in
    order; those without variance are NULL."""
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = fitted.project(_matrix(vectors, len(fitted.sums)))
        offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel(), from_pandas=True))

    return project


def deviation(vector: Column, fitted: Whitening) -> Column:
    """How far a vector of whole numbers lies from the centre, exactly: the sum over its
    dimensions of (n * x - sum of all x) squared; NULL beyond 63 bits."""
    away = F.zip_with(vector, F.array(*map(F.lit, fitted.sums)), lambda x, s: x * fitted.n - s)
    return F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of the ``embeddings`` table, in steps of 1/1024, with each
    vector's exact distance from the centre and the error of the whole transform."""
    table = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = table.select("vec_id", steps.alias("embedding"))
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(vectors, fitted)
    share = F.array(*[F.lit(v / fitted.total_variance if v else None).cast("double") for v in fitted.variances.tolist()])
    return (vectors.select("vec_id", deviation(F.col("embedding"), fitted).alias("deviation"),
                           F.posexplode(whitened(fitted)("embedding")).alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(share, F.col("place")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
