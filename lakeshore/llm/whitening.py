"""Whitens embeddings: uncorrelated components of unit variance, the widest first.

Components are fitted on each distinct vector once, so copies weigh nothing.
Entries are taken as whole 256ths. Tasks add up sums and centred scatter of
their vectors; what comes to the driver depends on the dimension alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.factor import jacobi, pivoted_cholesky
from lakeshore.session import cut_lineage, read_table

STEPS = 256
COMPONENTS = 4
_LARGEST_LONG = 2.0 ** 63


class Whitening(NamedTuple):
    """``projection`` turns centred vectors into whitened ones; ``explained`` is each component's share of the variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_vectors(embedding: Column) -> Column:
    """Entries in whole 256ths, rounded down; null for null and empty vectors and for those with null or non-finite entries."""
    unusable = F.exists(embedding, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when((F.size(embedding) > 0) & ~unusable, F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("x")
    lengths = set(vectors.value_lengths().unique().to_pylist())
    if len(lengths) > 1:
        raise ValueError(f"vectors differ in length: {sorted(lengths)}")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``of(vectors)``, a matrix whose size depends on the dimension alone."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel().astype(float))], ["i", "j", "value"])

    cells = fit.mapInArrow(add, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    shape = (max((c.i + 1 for c in cells), default=0), max((c.j + 1 for c in cells), default=0))
    found = np.zeros(shape)
    for c in cells:
        found[c.i, c.j] = c.value
    return found


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on a stored table of distinct vectors ``x``. It is read three times: for the mean, the scatter and the error.

    There are fewer components where the vectors vary in fewer directions.
    """
    n, sums = fit.count(), _summed(fit, lambda x: x.sum(0, keepdims=True))
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = sums[0] / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    values, vectors = jacobi(pivoted_cholesky(_summed(fit, scatter)))
    projection = vectors[:, :components] / np.sqrt(values[:components] / n)

    def whitened_scatter(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ projection
        return white.T @ white

    used = projection.shape[1]
    error = np.abs(_summed(fit, whitened_scatter) / n - np.eye(used)).max() if used else 0.0
    return Whitening(n, sums[0].astype(np.int64), projection, values[:used] / values.sum(), float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of the squares of ``n * x - sums`` for each row, exactly; null where a long can't hold it."""
    rough = np.square(n * (x - sums / n)).sum(1)
    off = n * x - sums  # wraps around, and so does the sum: it is right if it fits at all
    return pa.array(np.einsum("ij,ij->i", off, off), mask=rough > _LARGEST_LONG * (1 - 1e-6))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """One row for each vector ``x`` and component."""
    count = len(model.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch) if batch.num_rows and count else np.zeros((0, len(model.sums)), np.int64)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            white = (x - model.sums / max(model.n, 1)) @ model.projection
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)), _deviations(x, model.n, model.sums).take(each) if len(x) else pa.array([], pa.int64()),
                pa.array(white.ravel()), pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), model.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all usable rows of ``vec_id`` and ``embedding``, one row for each component.

    Rows without a usable vector (see ``whole_vectors``) are left out, and other
    columns ignored. Repeated rows stay, and their vectors count once in the
    fit. Vectors of different lengths are an error. An empty table, or equal
    vectors only, gives no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), whole_vectors(F.col("embedding")).alias("x")).where("x is not null")
    fit = cut_lineage(rows.select("x").distinct(), embeddings.sparkSession, "vectors")
    return whiten(rows, fit_whitening(fit, components))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four widest components of all ``embeddings``."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"))
