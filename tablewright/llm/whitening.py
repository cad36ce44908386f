"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance of all distinct vectors is summed by Spark from exact integers.
Its eigenvectors are found in single precision first and then corrected in
extended precision by matrix multiplications alone (the iteration of Ogita and
Aishima), which doubles the number of right digits each time. Eigenvectors
whose eigenvalues lie too close together for that are told apart by a small
eigenproblem of their own, solved relative to the middle of the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.fixed_point import integer_vectors, matrix, of_usual_length
from tablewright.plans.workspace import scratch_dir

COMPONENTS = 4
MOST_STEPS = 12
EXACT = 1 << 53


def correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors ``x`` of ``a``: better vectors, eigenvalues and the error bound."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    r, s = (r + r.T) / 2, (s + s.T) / 2  # rounding must not undo the right angles between close vectors
    value = np.diag(s) / (1 - np.diag(r))
    size = lambda m: np.sqrt((m * m).sum())
    bound = 2 * (size(s - np.diag(value)) + size(a) * size(r))
    gap = value[None, :] - value[:, None]
    apart = np.abs(gap) > bound
    change = np.where(apart, (s + value * r) / np.where(apart, gap, 1), r / 2)
    return x + x @ change, value, float(bound)


def separate(a: np.ndarray, x: np.ndarray, value: np.ndarray, bound: float) -> np.ndarray:
    """``x`` with the vectors of each cluster of eigenvalues turned to where they belong."""
    order = np.argsort(-value, kind="stable")
    x, value = x[:, order], value[order]
    edges = np.concatenate(([0], np.flatnonzero(value[:-1] - value[1:] > bound) + 1, [len(value)]))
    for low, high in zip(edges[:-1], edges[1:]):
        if high - low > 1:
            some = x[:, low:high]
            inner = some.T @ (a @ some - value[low:high].mean() * some)
            scale = np.abs(inner).max()
            if scale > 0:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1][:, ::-1]
                x[:, low:high] = some @ turn.astype(a.dtype)
    return x


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns, right to double precision."""
    scale = np.abs(covariance).max()
    if not scale > 0:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    a = (covariance / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    last = np.inf
    for _ in range(MOST_STEPS):
        x, value, bound = correct(a, x)
        x = separate(a, x, value, bound)
        if bound >= last / 2:
            break
        last = bound
    x, value, _ = correct(a, x)
    order = np.argsort(-value, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (value[order] * scale).astype(np.float64), x.astype(np.float64)


def _sums(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Total over all vectors of an array that each batch of them gives; every task sends one partial total."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["place", "part"])

    found = (vectors.select("x").mapInArrow(run, f"place bigint, part {kind}")
             .groupBy("place").agg(F.sum("part").alias("total")).toPandas().sort_values("place"))
    return found["total"].to_numpy()


def _products(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    def run(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(np.float64)
        rows = int(max(1, EXACT // max(1, np.abs(y).max() ** 2)))  # so few that a double holds their sum exactly
        return sum((y[k:k + rows].T @ y[k:k + rows]).astype(np.int64) for k in range(0, len(y), rows))
    return run


def covariance(vectors: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum and their covariance (divisor: that number).

    Vectors are centred at the mean rounded to integers before they are
    multiplied, so all sums are exact; the rest of the mean is taken off last.
    """
    totals = _sums(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    n, total = int(totals[-1]), totals[:-1].astype(np.int64)
    centre = np.array([round(int(s) / n) for s in total], np.int64)
    products = _sums(vectors, _products(centre), "bigint").reshape(length, length)
    rest = (total - n * centre).astype(np.longdouble) / n
    return n, total, products.astype(np.longdouble) / n - np.outer(rest, rest)


def whiten(rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
           ) -> DataFrame:
    """``id_col``, component, n, deviation, whitened, explained and identity_error per usable row and component.

    Components are numbered from 1 by falling variance. They are fitted to the
    distinct integer vectors (256 times each value, rounded down), n in number,
    so copies do not weigh more; every row is returned. deviation is the squared
    distance from the mean times n squared, NULL where that does not fit a
    BIGINT. explained is the component's share of all variance. identity_error
    is measured: the largest difference between the covariance of the whitened
    vectors and the identity.

    Rows whose vector is NULL, empty, of an unusual length or holds a NULL, NaN
    or infinite value are dropped. A component without variance (fewer distinct
    vectors than components) has NULL whitened and does not count in
    identity_error. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    path = f"{scratch_dir(spark, 'distinct-vectors')}/vectors"
    vectors = integer_vectors(rows, id_col, vector_col)
    vectors.select("x").distinct().write.parquet(path)
    fitted, length = of_usual_length(spark.read.parquet(path))
    kind = rows.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if not length:
        return spark.createDataFrame([], schema)
    n, total, v = covariance(fitted, length)
    value, vector = eigenvectors(v)
    shown = min(components, length)
    flat = value[:shown] <= length * np.finfo(float).eps * value[0]
    with np.errstate(divide="ignore"):
        turn = np.where(flat, 0, vector[:, :shown] / np.sqrt(np.where(flat, 1, value[:shown])))
    share = value[:shown] / float(np.trace(v)) if value[0] > 0 else np.zeros(shown)
    whitened = lambda x: ((n * x - total) / n) @ turn

    def moments(x: np.ndarray) -> np.ndarray:
        z = whitened(x)
        return np.vstack((z.T @ z, z.sum(axis=0)))

    found = _sums(fitted, moments, "double").reshape(shown + 1, shown) / n
    error = np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(shown))[~flat][:, ~flat]
    error = float(error.max()) if error.size else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            if not len(x):
                continue
            moved = n * x - total
            deviation = (moved * moved).sum(axis=1)
            too_large = (moved.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            again = np.repeat(np.arange(len(x)), shown)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(again)), pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(again), n)), pa.array(deviation[again], mask=too_large[again]),
                 pa.array(whitened(x).ravel(), mask=np.tile(flat, len(x))), pa.array(np.tile(share, len(x))),
                 pa.array([error] * len(again), pa.float64())],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.where(F.octet_length("x") == 4 * length).mapInArrow(run, schema)


def embedding_components_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First four whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
