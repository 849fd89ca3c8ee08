"""Whitened embeddings: components of equal variance that don't correlate.

Covariances come from variances alone: the variance of the sum of two
dimensions exceeds the sum of their variances by twice their covariance.  So
tasks only add up squares, one total for every dimension and every pair, which
are exact integers and can be merged in any order.  Values are centred before
they are squared: at the whole number next below the mean inside tasks, and by
the remaining fraction once the totals are known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.llm.vectors import integer_matrix, is_finite, roomy
from citemirror.session import materialize
from citemirror.sources.ingest import ship_package

COMPONENTS = 4
ROWS_AT_ONCE = 4096
NEGLIGIBLE = 1e-12
"""A component whose variance is a smaller share of the largest one counts as constant and isn't returned."""

_TOTALS = "i int, j int, total decimal(38,0)"
_RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Each different integer vector once, as bytes without the zeros at its end."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([pa.array([r.tobytes().rstrip(b"\0") for r in integer_matrix(b.column(0))], pa.binary())], ["x"])

    return rows.select("vector").mapInArrow(packed, "x binary").distinct()


def _matrices(batches: Iterable[pa.RecordBatch], width: int = 0) -> Iterator[np.ndarray]:
    """Packed vectors as matrices of at most ROWS_AT_ONCE rows, ``width`` columns wide or as wide as needed."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            x = batch.column(0).slice(start, ROWS_AT_ONCE).to_pylist()
            w = width or -(-max(map(len, x)) // 8)
            yield np.frombuffer(b"".join(v.ljust(8 * w, b"\0") for v in x), np.int64).reshape(len(x), w)


def _rows(totals: dict[tuple[int, int], int]) -> pa.RecordBatch:
    keys = list(totals)
    return pa.record_batch([pa.array([i for i, _ in keys], pa.int32()), pa.array([j for _, j in keys], pa.int32()),
                            pa.array([Decimal(int(totals[k])) for k in keys], pa.decimal128(38, 0))], ["i", "j", "total"])


def _merged(partial: DataFrame) -> dict[tuple[int, int], int]:
    """Totals of all tasks; there are as many as dimensions or pairs of them, whatever the number of vectors."""
    return {(r.i, r.j): int(r.total) for r in partial.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Under (-1, -1) the number of vectors, under (i, i) the sum of dimension i."""
    totals = {(-1, -1): 0}
    for x in _matrices(batches):
        totals[-1, -1] += len(x)
        for i, s in enumerate(x.sum(0)):
            totals[i, i] = totals.get((i, i), 0) + int(s)
    yield _rows(totals)


def _squares(batches: Iterable[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Under (i, i) the squares of dimension i, under (i, j) those of the sum of dimensions i and j."""
    d = len(centre)
    totals = np.zeros((d, d), object)
    for x in _matrices(batches, d):
        u = x - centre
        u = roomy(u, 4 * int(np.abs(u).max()) ** 2 * len(u))
        totals[np.diag_indices(d)] += (u * u).sum(0)
        for i in range(d - 1):
            pair = u[:, i + 1:] + u[:, i:i + 1]
            totals[i, i + 1:] += (pair * pair).sum(0)
    yield _rows({(i, j): totals[i, j] for i in range(d) for j in range(i, d)})


def covariance(fit: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and covariance (divisor n) of packed vectors."""
    sums = _merged(fit.mapInArrow(_sums, _TOTALS))
    n = sums.pop((-1, -1), 0)
    s = [sums[i, i] for i in range(len(sums))]
    if not n or not s:
        return n, s, np.zeros((len(s), len(s)))
    centre = np.array([t // n for t in s], np.int64)
    left = [t % n for t in s]
    squares = _merged(fit.mapInArrow(lambda it: _squares(it, centre), _TOTALS))
    # n * n times the variance of dimension i, or of the sum of two dimensions
    spread = {(i, j): n * t - (left[i] + (left[j] if i != j else 0)) ** 2 for (i, j), t in squares.items()}
    v = np.zeros((len(s), len(s)))
    for i, j in spread:
        cross = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        v[i, j] = v[j, i] = float(Fraction(cross, 2 * n * n))
    return n, s, v


def whiten(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Up to ``components`` whitened values of every vector: vec_id, component (from 1), n, deviation, whitened,
    explained, identity_error.

    The components are fitted on all different vectors, each once; ``n`` is
    their number.  ``deviation`` is the squared distance from the mean, times
    n * n, ``explained`` the component's share of the whole variance, and
    ``identity_error`` how far the covariance of the whitened values is from
    the identity matrix.

    * Vectors that are NULL or hold a missing, infinite or NaN component are left out.
    * A vector shorter than others counts as ended with zeros.
    * Repeated rows each get their values, but don't change the fit.
    * Without vectors, or where all are equal, there are no components and no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(is_finite(f"`{vector}`")).select(F.col(f"`{vector}`").alias("vector"), F.col(f"`{vec_id}`").cast("long").alias("vec_id"))
    fit = materialize(_distinct_vectors(rows), "vectors")
    n, s, v = covariance(fit)
    if not v.any():
        return spark.createDataFrame([], _RESULT)
    values, directions = np.linalg.eigh(v)
    order = [k for k in np.argsort(-values, kind="stable") if values[k] > NEGLIGIBLE * values.max()][:components]
    scaled = directions[:, order] / np.sqrt(values[order])
    explained = (values[order] / np.trace(v)).tolist()
    d, k = len(s), len(order)
    centre, left = np.array([t // n for t in s], np.int64), np.array([t % n for t in s], np.int64)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - left / n) @ scaled

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for x in _matrices(batches, d):
            total += project(x).T @ project(x)
        i, j = np.indices((k, k))
        yield pa.record_batch([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "total"])

    found = fit.mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    error = max(abs(r.total / n - (r.i == r.j)) for r in found)

    rest = sum(int(r) ** 2 for r in left)

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = integer_matrix(b.column(0), d)[:, :d]  # what lies beyond is zero everywhere
            largest = int(np.abs(x - centre).max(initial=0))
            u = roomy(x - centre, largest * max(largest, n) * d)
            # (n * x - s) is (n * u - left); its squares are summed term by term, which keeps the factors small
            exact = n * n * (u * u).sum(1).astype(object) - 2 * n * (u * left).sum(1).astype(object) + rest
            yield pa.record_batch([
                b.column(1).take(pa.array(np.repeat(np.arange(len(b)), k))), pa.array(np.tile(np.arange(1, k + 1), len(b)), pa.int32()),
                pa.array([Decimal(int(e)) for e in np.repeat(exact, k)], pa.decimal128(38, 0)),
                pa.array(project(x).ravel())], ["vec_id", "component", "deviation", "whitened"])

    whitened = rows.mapInArrow(transform, "vec_id long, component int, deviation decimal(38,0), whitened double")
    share = F.get(F.array(*map(F.lit, explained)), F.col("component") - 1)
    return whitened.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                           share.alias("explained"), F.lit(float(error)).alias("identity_error"))
