"""Whitening of embeddings by their principal components.

The scatter matrix is summed in whole numbers, so it is exact however the rows are
dealt out. Its pivoted Cholesky factor is made once, and one-sided Jacobi rotations
turn the factor's columns until they are orthogonal: their squared lengths are then the
eigenvalues, and their directions the components. The matrix has one row per dimension,
so the factor is small; rows are only ever read in tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.common import stored

#: Rows whose outer products are summed at once in a task.
ROWS = 4096
SWEEPS = 60


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, with at least one entry, and none null or not finite."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, good), F.lit(False))


def on_grid(vector: Column, scale: int) -> Column:
    """Every entry times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def matrix(column: pa.Array, kind: str = "int64") -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def cholesky(scatter: np.ndarray) -> np.ndarray:
    """Lower triangular factor L of a positive semidefinite matrix, its rows put back
    in the matrix's order: L @ L.T is the matrix. The largest remaining diagonal entry
    is the next pivot; columns end where only rounding noise remains."""
    rest, size = scatter.astype(float).copy(), len(scatter)
    factor = np.zeros((size, size))
    noise = size * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    for k in range(size):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= noise:
            return factor[:, :k]
        factor[:, k] = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(factor[:, k], factor[:, k])
        rest[pivot, :] = rest[:, pivot] = 0
    return factor


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of factor @ factor.T, falling, and their unit eigenvectors as rows.

    Columns are rotated in pairs until all are orthogonal. Every sweep pairs each two
    columns once, as in a round-robin tournament, so that a turn's pairs are disjoint
    and rotate together."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2))).T.copy()
    seats = np.arange(len(columns))
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(columns) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            p, q = columns[a], columns[b]
            pp, qq, pq = (p * p).sum(1), (q * q).sum(1), (p * q).sum(1)
            skew = np.abs(pq) > 1e-15 * np.sqrt(pp * qq)
            if skew.any():
                turned = True
                ratio = (qq - pp)[skew] / (2 * pq[skew])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                p, q = p[skew], q[skew]
                columns[a[skew]], columns[b[skew]] = cosine * p - sine * q, sine * p + cosine * q
            seats = np.concatenate((seats[:1], seats[-1:], seats[1:-1]))
        if not turned:
            break
    values = (columns * columns).sum(1)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 0]
    return values[order], columns[order] / np.sqrt(values[order])[:, None]


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with the column sums ``sums``; the leading components as
    rows, their eigenvalues, and the covariance's trace."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    values: np.ndarray
    trace: float

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (rows - mean) @ (self.components / np.sqrt(self.values)[:, None]).T

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Per row the sum of (n * x - sum) ** 2 over its dimensions, exact; None where
        it takes more than 64 bits."""
        exact = rows.astype(object) * self.n - np.array(self.sums, object)
        return [v if v < 1 << 63 else None for v in (exact * exact).sum(1)]


def outer_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's number of rows, its column sums and the upper triangle of its summed
    outer products, as (i, j, total); row -1 holds the column sums, (-1, -1) the number."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = matrix(batch.column(0).slice(start, ROWS))
            # Doubles hold the products exactly while they stay below 2**53.
            small = np.abs(rows).max().astype(float) ** 2 * len(rows) < 2**53
            wide = rows.astype(float if small else object)
            n += len(rows)
            sums = sums + rows.astype(object).sum(0)
            products = products + (wide.T @ wide).astype("int64" if small else object).astype(object)
    if not n:
        return
    i, j = np.triu_indices(len(sums))
    totals = [n, *sums, *products[i, j]]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([-1, *[-1] * len(sums), *i], pa.int32()),
            pa.array([-1, *range(len(sums)), *j], pa.int32()),
            pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0)),
        ],
        ["i", "j", "total"],
    )


def fit_whitening(vectors: DataFrame, count: int) -> Whitening | None:
    """Fit the ``count`` leading components of a table with one column of equally long
    whole-number vectors, each row counting once. The covariance's divisor is the number
    of rows. Fewer components come back where the vectors span fewer dimensions, and
    None for an empty table. What the driver gets is one number per pair of dimensions."""
    totals = vectors.mapInArrow(outer_sums, "i int, j int, total decimal(38,0)")
    cells = {(r.i, r.j): int(r.total) for r in totals.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    if not cells:
        return None
    n, size = cells[-1, -1], max(j for _, j in cells) + 1
    sums = tuple(cells[-1, j] for j in range(size))
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):
            # Equals the sum of (n * x - sum) products over n, without rounding.
            covariance[i, j] = covariance[j, i] = (n * cells[i, j] - sums[i] * sums[j]) / n**2
    values, components = jacobi(cholesky(covariance))
    return Whitening(n, sums, components[:count], values[:count], float(covariance.trace()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest
    absolute entry of the difference."""
    size = len(model.values)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = model.whitened(matrix(batch.column(0).slice(start, ROWS)))
                total += rows.T @ np.column_stack((rows, np.ones(len(rows))))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = vectors.mapInArrow(moments, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    found = {r.cell: r.total / model.n for r in cells.collect()}
    if not found:
        return 0.0
    total = np.array([found[k] for k in range(size * (size + 1))]).reshape(size, size + 1)
    means = total[:, -1]
    return float(np.abs(total[:, :-1] - np.outer(means, means) - np.eye(size)).max(initial=0))


def whitened_embeddings(
    embeddings: DataFrame, count: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Every vector projected on the ``count`` leading components, at unit variance.

    Entries are first put on a grid of 1 / ``scale``. Components are fitted on the
    distinct vectors, so copies weigh no more than one. One row per key and component
    (from 1, falling eigenvalue): ``n`` vectors fitted on; ``deviation``, the sum of
    (n * x - sum) ** 2, null beyond 64 bits; ``whitened``; ``explained``, the component's
    share of all variance; ``identity_error`` of the fit.

    Rows without a vector, with an empty one, or with an entry that is null or not finite
    are left out, as are vectors of another length than the longest. Repeated and null
    keys stay. An empty table, or one whose vectors are all equal, gives no rows.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where(is_finite(F.col(vector))).select(F.col(key).cast("long").alias("vec_id"), on_grid(F.col(vector), scale).alias("x"))
    rows = stored(rows, "grid-vectors")
    length = rows.agg(F.max(F.size("x"))).first()[0]
    rows = rows.where(F.size("x") == F.lit(length))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, count)
    ddl = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return spark.createDataFrame([], ddl)
    error, size = identity_error(distinct, model), len(model.values)
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x, n = matrix(part.column(1)), part.num_rows
                each = np.repeat(np.arange(n), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), n)),
                        pa.array(np.full(n * size, model.n)),
                        pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                        pa.array(model.whitened(x).ravel()),
                        pa.array(np.tile(model.values / model.trace, n)),
                        pa.array(np.full(n * size, error)),
                    ],
                    ddl.replace(",", "").split()[::2],
                )

    return rows.mapInArrow(project, ddl)
