"""Whitening of vectors: uncorrelated coordinates of unit variance along their widest directions.

Spark sums the covariance over all distinct vectors, so copies weigh nothing.  Only that matrix, whose
size depends on the length of a vector alone, reaches Spark's driver.  There a contour integral finds the
eigenvectors of its largest eigenvalues: solving with the shifted covariance at a few complex points
around an interval, and summing with quadrature weights, keeps of any vectors only what lies in the
eigenspace of that interval.  A small projected problem then separates the components.  The signs of a
symmetric factorisation count the eigenvalues beyond a bound; the count chooses the interval and shows
that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.sources.io import materialize

#: Vector components are rounded down to this fraction of one, so that sums are exact.
STEPS = 256
_NODES = 12
_ROUNDS = 60
_SLICE = 4096


def whiten(vectors: DataFrame, components: int = 4, steps: int = STEPS) -> DataFrame:
    """Coordinates of every vector on the ``components`` widest directions of all distinct vectors.

    ``vectors`` has ``vec_id`` and ``embedding``.  Each entry counts in whole steps of 1/``steps``.
    Returns, per row and ``component`` (from 1, widest first): ``n`` distinct vectors, ``deviation``
    (n squared times the squared distance to the mean, exact), ``whitened``, ``explained`` (share of the
    whole variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    Rows whose vector is null, or holds a null or non-finite entry, are left out, and so are vectors of
    another length than most (of equally frequent lengths the longest counts).  Repeated rows and null
    ids are kept.  Directions without variance give no rows, so equal vectors, or none, give an empty result.
    Sums are exact while the number of distinct vectors times the largest entry stays below 2^63 steps.
    """
    rows = materialize(_in_steps(vectors, steps), "whitening-rows")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size = sizes[0]["size"] if sizes else 0
    rows = rows.where(F.size("x") == size)
    fit = materialize(rows.select("x").distinct(), "whitening-fit")
    sums = _summed(fit.mapInArrow(_sums, "place int, part array<bigint>"), "bigint")
    n, total = (int(sums[0][0]), sums[0][1:]) if len(sums) else (0, np.zeros(size, np.int64))
    mean = total / max(n, 1)
    covariance = _covariance(fit, mean, np.eye(size), n)
    values, directions = leading_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)
    error = np.abs(_covariance(fit, mean, scaled, n) - np.eye(len(values))).max(initial=0.0)
    explained = values / np.trace(covariance) if len(values) else values
    return rows.mapInArrow(
        lambda batches: _project(batches, n, total, scaled, explained, float(error)),
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
    )


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to double precision are left out.
    """
    size = len(matrix)
    top = np.abs(matrix).sum(axis=0).max(initial=0.0)
    if top == 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix, least = matrix / top, size * np.finfo(float).eps
    wanted = min(wanted, eigenvalues_above(matrix, least))
    low, high = least, 1.0 + least
    inside = eigenvalues_above(matrix, low)
    while inside > wanted and high - low > least:
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        if above >= wanted:
            low, inside = middle, above
        else:
            high = middle
    values, vectors = _eigenpairs_between(matrix, low, 1.0 + least, inside)
    order = np.argsort(-values)[:wanted]
    return values[order] * top, vectors[:, order]


def _eigenpairs_between(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenpairs of ``matrix`` whose eigenvalues lie between the bounds."""
    size = len(matrix)
    width = min(size, 2 * inside + 8)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(_NODES)
    around = radius * np.exp(0.5j * np.pi * (nodes + 1))
    solvers = [np.linalg.inv((centre + step) * np.eye(size) - matrix) for step in around]
    keep = sum(0.5 * weight * (step * solver).real for weight, step, solver in zip(weights, around, solvers, strict=True))
    block = np.random.default_rng(size).standard_normal((size, width))
    best = np.inf, None, None
    for _ in range(_ROUNDS):
        basis, _ = np.linalg.qr(keep @ block)
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turn
        chosen = np.argsort(-values)[:inside]
        left = np.abs(matrix @ block[:, chosen] - block[:, chosen] * values[chosen]).max()
        if left < best[0]:
            best = left, values[chosen], block[:, chosen]
        elif best[0] < 1e-13:  # rounding is all that is left
            break
    left, values, vectors = best
    if left > 1e-10 or (values <= low - 1e-12).any():
        raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but not all of them were found")
    return values, vectors


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``, from the signs of its pivots."""
    left, above = matrix - bound * np.eye(len(matrix)), 0
    while len(left):
        own = np.abs(np.diag(left))
        i = int(own.argmax())
        across = np.abs(left - np.diag(np.diag(left)))
        pair = np.unravel_index(across.argmax(), across.shape)
        if own[i] == across[pair] == 0:
            break
        pivot = [i] if own[i] >= 0.64 * across[pair] else list(pair)
        above += int(left[i, i] > 0) if len(pivot) == 1 else 1  # a pair of pivots has one of each sign
        rest = np.delete(np.arange(len(left)), pivot)
        sides = left[np.ix_(pivot, rest)]
        left = left[np.ix_(rest, rest)] - sides.T @ np.linalg.solve(left[np.ix_(pivot, pivot)], sides)
    return above


def _in_steps(vectors: DataFrame, steps: int) -> DataFrame:
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    return vectors.where(finite).select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each task: the number of its vectors and their sum."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x"))
            total = total + np.array([len(x), *x.sum(axis=0)])
    if np.ndim(total):
        yield _parts(total[None, :])


def _covariance(fit: DataFrame, mean: np.ndarray, directions: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors' coordinates on the columns of ``directions``."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            for begin in range(0, batch.num_rows, _SLICE):
                y = (_matrix(batch.column("x").slice(begin, _SLICE)) - mean) @ directions
                total += y.T @ y
        if total.any():
            yield _parts(total)

    found = _summed(fit.mapInArrow(squares, "place int, part array<double>"), "double")
    return found / n if len(found) else np.zeros((directions.shape[1],) * 2)


def _parts(rows: np.ndarray) -> pa.RecordBatch:
    places = pa.array(np.arange(len(rows), dtype=np.int32))
    return pa.RecordBatch.from_arrays([places, pa.array(list(rows))], ["place", "part"])


def _summed(parts: DataFrame, kind: str) -> np.ndarray:
    """The sum of all tasks' rows for each place, as one array."""

    def add(rows: pa.Table) -> pa.Table:
        total = _matrix(rows["part"].combine_chunks()).sum(axis=0)
        return pa.table({"place": rows["place"].slice(0, 1), "part": pa.array([total])})

    rows = parts.groupBy("place").applyInArrow(add, f"place int, part array<{kind}>").collect()
    return np.array([row["part"] for row in sorted(rows, key=lambda row: row["place"])])


def _project(
    batches: Iterator[pa.RecordBatch], n: int, total: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float
) -> Iterator[pa.RecordBatch]:
    count, whole = scaled.shape[1], sum(int(s) ** 2 for s in total)
    mean = total / max(n, 1)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for batch in batches:
        for begin in range(0, batch.num_rows if count else 0, _SLICE):
            part = batch.slice(begin, _SLICE)
            x = _matrix(part.column("x"))
            squares, products = (x * x).sum(axis=1).tolist(), (x @ total).tolist()
            deviations = [n * n * own - 2 * n * shared + whole for own, shared in zip(squares, products, strict=True)]
            rows = np.repeat(np.arange(len(x)), count)
            columns = [
                part.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)),
                pa.array(deviations, pa.decimal128(38, 0)).take(pa.array(rows)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)
