"""Embeddings projected on their leading principal components, each with a variance of one.

The covariance matrix is never built.  A Jacobi-Davidson search needs only its
products with a few vectors, and each of them is one pass of Spark over the
vectors, centred before they are multiplied.  The driver holds a few dozen
vectors of the embeddings' dimension, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelens.llm.store import saved

#: Entries are rounded down to multiples of 1 / STEPS.
STEPS = 256
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``n`` distinct vectors with the sums ``totals``, their components as columns, and variances.

    ``explained`` is each component's share of the whole variance;
    ``identity_error`` the largest difference between the covariance of the
    whitened vectors and the identity.
    """

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


# ---- the search for eigenvectors ---------------------------------------------------------------------

def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int, enough: float) -> np.ndarray:
    """Approximate solutions of ``apply(x) = right``, one for each column, by the same number of MINRES steps."""
    tiny = np.finfo(float).tiny
    beta = first = np.linalg.norm(right, axis=0)
    x, v, v_old, w, w_old = np.zeros_like(right), right / np.maximum(beta, tiny), 0.0, 0.0, 0.0
    cos = cos_old = np.ones_like(beta)
    sin = sin_old = np.zeros_like(beta)
    left = beta
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - beta * v_old
        new = np.linalg.norm(p, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        over = np.maximum(np.hypot(delta, new), tiny)
        w, w_old = (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / over, w
        cos, cos_old, sin, sin_old = delta / over, cos, new / over, sin
        x = x + cos * left * w
        left = -sin * left
        v, v_old, beta = p / np.maximum(new, tiny), v, new
        if (np.abs(left) <= enough * first).all():
            break
    return x


def _added(basis: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``more`` that ``basis`` lacks."""
    found = np.empty((len(more), 0))
    for column in more.T:
        column = column / max(np.linalg.norm(column), np.finfo(float).tiny)
        for _ in range(3):
            for known in (basis, found):
                column = column - known @ (known.T @ column)
            length = np.linalg.norm(column)
            if length < 1e-12:
                break
            column = column / length
        else:
            found = np.column_stack([found, column])
    return found


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], dim: int, count: int, inner_steps: int = 3,
                         most: int = 96, precision: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, and their vectors as columns, by Jacobi-Davidson.

    ``product`` multiplies the matrix with the columns it is given.  The search
    ends when every residual is within ``precision`` of the largest eigenvalue.
    Pairs that are there are locked; later directions are orthogonal to them.
    """
    count = min(count, dim)
    draw = np.random.default_rng(1)
    locked, values = np.empty((dim, 0)), []
    basis = _added(locked, draw.standard_normal((dim, min(dim, 2 * count + 2))))
    image = product(basis)
    largest = 0.0
    for _ in range(1000):
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, abs(theta[0]))
        residuals = image - basis * theta
        lengths = np.linalg.norm(residuals, axis=0)
        done = 0
        while done < len(theta) and len(values) < count and lengths[done] <= precision * largest:
            locked = np.column_stack([locked, basis[:, done]])
            values.append(theta[done])
            done += 1
        if len(values) == count:
            return np.array(values), locked
        basis, image, theta = basis[:, done:][:, :most], image[:, done:][:, :most], theta[done:]
        wanted = min(len(theta), count - len(values) + 1)
        u, shifts = basis[:, :wanted], theta[:wanted]

        def outside(x: np.ndarray) -> np.ndarray:
            """Each column without its part in the locked vectors and in its own approximate one."""
            x = x - locked @ (locked.T @ x)
            return x - u * (u * x).sum(0)

        right = outside(u * shifts - image[:, :wanted])
        corrections = _minres(lambda x: outside(product(x := outside(x)) - shifts * x), right, inner_steps, 1e-3)
        more = _added(np.column_stack([locked, basis]), corrections)
        basis, image = np.column_stack([basis, more]), np.column_stack([image, product(more)])
    raise ArithmeticError("the eigenvectors did not converge")


# ---- passes over the vectors -------------------------------------------------------------------------

def _packed(vectors: np.ndarray) -> pa.Array:
    """Each row's 64-bit integers as bytes."""
    width = vectors.shape[1] * 8
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(max(width, 1)), len(vectors), [None, pa.py_buffer(np.ascontiguousarray(vectors))]).cast(pa.binary())


def _unpacked(column: pa.Array, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, dim)


def _grid(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(1)
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)  # a null entry is not a number
        scaled = np.floor(entries * steps)
        usable = np.abs(scaled) < 2.0 ** 53  # false for what is not a number
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            places = starts[rows][:, None] + np.arange(length)
            good = usable[places].all(1)
            rows, places = rows[good], places[good]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), _packed(scaled[places].astype(np.int64))], ["id", "x"])


def grid_vectors(table: DataFrame, id_column: str, vector_column: str, steps: int = STEPS) -> DataFrame:
    """``id`` and ``x``: each vector on a grid of ``1 / steps``, as packed 64-bit integers.

    Vectors that are null or empty, or hold an entry that is null, not finite
    or too large for the grid, are left out.  So are those whose length isn't
    the most common one (of equally common ones, the longer).
    """
    ids = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("x"))
    vectors = saved(ids.mapInArrow(lambda b: _grid(b, steps), f"id {ids.schema[0].dataType.simpleString()}, x binary"), "grid-vectors")
    length = vectors.groupBy(F.length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    return vectors.where(F.length("x") == (length.bytes if length else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, size = batch.column(0).to_pylist(), 0
        size = max(1, _BLOCK_BYTES // len(rows[0])) if rows else 1
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(rows[i:i + size]) for i in range(0, len(rows), size)], pa.binary())], ["block"])


def _summed(blocks: DataFrame, dim: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(vectors)``, a flat array, over all blocks; Spark adds up what the tasks have."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dim))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = blocks.mapInArrow(of_task, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(sums), np.int64 if kind == "long" else float)
    for row in sums:  # as many as the array has places
        out[row.place] = row.value
    return out


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The leading components of the distinct vectors of ``vectors``; fewer if there is no variance left, None if there is none."""
    some = vectors.select(F.length("x").alias("bytes")).first()
    if some is None:
        return None
    dim = some.bytes // 8
    blocks = saved(vectors.select("x").distinct().mapInArrow(_blocks, "block binary"), "distinct-vectors")
    *totals, n = _summed(blocks, dim, lambda x: np.r_[x.sum(0), len(x)], "long")
    n, totals = int(n), np.array(totals)
    mean = totals / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()

        return _summed(blocks, dim, part).reshape(columns.shape) / n

    variance = _summed(blocks, dim, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / n
    if not variance:
        return None
    values, found = leading_eigenvectors(product, dim, components)
    has = values > 1e-12 * variance
    values, found = values[has], found[:, has]

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ (found / np.sqrt(values))
        return (white.T @ white).ravel()

    covariance = _summed(blocks, dim, whitened_products).reshape(len(values), -1) / n
    return Whitening(n, totals, found, values, values / variance, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` of each vector of :func:`grid_vectors`.

    ``deviation`` is the squared distance from the mean times ``n`` squared, as
    an exact whole number; ``whitened`` has one entry for each component.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.components / np.sqrt(model.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unpacked(batch.column(1), len(model.totals))
            bound = (model.n * int(np.abs(x).max()) + int(np.abs(model.totals).max())) ** 2 * x.shape[1]
            exact = x if bound < 2 ** 63 else x.astype(object)  # Python's whole numbers, where 64 bits could overflow
            deviation = ((model.n * exact - model.totals) ** 2).sum(1)
            white = (x - model.totals / model.n) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation.tolist(), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                ["id", "deviation", "whitened"])

    return vectors.mapInArrow(rows, f"id {vectors.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
