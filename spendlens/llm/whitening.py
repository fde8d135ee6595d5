"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a matrix X, one row each, that stays in its partitions.
Products Xv and Xᵀu alternate and build a small bidiagonal matrix, whose singular
values and vectors give X's principal components and their deviations.

A left vector u has an entry for every row, but it is always X times a short
vector, so only short vectors are kept: one pass over the rows computes Xv and
carries it back through Xᵀ, and the full reorthogonalisation of both sides needs
no further pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import written

#: Directions whose deviation is below this part of the largest one count as constant.
CONSTANT = 1e-9
#: Tasks that add up the partial results of all partitions.
ADDERS = 8


def fixed_point(vector: Column | str, scale: int, shift: int = 0) -> Column:
    """A real vector in whole numbers, ``floor(scale * c) + shift`` for every entry, whose sums are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and has only finite entries."""
    column = F.col(vector) if isinstance(vector, str) else vector
    return column.isNotNull() & ~F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], dims: int, kind: str) -> np.ndarray:
    """Add up ``part`` of every block of rows over the whole table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(_rows(batch.column(0), dims)) for batch in batches if batch.num_rows]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = vectors.select("x").mapInArrow(run, f"at long, value {kind}").repartition(ADDERS, "at").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


@dataclass
class Whitening:
    """Principal components (one a row) of ``n`` vectors with the given ``sums``, falling by deviation."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.components.T / self.deviations


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dims: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors (one a row).

    ``product(q)`` gives Xᵀ(Xq) and the squared length of Xq; ``total`` is the
    sum of X's squared entries.  Where the vectors found so far close on
    themselves, a new direction starts, so equal singular values are all found.
    The search ends once the values sought are exact and what is left of
    ``total`` cannot hold a larger one.
    """
    draw = np.random.default_rng(0)
    right, left, back = np.zeros((3, dims, dims))  # v, the short vector of u, and Xᵀu
    small = np.zeros((dims, dims))
    tiny, beta = CONSTANT * np.sqrt(total), 0.0

    def outside(vector: np.ndarray, k: int) -> np.ndarray:
        for _ in range(2):
            vector = vector - right[:k].T @ (right[:k] @ vector)
        return vector

    v = draw.normal(size=dims)
    for k in range(dims):
        right[k] = v / np.linalg.norm(v)
        q = right[k] - (beta * left[k - 1] if k else 0)
        z, square = product(q)
        shared = left[:k] @ z
        q, z = q - shared @ left[:k], z - shared @ back[:k]
        alpha = np.sqrt(max(square - shared @ shared, 0))
        small[k, k] = alpha
        if alpha > tiny:
            left[k], back[k] = q / alpha, z / alpha
        v = outside(back[k] - alpha * right[k], k + 1)
        beta = float(np.linalg.norm(v))
        if k + 1 == dims:
            break
        u, values, _ = np.linalg.svd(small[: k + 1, : k + 1])
        if k + 1 >= wanted:
            unseen = total - (values**2).sum()
            if (beta * np.abs(u[k, :wanted]) <= 1e-15 * values[0]).all() and unseen <= values[wanted - 1] ** 2:
                break
        if beta <= tiny:
            beta, v = 0.0, outside(draw.normal(size=dims), k + 1)
        small[k, k + 1] = beta
    _, values, turned = np.linalg.svd(small[: k + 1, : k + 1])
    return values[:wanted], turned[:wanted] @ right[: k + 1]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the whitening from a table of whole-number vectors ``x`` of one length; null for an empty table."""
    n, dims, fewest = vectors.agg(F.count(F.lit(1)), F.max(F.size("x")), F.min(F.size("x"))).first()
    if not dims:
        return None
    if dims != fewest:
        raise ValueError(f"vectors have different lengths, from {fewest} to {dims}")
    sums = _summed(vectors, lambda rows: rows.sum(axis=0), dims, "long")
    mean = sums / n
    total = float(_summed(vectors, lambda rows: np.array([((rows - mean) ** 2).sum()]), dims, "double")[0])
    if total == 0:
        return Whitening(n, sums, np.zeros((0, dims)), np.zeros(0), 0.0)

    def product(q: np.ndarray) -> tuple[np.ndarray, float]:
        def both(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            along = centred @ q
            return np.append(along @ centred, along @ along)

        found = _summed(vectors, both, dims, "double")
        return found[:-1], float(found[-1])

    values, found = bidiagonalise(product, dims, total, min(components, dims))
    kept = values > CONSTANT * values[0]
    return Whitening(n, sums, found[kept], values[kept] / np.sqrt(n), total / n)


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """Project every vector on the principal components of all of them, each scaled to variance 1.

    ``vector_col`` holds whole-number vectors (see :func:`fixed_point`), all of one
    length.  Returns a row for each vector and component: ``id_col``, ``component``
    (from 1, by falling variance), ``n`` (vectors), ``deviation`` (the exact sum of
    (n*x - S)² over the dimensions, S being a dimension's sum; null if beyond a
    long), ``whitened``, ``explained`` (the component's part of the variance) and
    ``identity_error`` (how far the results' covariance is from the identity).
    Null vectors are left out, and so are components in which the vectors do not
    differ; repeated rows count each.  Other columns are ignored.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x"))
    rows = written(rows, "vectors")
    model = fit(rows, components)
    if model is None or not len(model.deviations):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    n, dims, found = model.n, len(model.sums), len(model.deviations)

    def products(block: np.ndarray) -> np.ndarray:
        white = model.apply(block)
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    moments = _summed(rows, products, dims, "double") / n
    means = moments[found * found :]
    error = float(np.abs(moments[: found * found].reshape(found, found) - np.outer(means, means) - np.eye(found)).max())
    explained = model.deviations**2 / model.variance

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                block = _rows(part.column(1), dims)
                apart = n * block - model.sums
                exact = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                which = np.repeat(np.arange(len(block)), found)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(which)),
                        pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(block))),
                        pa.array(np.full(len(which), n)),
                        pa.array((apart**2).sum(axis=1)[which], mask=~exact[which]),
                        pa.array(model.apply(block).ravel()),
                        pa.array(np.tile(explained, len(block))),
                        pa.array(np.full(len(which), error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
