"""Embedding whitening: project vectors on their strongest components, each with variance 1.

Components are turned into integers first, so sums over any number of vectors are
exact. Each distinct vector counts once. The workers sum the products of the
centred vectors; what reaches the driver is one row per dimension.

The eigenvectors come from contour integration (FEAST). Inertia counts, the signs
of the pivots of a shifted covariance, enclose the largest eigenvalues in an
interval. A circle around the interval is integrated numerically: solving the
covariance shifted by complex points of the circle projects a few random vectors
onto the eigenvectors inside. A Rayleigh-Ritz step turns them into components,
and the inertia count tells whether all were found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.session import fresh_folder, store_once

SCALE = 256
COMPONENTS = 4
_POINTS, _MOST_STEPS = 8, 60
# Shares of the whole variance under which an eigenvalue counts as zero.
_ZERO = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of its pivots."""
    rest = matrix - shift * np.eye(len(matrix))
    smallest = np.finfo(float).eps * (np.abs(rest).max() or 1.0)
    above = 0
    while len(rest):
        # The largest pivot on the diagonal keeps the elimination stable.
        at = int(np.argmax(np.abs(np.diag(rest))))
        rest[[0, at]] = rest[[at, 0]]
        rest[:, [0, at]] = rest[:, [at, 0]]
        pivot = rest[0, 0] if abs(rest[0, 0]) > smallest else -smallest
        above += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:]) / pivot
    return above


def _around(matrix: np.ndarray, nth: int, low: float, high: float) -> tuple[float, float]:
    """Bounds within a thousandth around the nth largest eigenvalue, from wider ones."""
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= nth else (low, middle)
    return low, high


def _project(matrix: np.ndarray, low: float, high: float, start: np.ndarray) -> np.ndarray:
    """Vectors projected on the eigenvectors between ``low`` and ``high``, up to a small rest.

    Gauss-Legendre quadrature over the upper half of a circle; the lower half is
    its mirror image.
    """
    radius, total = (high - low) / 2, np.zeros_like(start)
    for at, weight in zip(*np.polynomial.legendre.leggauss(_POINTS)):
        turn = radius * np.exp(1j * np.pi / 2 * (1 + at))
        shifted = ((low + high) / 2 + turn) * np.eye(len(matrix)) - matrix
        total += weight / 2 * (turn * np.linalg.solve(shifted, start.astype(complex))).real
    return total


def strongest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Fewer if fewer eigenvalues are above zero.
    """
    size, least = len(matrix), _ZERO * np.trace(matrix)
    k = min(k, count_above(matrix, least)) if least > 0 else 0
    if k == 0:
        return np.empty(0), np.empty((size, 0))
    _, high = _around(matrix, 1, least, np.abs(matrix).sum(axis=1).max() * 1.01)
    low, _ = _around(matrix, k, least, high)
    # Some room, so that no wanted eigenvalue lies on the circle.
    low, high = max(least, low - 0.05 * high), 1.05 * high
    inside = count_above(matrix, low)
    columns, rng = min(size, 2 * inside + 8), np.random.default_rng(0)
    while True:
        vectors, error = rng.normal(size=(size, columns)), np.inf
        for _ in range(_MOST_STEPS):
            basis, _ = np.linalg.qr(_project(matrix, low, high, vectors))
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            values, vectors = values[::-1], basis @ turned[:, ::-1]
            before, error = error, np.abs(
                matrix @ vectors[:, :inside] - vectors[:, :inside] * values[:inside]).max()
            if error < 1e-12 * high and error > before / 2:
                break
        if columns == size or (error < 1e-12 * high and np.count_nonzero(values > low) == inside):
            return values[:k], vectors[:, :k]
        # Some were missed: search a wider space.
        columns = min(size, 2 * columns)


def _flat(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(fit: DataFrame, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Mean products of the centred vectors' projections, summed by the workers."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1], onto.shape[1]))
        for batch in batches:
            centred = (_flat(batch.column("x")) - mean) @ onto
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
            ["line", "products"])

    def add(lines: pa.Table) -> pa.Table:
        total = _flat(lines["products"].combine_chunks()).sum(axis=0)
        return pa.table({"line": lines["line"][:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "line int, products array<double>"
    lines = fit.select("x").mapInArrow(multiply, schema).groupBy("line").applyInArrow(add, schema)
    return np.array([r.products for r in lines.orderBy("line").collect()]) / fit.count()


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - sums) ** 2 of each vector; None beyond 64 bits."""
    bound = n * max(np.abs(x).max(initial=0).item(), 1) + max(map(abs, sums.tolist()))
    if x.shape[1] * bound ** 2 < 1 << 63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums.tolist())) for row in x.tolist()]
    return [e if e < 1 << 63 else None for e in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained and
    identity_error.

    ``vectors`` has vec_id and embedding; its components c count as ``floor(256 * c)``.
    ``n`` is the number of distinct vectors, which the covariance is taken over.
    ``deviation`` is the sum of squares of n times the vector minus the sum of all.
    ``whitened`` is the centred vector's part along the component, over its standard
    deviation; ``explained`` is the component's share of the variance, and
    ``identity_error`` the largest difference between the covariance of what comes
    out and the identity.

    Vectors that are NULL or empty, or have NULL or non-finite components, take no
    part, nor do vectors whose length is not the most frequent one. Repeated rows
    each get theirs. There are fewer components if the vectors span fewer
    dimensions, and none for a single distinct vector.
    """
    spark = vectors.sparkSession
    folder = fresh_folder(spark, "whitening")
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double")).cast("long"))
    rows = vectors.filter(F.size("embedding") > 0).filter(sound).select("vec_id", whole.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = (lengths.first() or [0])[0]
    rows = rows.filter(F.size("x") == size)
    fit = store_once(spark, rows.select("x").distinct(), f"{folder}/distinct")
    n = fit.count()
    sums = np.array([r[1] for r in fit.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum("col")).orderBy("pos").collect()], np.int64)
    mean = sums / max(n, 1)
    covariance = _products(fit, mean, np.eye(size)) if n else np.empty((0, 0))
    values, axes = strongest(covariance, components)
    onto = axes / np.sqrt(values)
    error = float(np.abs(_products(fit, mean, onto) - np.eye(len(values))).max()) if len(values) else 0.0
    explained = (values / np.trace(covariance)).tolist()

    @F.arrow_udf("struct<deviation long, whitened array<double>>")
    def projected(x: pa.Array) -> pa.Array:
        own = _flat(x) if len(x) else np.empty((0, size), np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(_deviations(own, n, sums), pa.int64()),
             pa.array(list((own - mean) @ onto), pa.list_(pa.float64()))], ["deviation", "whitened"])

    each = rows.select("vec_id", projected("x").alias("p")).select(
        "vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
