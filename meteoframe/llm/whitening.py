"""Whitening of embeddings: directions of equal variance, from singular values found to full accuracy.

The rows' covariance is never formed, since squaring the data would lose half the digits. Blocks of centred rows
are reduced to triangles by QR, triangles are stacked and reduced again, and Householder reflections make the last one
bidiagonal. The differential qd algorithm with shifts (dqds) then finds every singular value to high relative accuracy,
and a twisted factorisation gives the direction that belongs to each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, written

#: Triangles that one task stacks and reduces at a time.
FAN_IN = 32
_EPS = np.finfo(np.float64).eps
#: Singular values closer than this, relative to each other, get directions that are made orthogonal one by one.
_CLOSE = 1e-3
#: Directions with less than this share of the largest standard deviation are rounding errors.
_LEAST_SPREAD = 1e-10


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and the orthogonal W, with ``matrix = U B W^T`` for some orthogonal U."""
    a, size = matrix.astype(np.float64).copy(), matrix.shape[1]
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        return v / (np.linalg.norm(v) or 1.0)

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One transform: the new q and e, and the intermediate d, none of which is negative if the shift is small enough."""
    new_q, new_e, ds = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for k in range(len(e)):
        ds[k] = d
        new_q[k] = d + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    ds[-1] = new_q[-1] = d
    return new_q, new_e, ds


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, each to high relative accuracy (dqds).

    Every transform keeps q and e non-negative, so nothing cancels. A shift near the least value speeds it up; one
    that turns out too large is taken back and made smaller.
    """
    found: list[float] = []
    stack = [(diagonal.astype(np.float64) ** 2, above.astype(np.float64) ** 2, 0.0)]
    while stack:
        q, e, total = stack.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= (4 * _EPS) ** 2 * (total + np.minimum(q[:-1], q[1:])) + np.finfo(np.float64).tiny)
            if len(small):  # the matrix falls apart
                at = small[-1] + 1
                stack.append((q[:at], e[:at - 1], total))
                q, e = q[at:], e[at:]
                continue
            if e[-1] <= _EPS ** 2 * (total + q[-1]):
                found.append(total + q[-1])
                q, e = q[:-1], e[:-1]
                continue
            # The lower value of the last two rows and columns.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            shift = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c)))
            for attempt in range(4):
                new_q, new_e, ds = _qd_step(q, e, shift)
                if ds.min() >= 0 and np.isfinite(new_q).all():
                    break
                # Where only the last d falls below zero, shift plus d lies just under the least value.
                late = ds[:-1].min() > 0 and shift + ds[-1] > 0
                shift = (shift + ds[-1]) * (1 - 2 * _EPS) if late and attempt == 0 else shift / 4 if attempt < 2 else 0.0
            q, e, total = new_q, new_e, total + shift
            if q[0] < q[-1] and e[0] > e[-1]:  # small values leave at the end, so turn the matrix around
                q, e = _reversed(q, e)
        found.extend(total + q)
    return np.sort(np.maximum(found, 0))[::-1]


def _reversed(q: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same values' q and e seen from the other end: those of the transposed, flipped bidiagonal matrix."""
    return q[::-1].copy(), e[::-1].copy()


def direction(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for a squared singular value.

    B^T B less the value is factorised from the top and from the bottom. Where the two meet with the smallest
    remainder they are joined, and the vector follows from there in both directions.
    """
    size = len(diagonal)
    main = diagonal ** 2 + np.concatenate([[0.0], above ** 2]) - value
    off = diagonal[:-1] * above
    tiny = _EPS * max(np.abs(main).max(), np.abs(off).max(initial=0.0), np.finfo(np.float64).tiny)
    down, up = main.copy(), main.copy()
    for k in range(1, size):
        down[k] -= off[k - 1] ** 2 / (down[k - 1] if abs(down[k - 1]) > tiny * _EPS else tiny)
    for k in range(size - 2, -1, -1):
        up[k] -= off[k] ** 2 / (up[k + 1] if abs(up[k + 1]) > tiny * _EPS else tiny)
    twist = int(np.argmin(np.abs(down + up - main)))
    z = np.zeros(size)
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -off[k] * z[k + 1] / (down[k] if abs(down[k]) > tiny * _EPS else tiny)
    for k in range(twist + 1, size):
        z[k] = -off[k - 1] * z[k - 1] / (up[k] if abs(up[k]) > tiny * _EPS else tiny)
    return z / np.linalg.norm(z)


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a matrix, falling, and the right singular vectors of the ``most`` first (columns)."""
    diagonal, above, right = bidiagonal(triangle)
    values = squared_singular_values(diagonal, above)
    most = int(min(most, (values > _LEAST_SPREAD ** 2 * max(values[0], np.finfo(np.float64).tiny)).sum()))
    found = np.zeros((len(diagonal), most))
    dense = np.diag(diagonal) + np.diag(above, 1)
    for k in range(most):
        z = direction(diagonal, above, values[k])
        near = found[:, [j for j in range(k) if values[j] - values[k] <= _CLOSE * values[j]]]
        if near.shape[1]:
            # Close values share a space: what earlier directions take up is removed, and the rest made exact by
            # inverse iteration within what they leave.
            rng = np.random.default_rng(k)
            if np.linalg.norm(z - near @ (near.T @ z)) < 0.1:
                z = rng.normal(size=len(z))
            shifted = dense.T @ dense - values[k] * (1 + 4 * _EPS) * np.eye(len(z))
            for _ in range(3):
                z = z - near @ (near.T @ z)
                z = np.linalg.lstsq(shifted, z / np.linalg.norm(z), rcond=_EPS / 4)[0]
                z /= np.linalg.norm(z)
            z = z - near @ (near.T @ z)
            z /= np.linalg.norm(z)
        found[:, k] = z
    return values, right @ found


def _matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as the rows of a matrix."""
    return rows.flatten().to_numpy().reshape(-1, width)


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x less the mean. Whole parts are subtracted as integers, so large values lose no digits."""
    whole, rest = np.array([s // n for s in sums], np.int64), np.array([s % n / n for s in sums])
    return (x - whole) - rest


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum of squares of n * x less the sums; NULL where a long can't hold it."""
    whole, rest = np.array([s // n for s in sums], np.int64), [s % n for s in sums]
    apart = x - whole
    if (float(np.abs(apart).max(initial=0)) + 1) * n < np.sqrt(2.0 ** 62 / max(1, x.shape[1])):
        return (((apart * n - np.array(rest, np.int64)) ** 2).sum(1)).tolist()
    exact = ((apart.astype(object) * n - np.array(rest, object)) ** 2).sum(1)
    return [int(v) if v < 2 ** 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Projects every row of ``vectors`` (vec_id, embedding) on the leading directions and divides by their spread.

    Entries become x = floor(scale * entry) + offset. Means and directions are those of the different vectors x, each
    taken once, so that copies don't count. One row per input row and component (from 1): ``n`` (different vectors),
    ``deviation`` (sum over the entries of (n*x - S)^2, S being an entry's sum over the different vectors; NULL if
    beyond a long), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (largest
    difference between the covariance of the whitened vectors and the identity).

    Rows whose vector is NULL or holds a NULL or non-finite entry are left out; repeated rows and ids stay. Shorter
    vectors are as if filled up with zeros. Directions without variance are no components, so equal vectors give no rows.
    """
    finite = F.coalesce(F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))
    usable = vectors.filter(finite)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    kind = vectors.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], result)
    limit = 2.0 ** 52  # far beyond any real entry; keeps sums within longs
    code = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("long") + offset
    padded = F.concat("embedding", F.array_repeat(F.lit(0).cast(vectors.schema["embedding"].dataType.elementType), width - F.size("embedding")))
    coded = usable.select("vec_id", F.transform(padded, code).alias("x"))
    different = written(coded.select("x").distinct(), "different-vectors")

    # Sums as decimals: exact for any number of rows. One row per entry of a vector reaches the driver.
    sums = (different.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("s"), F.count("*").alias("n"))
            .orderBy("pos").collect())
    n, sums = sums[0]["n"], [int(r["s"]) for r in sums]

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, width))
        for batch in batches:
            rows = _centred(_matrix(batch.column(0), width), n, sums)
            triangle = np.linalg.qr(np.concatenate([triangle, rows]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    def reduce_triangles(table: pa.Table) -> pa.Table:
        ordered = sorted(table.column("triangle").to_pylist())
        triangle = np.linalg.qr(np.concatenate([np.frombuffer(t).reshape(-1, width) for t in ordered]), mode="r")
        return pa.table({"triangle": pa.array([triangle.tobytes()], pa.binary())})

    triangles = written(map_batches(different, reduce_rows, "triangle binary"), "triangles")
    while (count := triangles.count()) > 1:
        group = F.pmod(F.xxhash64("triangle"), F.lit(-(-count // FAN_IN)))
        triangles = written(triangles.groupBy(group.alias("group")).applyInArrow(reduce_triangles, "triangle binary"), "triangles")
    last = np.frombuffer(triangles.first()["triangle"]).reshape(-1, width)
    values, directions = principal_directions(np.concatenate([last, np.zeros((width - len(last), width))]), components)
    found = directions.shape[1]
    spread = np.sqrt(values[:found] / n)
    explained = values[:found] / max(values.sum(), np.finfo(np.float64).tiny)

    # The check takes the whitened vectors themselves.
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((found, found + 1))
        for batch in batches:
            w = _centred(_matrix(batch.column(0), width), n, sums) @ directions / spread
            total += np.column_stack([w.T @ w, w.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    if not found:
        return vectors.sparkSession.createDataFrame([], result)
    by_place = map_batches(different, products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    totals = np.array([r["total"] for r in by_place]).reshape(found, found + 1) / n
    error = float(np.abs(totals[:, :-1] - np.outer(totals[:, -1], totals[:, -1]) - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            whitened = _centred(x, n, sums) @ directions / spread
            again = pa.array(np.repeat(np.arange(len(x)), found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(again), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(again), n, np.int64)), pa.array(_deviation(x, n, sums), pa.int64()).take(again),
                 pa.array(whitened.ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(again), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(coded, project, result)
