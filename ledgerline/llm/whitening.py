"""Whitening of vectors by the leading principal components of their covariance.

Sums and products over all vectors are whole numbers and therefore exact, in whatever
order Spark adds them up. Only the covariance, as large as the vectors are long,
reaches the driver. Its leading eigenvalues are found by slicing the spectrum: the factors
L D Lᵀ of the covariance less a shift have as many positive pivots as there are
eigenvalues above the shift. Halving an interval by such counts isolates an eigenvalue, a Rayleigh
quotient iteration finds it with its vector, and two more counts confirm its number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import staged, unused

#: Pivots of this share of a column's largest entry or more are taken as they are (Bunch and Kaufman).
SHARE = (1 + math.sqrt(17)) / 8
#: Rows whose products are added up at a time.
ROWS = 1 << 12
EXACT = 2.0 ** 53


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of L D Lᵀ."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while (n := len(rest)) > 0:
        size, chosen = 1, 0
        column = np.abs(rest[1:, 0])
        if n > 1 and abs(rest[0, 0]) < SHARE * column.max():
            r = int(column.argmax()) + 1
            other = np.abs(rest[r])
            other[r] = 0
            if abs(rest[0, 0]) * other.max() < SHARE * column.max() ** 2:
                size, chosen = (1, r) if abs(rest[r, r]) >= SHARE * other.max() else (2, r)
        order = [chosen, *(k for k in range(n) if k != chosen)] if size == 1 else [0, chosen, *(k for k in range(1, n) if k != chosen)]
        if chosen:
            rest = rest[np.ix_(order, order)]
        pivot, below = rest[:size, :size], rest[size:, :size]
        if size == 2:
            positive += 1  # such a block has one eigenvalue of each sign
            rest = rest[2:, 2:] - below @ np.linalg.solve(pivot, below.T)
        else:
            positive += bool(pivot[0, 0] > 0)
            rest = rest[1:, 1:] - (below @ below.T / pivot[0, 0] if pivot[0, 0] else 0)
    return positive


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance and their unit vectors, as rows.

    The largest entry of each vector is positive. Eigenvalues that agree to the last
    digits share an interval; their vectors are at right angles to each other. Eigenvalues that can't be
    told from zero have null vectors.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    least = 8 * size * np.finfo(float).eps * scale
    values, vectors = np.zeros(min(count, size)), np.zeros((min(count, size), size))
    for k in range(len(values)):
        low, high = least, scale + least
        if above(matrix, low) <= k:
            break
        while True:
            # One count says how many lie above the interval, one how many above its lower end.
            while high - low > least and not (above(matrix, low) == k + 1 and above(matrix, high) == k):
                middle = (low + high) / 2
                low, high = (middle, high) if above(matrix, middle) > k else (low, middle)
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors[:k])
            if low - least <= value <= high + least and above(matrix, value + least) <= k < above(matrix, value - least):
                break
            if high - low <= least:
                raise ArithmeticError(f"eigenvalue {k + 1} can't be confirmed")
            middle = (low + high) / 2
            low, high = (middle, high) if above(matrix, middle) > k else (low, middle)
        values[k], vectors[k] = value, vector * np.sign(vector[np.abs(vector).argmax()])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to the vectors ``found``."""
    def unit(v: np.ndarray) -> np.ndarray:
        v = v / np.abs(v).max()
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    size, tiny = len(matrix), 4 * np.finfo(float).eps * np.abs(matrix).max()
    vector = unit(np.random.default_rng(size).standard_normal(size))
    for step in range(60):
        try:
            vector = unit(np.linalg.solve(matrix - shift * np.eye(size), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = unit(np.linalg.solve(matrix - (shift + tiny) * np.eye(size), vector))
        value = float(vector @ matrix @ vector)
        if step > 1 and abs(value - shift) <= np.finfo(float).eps * abs(value):
            break
        if step:  # the first two steps stay at the interval's middle, to settle on its own vector
            shift = value
    return value, vector


@dataclass(frozen=True)
class Whitening:
    """What turns whole vectors into whitened ones: number and sums of the fitted vectors, variances and components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float
    error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened values of rows of whole numbers; NaN for components without variance."""
        mean = [s // self.n for s in self.sums]
        rest = np.array([(s - m * self.n) / self.n for s, m in zip(self.sums, mean)])
        centred = (rows - np.array(mean, np.int64)) - rest
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.values > 0, centred @ self.vectors.T / np.sqrt(self.values), np.nan)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """The exact products of all pairs of columns, added up over the rows."""
    largest = float(np.abs(rows.astype(float)).max(initial=0))
    if largest ** 2 * len(rows) < EXACT:
        floats = rows.astype(float)
        return (floats.T @ floats).astype(np.int64).astype(object)
    whole = rows.astype(object)
    return whole.T @ whole


def fit(vectors: DataFrame, column: str, components: int = 4) -> Whitening | None:
    """Learn from each different vector of whole numbers once; none gives None.

    ``vectors`` is read several times, so it should be a table. All vectors must be equally long.
    """
    rows = staged(vectors.select(F.col(column).alias("x")).distinct(), "different-vectors")
    sums = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    if not sums:
        return None
    n, totals = sums[0].n, [int(r.s) for r in sums]
    centre = np.array([s // n for s in totals], np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(centre), len(centre)), object)
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                found = found + _products(_matrix(batch.column(0).slice(k, ROWS)) - centre)
        i, j = np.triu_indices(len(centre))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in found[i, j]])], ["i", "j", "s"])

    cells = rows.mapInArrow(products, "i bigint, j bigint, s string").groupBy("i", "j").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    rest = [s - int(c) * n for s, c in zip(totals, centre)]
    covariance = np.zeros((len(centre), len(centre)))
    for c in cells:
        covariance[c.i, c.j] = covariance[c.j, c.i] = (n * int(c.s) - rest[c.i] * rest[c.j]) / (n * n)
    values, found = leading(covariance, components)
    model = Whitening(n, totals, values, found, float(np.trace(covariance)))
    return Whitening(n, totals, values, found, model.total, _identity_error(rows, model))


def _identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 + int((model.values > 0).sum())
        found = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                white = model.project(_matrix(batch.column(0)))[:, :size - 1]
                white = np.column_stack([np.ones(len(white)), white])
                found += white.T @ white
        i, j = np.indices(found.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(found.ravel())], ["i", "j", "s"])

    sums = {(r.i, r.j): r.s / model.n for r in rows.mapInArrow(moments, "i bigint, j bigint, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()}
    return max((abs(s - sums[0, i] * sums[0, j] - (i == j)) for (i, j), s in sums.items() if i and j), default=0.0)


def whole_vectors(rows: DataFrame, vector: str, factor: int, name: str) -> DataFrame:
    """``rows`` whose vector has only finite entries, with their products with ``factor``, rounded down, in the column ``name``.

    Shorter vectors are filled up with zeros to the length of the longest.
    """
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.filter(F.col(vector).isNotNull() & finite).withColumn(name, F.transform(numbers, lambda x: F.floor(x * factor)))
    longest = found.agg(F.max(F.size(name))).first()[0] or 0
    return found.withColumn(name, F.concat(F.col(name), F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest) - F.size(name))))


def whiten(rows: DataFrame, vector: str, model: Whitening, name: str = "white") -> DataFrame:
    """``rows`` with a struct column ``name``: ``deviation`` and ``values``, one for each component.

    ``deviation`` is the exact sum of (n x - S)² over a vector's entries x with sums S.
    Components without variance have null values.
    """
    sums = np.array(model.sums, object)
    reach = max(map(abs, model.sums), default=0)

    @F.arrow_udf("struct<deviation: string, values: array<double>>")
    def of(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors) if len(vectors) else np.zeros((0, len(sums)), np.int64)
        largest = model.n * int(np.abs(x).max(initial=0)) + reach
        kind = np.int64 if len(sums) * largest ** 2 < 1 << 63 else object
        deviation = ((model.n * x.astype(kind) - sums.astype(kind)) ** 2).sum(axis=1)
        values = model.project(x)
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1])
        flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
        return pa.StructArray.from_arrays([pa.array(list(map(str, deviation)), pa.string()), pa.ListArray.from_arrays(offsets, flat)], ["deviation", "values"])

    found: Column = of(F.col(vector))
    mark = unused(rows, f"{name}_raw")
    exact = F.struct(F.col(mark)["deviation"].cast("decimal(38,0)").alias("deviation"), F.col(mark)["values"].alias("values"))
    return rows.withColumn(mark, found).withColumn(name, exact).drop(mark)
