"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

Entries are rounded down to a grid first, so that copies of a vector count once in the fit however
often they are stored. Tasks sum up the distinct vectors, and then their products after centring;
only these sums, whose size depends on the length of a vector alone, reach the driver. It finds the
components, and sends them to all tasks for the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idharvest.llm import eigen
from idharvest.session import fresh_dir

GRID = 256  # steps in 1
COMPONENTS = 4
ROWS = 4096  # vectors that are worked on at once
LONG = 2**62


@dataclass(frozen=True)
class Whitening:
    """A fitted projection. `sums` are those of the `n` distinct grid vectors; `components` holds one unit vector in each row.

    `explained` is each component's share of the variance, and `identity_error` the largest difference
    between the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.components.T / np.sqrt(self.variances)


def grid_vectors(column: pa.Array, grid: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Usable vectors of a list column: their rows, their lengths, and all their entries on the grid, one after the other.

    A vector is usable if it has entries and all of them are finite numbers. Entries beyond 64 bits become the
    outermost 64-bit numbers.
    """
    column = column.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.fill_null(column.flatten(), np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    bad = np.bincount(row[~np.isfinite(entries)], minlength=len(lengths)) > 0
    usable = ~bad & (lengths > 0)
    with np.errstate(over="ignore"):
        steps = np.floor(entries[usable[row]] * grid)
    outside = np.abs(steps) >= 2.0**63
    on_grid = np.where(outside, 0, steps).astype(np.int64)
    on_grid[outside] = np.where(steps[outside] > 0, np.iinfo(np.int64).max, np.iinfo(np.int64).min)
    return np.flatnonzero(usable), lengths[usable], on_grid


def _fit_rows(grid: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                _, lengths, entries = grid_vectors(batch.column(0).slice(at, ROWS), grid)
                ends = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                yield pa.record_batch({"x": pa.ListArray.from_arrays(ends, entries)})

    return run


def _matrices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.column("x").slice(at, ROWS).flatten().to_numpy().reshape(-1, size)


def _sums(fit: DataFrame, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each entry, added up as upper and lower halves."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for x in _matrices(batches, size):
            n, high, low = n + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        yield pa.record_batch({"at": np.arange(size), "n": np.full(size, n), "high": high, "low": low})

    exact = lambda name: F.sum(F.col(name).cast("decimal(20,0)"))
    rows = fit.mapInArrow(run, "at bigint, n bigint, high bigint, low bigint").groupBy("at").agg(F.sum("n"), exact("high"), exact("low")).orderBy("at").collect()
    return rows[0][1], [(int(high) << 32) + int(low) for _, _, high, low in rows]


def _covariance(fit: DataFrame, size: int, n: int, view: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Covariance of `view` of the vectors, which gives centred rows of `width` entries."""
    cells = np.flatnonzero(np.triu(np.ones((width, width))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for x in _matrices(batches, size):
            centred = view(x)
            total += centred.T @ centred
        yield pa.record_batch({"cell": cells, "total": total.ravel()[cells]})

    found = fit.mapInArrow(run, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    half = np.zeros(width * width)
    half[found["cell"].to_numpy()] = found["total"].to_numpy() / n
    half = half.reshape(width, width)
    return half + np.triu(half, 1).T


def fit(vectors: DataFrame, column: str = "embedding", count: int = COMPONENTS, grid: int = GRID) -> Whitening | None:
    """Components of the distinct grid vectors in `column`; None if there are none.

    Vectors that are null, empty or hold a null or an infinite entry are passed over, and so are those that
    don't have the commonest length (of equally common ones the greatest). There are fewer than `count`
    components if the vectors vary in fewer directions.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "grid-vectors")
    vectors.select(column).mapInArrow(_fit_rows(grid), "x array<bigint>").distinct().write.parquet(path)
    rows = spark.read.schema("x array<bigint>").parquet(path)
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    n, sums = _sums(rows, size)
    mean = np.array([total / n for total in sums])
    covariance = _covariance(rows, size, n, lambda x: x - mean, size)
    variances, components = eigen.leading(covariance, count)
    varied = variances > size * eigen.EPS * np.abs(variances).max(initial=0)
    variances, components = variances[varied], components[varied]
    explained = (variances / np.trace(covariance)).tolist() if len(variances) else []
    model = Whitening(n, sums, components, variances, explained, 0.0)
    width = len(variances)
    if not width:
        return model
    error = np.abs(_covariance(rows, size, n, lambda x: model.whitened(x - mean), width) - np.eye(width)).max()
    return Whitening(n, sums, components, variances, explained, float(error))


def transform(vectors: DataFrame, model: Whitening, column: str = "embedding", grid: int = GRID) -> DataFrame:
    """(row, deviation, whitened) for every usable vector of the model's length.

    `row` is the whole input row as a struct, so no name of its columns can clash. `whitened` has an entry for each
    component. `deviation` is the exact sum of (n * x - S) ** 2 over the entries x of the grid vector, S being the
    sums of the n vectors of the fit; it is null if it has more than 38 digits.
    """
    size = len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    rows = vectors.select(F.struct("*").alias("row"), F.col(column).alias("vector"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        at, lengths, entries = grid_vectors(batch.column("vector"), grid)
        x = entries[np.repeat(lengths == size, lengths)].reshape(-1, size)
        at = at[lengths == size]
        reach = max(int(x.max(initial=0)), -int(x.min(initial=0)))
        most = max(map(abs, model.sums))
        n, sums = model.n, np.array(model.sums, object)
        if max(n * reach + most, size * reach * reach, size * reach * most) < LONG:
            sums = sums.astype(np.int64)
            centred = (n * x - sums) / n
        else:
            x = x.astype(object)
            centred = ((n * x - sums) / n).astype(float)
        squares, products, rest = (x * x).sum(1), (x * sums).sum(1), sum(s * s for s in model.sums)
        deviation = [str(n * n * int(a) - 2 * n * int(b) + rest) for a, b in zip(squares, products)]
        whitened = model.whitened(centred)
        ends = np.arange(len(at) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.record_batch({"row": batch.column("row").take(pa.array(at)), "deviation": pa.array(deviation, pa.string()), "whitened": pa.ListArray.from_arrays(ends, whitened.ravel())})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield work(batch.slice(at, ROWS))

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, deviation string, whitened array<double>")
    return out.withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))
