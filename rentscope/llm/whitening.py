"""Whitening of embeddings by their leading principal components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import chunks, stored
from rentscope.llm.spectrum import leading_eigenpairs

#: Components become whole numbers: this many steps a unit, counted from this origin.
SCALE, ORIGIN = 1024, 100_000


def usable(vector: str = "embedding") -> Column:
    """Whether all entries of a vector are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers (in float64, exact below 2**53); missing last entries count as zero."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.full((len(column), width), float(ORIGIN))
    rows = np.repeat(np.arange(len(column)), sizes)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[rows, at] = np.floor(column.flatten().to_numpy().astype(float) * SCALE) + ORIGIN
    return out


@dataclass
class Components:
    """The fit: ``n`` vectors with sums ``sums``, and per component its variance and unit vector."""

    n: int
    sums: list[int]
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """Distances from the mean: exact from the whole number next to it, then the rest in double precision."""
        middle = [round(Fraction(s, self.n)) for s in self.sums]
        rest = [float(Fraction(s, self.n) - m) for s, m in zip(self.sums, middle)]
        return (whole - np.array(middle, float)) - np.array(rest)

    def whiten(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole) @ self.vectors.T / np.sqrt(self.variances)

    def deviations(self, whole: np.ndarray) -> list[int]:
        """Sums of ``(n*x - sum)**2`` over the dimensions, exact however large."""
        middle = [round(Fraction(s, self.n)) for s in self.sums]
        rest = [s - self.n * m for s, m in zip(self.sums, middle)]
        near = (whole - np.array(middle, float)).astype(np.int64)
        squares = (near * near).sum(axis=1).tolist()
        mixed = (near @ np.array(rest, np.int64)).tolist()
        fixed = sum(r * r for r in rest)
        return [self.n * (self.n * s - 2 * m) + fixed for s, m in zip(squares, mixed)]


def _summed(vectors: DataFrame, width: int, part, kind: str) -> np.ndarray:
    """The sum of ``part(rows)``, a matrix as wide as it is high at most, over all vectors.

    Every task adds up its own rows; what reaches Spark's driver is bounded by the width of the vectors.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in chunks(batches, 1 << 20):  # so few rows that their products add up without rounding
            total = total + part(_whole(batch.column(0), width)).astype("int64" if kind == "long" else float)
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "x"])

    wide = "decimal(38,0)" if kind == "long" else "double"
    sums = vectors.select("embedding").mapInArrow(add, f"i long, j long, x {kind}").groupBy("i", "j").agg(F.sum(F.col("x").cast(wide)).alias("x"))
    rows = sums.collect()
    out = np.zeros((max((r["i"] for r in rows), default=-1) + 1, max((r["j"] for r in rows), default=-1) + 1), object)
    for r in rows:
        out[r["i"], r["j"]] = int(r["x"]) if kind == "long" else r["x"]
    return out


def fit(vectors: DataFrame, components: int) -> Components | None:
    """Find the leading components of all ``vectors(embedding)``, whose entries are finite.

    The covariance is exact: products of whole numbers, taken from the mean
    rounded to whole numbers, are summed as such.  So it doesn't depend on how
    the rows are spread.  Components without variance are left out.  Entries
    must lie below a thousand in size.
    """
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    n, width = size["n"], size["width"]
    if not n or not width:
        return None
    sums = [int(s) for s in _summed(vectors, width, lambda x: x.sum(axis=0, keepdims=True), "long")[0]]
    middle = [round(Fraction(s, n)) for s in sums]

    def products(x: np.ndarray) -> np.ndarray:
        near = x - np.array(middle, float)
        return near.T @ near

    exact = _summed(vectors, width, products, "long")
    rest = np.array([s - n * m for s, m in zip(sums, middle)], object)
    top = exact * n - np.outer(rest, rest)
    covariance = np.array([[float(Fraction(v, n * n)) for v in row] for row in top])
    variances, found = leading_eigenpairs(covariance, components)
    real = variances > 1e-12 * max(np.trace(covariance), 1e-300)
    return Components(n, sums, variances[real], found[real], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, fitted on all rows.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.
    Rows whose vector is null or holds a null, NaN or infinite entry are left
    out; repeated rows count each.  Shorter vectors count as if they ended in
    zeros.  There is one row per vector and component, at most ``components``
    and no more than directions in which the vectors differ; so an empty table
    and one with equal vectors only give no rows.

    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared.  ``explained`` is the component's share of all variance.
    ``identity_error`` says how far the covariance of the whitened values,
    measured on all rows, is from the identity at most.
    """
    kept = stored(vectors.where(usable()).select("vec_id", "embedding"), "vectors")
    shape = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"
    model = fit(kept, components)
    if model is None or not len(model.variances):
        return kept.sparkSession.createDataFrame([], shape + ", identity_error double")
    width = len(model.sums)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return white.T @ white

    # The whitened values have mean zero, as the vectors were centred.
    measured = _summed(kept, width, moments, "double").astype(float) / model.n
    error = float(np.abs(measured - np.eye(len(measured))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.variances)
        explained = model.variances / model.total_variance
        for batch in chunks(batches, 1 << 22):
            x = _whole(batch.column(1), width)
            deviations = pa.array(model.deviations(x), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)),
                    deviations.take(each),
                    pa.array(model.whiten(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    return kept.mapInArrow(rows, shape).withColumn("identity_error", F.lit(error))
