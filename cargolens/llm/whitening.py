"""Whitening of embeddings: uncorrelated components of unit variance.

The principal axes come from an incremental eigendecomposition.  Each partition holds the
spectrum (eigenvalues and eigenvectors) of the scatter of the rows it has seen.  A further
row, centred on their mean, changes that scatter by a matrix of rank one, and the new
eigenvalues are the roots of a secular equation.  Spectra of two partitions are combined by
feeding the axes of one to the other as such updates.  Rounding adds up over many updates,
so a last pass over all rows projects their exact covariance on the axes found (a
Rayleigh-Ritz step), which makes them accurate to double precision.

An update costs the cube of the vectors' length, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.sinks.files import stored

EPS = np.finfo(float).eps
# Relative error at which a root is good enough: axes stay orthogonal, and the last pass mends the rest.
ROOT_ERROR = 1e-10
# Spectra that one task combines.
FAN_IN = 16
# Entries beyond this can't be summed up exactly in batches of an Arrow transfer.
LARGEST = 1 << 48


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Where ``1 + sum(weights / (poles - x))`` is zero, as distances from the poles.

    Poles rise and weights are positive, so there is one root above each pole, below the
    next.  Row ``i`` of the result holds every pole minus root ``i``.  Roots are measured
    from the nearer pole, which keeps small distances exact.  Each step replaces the terms
    on either side of a root by a single one with equal value and slope, and solves that.
    """
    n = len(poles)
    width = np.append(np.diff(poles), weights.sum())
    middle = poles + width / 2
    left = np.append((1 + (weights / (poles - middle[:, None])).sum(1) > 0)[:-1], True)
    apart = poles - np.where(left, poles, np.append(poles[1:], 0))[:, None]  # from each root's own origin
    low, high = np.where(left, 0, -width), np.where(left, width, 0)
    below, to_high = np.tri(n), np.zeros(n)
    at = (low + high) / 2
    with np.errstate(all="ignore"):
        for _ in range(40):
            gaps = apart - at[:, None]
            values = weights / gaps
            slopes = values / gaps
            negative = np.einsum("ij,ij->i", values, below)
            positive = values.sum(1) - negative
            total = 1 + positive + negative
            found = np.abs(total) <= ROOT_ERROR * (1 + positive - negative)
            if found.all():
                break
            low, high = np.where(total < 0, at, low), np.where(total < 0, high, at)
            slope_low = np.einsum("ij,ij->i", slopes, below)
            slope_high = slopes.sum(1) - slope_low
            to_low = np.diagonal(gaps)
            to_high[:-1] = np.diagonal(gaps, 1)
            # total + slope_low * to_low * s / (to_low - s) + slope_high * to_high * s / (to_high - s) = 0
            constant = total - slope_low * to_low - slope_high * to_high
            linear = (to_low + to_high) * total - to_low * to_high * (slope_low + slope_high)
            root = np.sqrt(np.maximum(linear**2 - 4 * constant * to_low * to_high * total, 0))
            step = np.where(linear > 0, 2 * to_low * to_high * total / (linear + root), (linear - root) / (2 * constant))
            step[-1] = to_low[-1] * total[-1] / constant[-1]
            inside = (at + step > low) & (at + step < high)
            at = np.where(found, at, np.where(inside, at + step, (low + high) / 2))
    return apart - at[:, None]


@dataclass
class Spectrum:
    """Number of rows, their mean, and the eigenvalues and eigenvectors (columns) of their scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add_scatter(self, vector: np.ndarray, factor: float = 1.0) -> None:
        """Add ``factor`` times the outer product of a vector with itself."""
        z = vector @ self.axes * math.sqrt(factor)
        slack = 8 * EPS * (self.values[-1] + z @ z)
        # Deflation: of two equal eigenvalues one axis can be turned away from the vector,
        for i in np.flatnonzero(np.diff(self.values) <= slack):
            length = math.hypot(z[i], z[i + 1])
            if length:
                c, s = z[i + 1] / length, z[i] / length
                self.axes[:, i : i + 2] = self.axes[:, i : i + 2] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
        # and an axis that the vector hardly touches keeps its eigenvalue.
        moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > slack)
        if not len(moved):
            return
        poles = self.values[moved]
        gaps = secular_roots(poles, z[moved] ** 2)
        # Weights that have exactly the roots found give orthogonal axes.
        between = poles - poles[:, None]
        np.fill_diagonal(between, -1)
        ratios = gaps / between
        weights = np.sqrt(np.abs(ratios.prod(0))) * np.sign(z[moved])
        turned = weights[:, None] / gaps.T
        self.axes[:, moved] = self.axes[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
        self.values[moved] = poles - np.diagonal(gaps)
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def add_row(self, row: np.ndarray) -> None:
        self.n += 1
        apart = row - self.mean
        self.mean = self.mean + apart / self.n
        if self.n > 1:
            self.add_scatter(apart, (self.n - 1) / self.n)

    def add_spectrum(self, other: Spectrum) -> None:
        n = self.n + other.n
        apart = other.mean - self.mean
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                self.add_scatter(axis, value)
        self.add_scatter(apart, self.n * other.n / n)
        self.mean, self.n = self.mean + apart * other.n / n, n


SPECTRUM = "part long, n long, mean array<double>, values array<double>, axes array<double>"


def spectrum_row(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    row = [[part], [spectrum.n], [spectrum.mean], [spectrum.values], [spectrum.axes.ravel()]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in row], ["part", "n", "mean", "values", "axes"])


def vectors_of(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), size)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Approximate eigenvectors (columns) of the scatter of all rows in the column ``vector``."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for row in vectors_of(batch.column(0), size).astype(float):
                spectrum.add_row(row)
        if spectrum.n:
            yield spectrum_row(0, spectrum)

    def combine(group: pa.Table) -> pa.Table:
        spectra = [Spectrum(r["n"], *(np.array(r[c]) for c in ("mean", "values")), np.array(r["axes"]).reshape(size, size))
                   for r in group.to_pylist()]
        first = spectra[0]
        for other in spectra[1:]:
            first.add_spectrum(other)
        return pa.Table.from_batches([spectrum_row(0, first)])

    numbered = lambda spectra: stored(spectra.withColumn("part", F.monotonically_increasing_id()), "spectra")
    spectra = numbered(vectors.select("vector").mapInArrow(fit, SPECTRUM))
    while (left := spectra.count()) > 1:
        group = F.pmod(F.xxhash64("part"), F.lit(math.ceil(left / FAN_IN)))
        spectra = numbered(spectra.groupBy(group.alias("group")).applyInArrow(combine, SPECTRUM))
    return np.array(spectra.first()["axes"]).reshape(size, size)


def summed(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of equally long arrays, one per partition, in the column ``entries``."""
    rows = parts.select(F.posexplode("entries").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("entry")).collect()
    found = np.zeros(math.prod(shape), object)
    for row in rows:
        found[row["place"]] = row["entry"]
    return found.reshape(shape)


def whole_sums(vectors: DataFrame, size: int) -> list[int]:
    """Exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(vectors_of(batch.column(0), size).sum(0).astype(object) for batch in batches)
        if not isinstance(sums, int):
            yield pa.RecordBatch.from_arrays([pa.array([[Decimal(s) for s in sums]], pa.list_(pa.decimal128(38, 0)))], ["entries"])

    return [int(s) for s in summed(vectors.select("vector").mapInArrow(add, "entries array<decimal(38,0)>"), (size,))]


def products(rows: DataFrame, size: int, prepared) -> np.ndarray:
    """Sum over all rows of the outer product of ``prepared(vectors)`` with itself."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            vectors = prepared(batch.column(0))
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["entries"])

    return summed(rows.mapInArrow(add, "entries array<double>"), (size, size)).astype(float)


def usable(vector: Column) -> Column:
    """Neither null nor empty, and without entries that are null or too large to be summed exactly."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(x.between(-LARGEST, LARGEST), F.lit(False))), F.lit(False))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 32) -> DataFrame:
    """The first principal components of every vector of integers, each scaled to unit variance.

    Returns one row per vector and component: the id; ``component``, from 1 by falling
    variance; ``n``, the vectors that the fit takes; ``deviation``, the exact sum over the
    dimensions of ``(n * x - sum of x) ** 2`` (null beyond 38 digits); ``whitened``;
    ``explained``, the component's share of the total variance; and ``identity_error``, by
    how much the covariance of all ``whitened`` values differs from the identity matrix.

    All vectors take part in the fit, except null and empty ones and those with an entry
    that is null or beyond 2**48; these have no rows.  Vectors of different lengths are
    fitted apart.  Components without variance are left out, so equal vectors, or a single
    one, have no rows either.  Null and repeated ids are vectors of their own.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = stored(rows.where(usable(F.col("vector"))), "vectors")
    sizes = [r["size"] for r in rows.select(F.size("vector").alias("size")).distinct().orderBy("size").collect()]
    schema = "id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], schema.format(rows.schema["id"].dataType.simpleString()))
    found = [whiten_equal(rows.where(F.size("vector") == size), size, components) for size in sizes]
    return reduce(DataFrame.union, found, nothing).withColumnRenamed("id", id_col)


def whiten_equal(rows: DataFrame, size: int, components: int) -> DataFrame:
    """``whiten`` for vectors of one length."""
    n, sums = rows.count(), whole_sums(rows, size)
    whole, rest = np.array([divmod(s, n) for s in sums], object).T
    centre = whole.astype(np.int64)

    def centred(vectors: pa.Array) -> np.ndarray:
        """Rows minus their mean; the large part is taken off in whole numbers."""
        return (vectors_of(vectors, size) - centre) - (rest / n).astype(float)

    axes = np.linalg.qr(principal_axes(rows, size))[0]
    values, turned = np.linalg.eigh(products(rows.select("vector"), size, lambda vectors: centred(vectors) @ axes) / n)
    kept = np.flatnonzero(values > size * EPS * max(values[-1], 0))[::-1][:components]
    scaled = axes @ turned[:, kept] / np.sqrt(values[kept])

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        apart = n * (vectors_of(vectors, size) - centre).astype(object) - rest
        deviations = [Decimal(d) if d < 10**38 else None for d in (apart**2).sum(1)]
        whitened = pa.array(list(centred(vectors) @ scaled), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(deviations, pa.decimal128(38, 0)), whitened], ["deviation", "whitened"])

    placed = stored(rows.select("id", project("vector").alias("p")).select("id", "p.*"), "whitened")
    error = products(placed.select("whitened"), len(kept), lambda found: vectors_of(found, len(kept))) / n - np.eye(len(kept))
    explained = F.lit((values[kept] / values.sum()).tolist())
    long = placed.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select("id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(float(np.abs(error).max(initial=0))).alias("identity_error"))
