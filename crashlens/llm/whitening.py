"""Whitened vectors, from an eigendecomposition that grows vector by vector.

A task keeps the eigenvalues and eigenvectors of the scatter of the vectors it
has seen. Each further vector, centred on their mean, adds a matrix of rank one;
the new eigenvalues are the roots of the secular equation. The tasks' spectra are
added up in the same way, one eigenvector after the other. Rayleigh-Ritz steps
over all vectors then remove what rounding has left.

What tasks exchange has the size of one matrix, width by width, so this is meant
for vectors of up to some hundred entries.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import table

#: So many partial results are added up at a time, level by level.
FAN_IN = 16
#: Refinement ends once the whitened covariance is this near to the identity, or after so many steps.
PRECISE = 1e-10
MOST_STEPS = 6
_EPS = np.finfo(float).eps


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - x))``, one above each pole.

    Roots are kept as distances to the nearer pole, so that these differences are
    exact. A step solves the equation with two poles that has the same value and
    slopes; one that leaves the known interval is replaced by halving it.
    """
    last, own = len(poles) - 1, np.arange(len(poles))
    gaps = np.append(np.diff(poles), weights.sum())
    high = 1 + (1 / (poles - (poles + gaps / 2)[:, None])) @ weights < 0
    high[last] = False
    offsets = poles - poles[own + high][:, None]
    low_end, high_end = np.where(high, -gaps / 2, 0.0), np.where(high, 0.0, gaps / 2)
    high_end[last] = gaps[last]
    to_lower = offsets[own, own]
    to_upper = to_lower + gaps
    lower = np.tri(last + 1)
    x = (low_end + high_end) / 2
    found = np.zeros(last + 1, bool)
    with np.errstate(all="ignore"):
        for _ in range(60):
            inverse = 1 / (offsets - x[:, None])
            value = 1 + inverse @ weights
            above = value > 0
            high_end, low_end = np.where(above, x, high_end), np.where(above, low_end, x)
            inverse *= inverse
            slope = inverse @ weights
            inverse *= lower
            slope_below = inverse @ weights
            p, q = to_lower - x, to_upper - x
            a, b = (p + q) * value - p * q * slope, p * q * value
            c = value - p * slope_below - q * (slope - slope_below)
            root = np.sqrt(np.abs(a * a - 4 * b * c))
            tried = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            inside = (tried >= low_end) & (tried <= high_end) & (tried != 0)
            found |= np.abs(tried - x) <= 1e-7 * np.abs(x)  # the next step would be its square
            x = np.where(inside, tried, np.where(found, x, (low_end + high_end) / 2))
            if found.all():
                break
    return offsets - x[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising eigenvalues and the eigenvectors after ``direction`` times itself is added to the matrix."""
    z = vectors.T @ direction
    length = np.sqrt(z @ z)
    small = 8 * _EPS * max(values[-1], length**2)
    if length * length <= small:
        return values, vectors
    bounds = np.flatnonzero(np.diff(values) > small) + 1
    if len(bounds) < len(values) - 1:  # of equal eigenvalues, only one vector has to change
        vectors = vectors.copy()
        for first, end in zip(np.append(0, bounds), np.append(bounds, len(values)), strict=True):
            own = z[first:end]
            norm = np.sqrt(own @ own)
            if end - first == 1 or norm == 0:
                continue
            mirror, norm = own.copy(), np.copysign(norm, own[-1])
            mirror[-1] += norm
            mirror /= np.sqrt(mirror @ mirror)
            vectors[:, first:end] -= 2 * np.outer(vectors[:, first:end] @ mirror, mirror)
            z[first:end] = 0
            z[end - 1] = -norm
    moved = np.flatnonzero(np.abs(z) * length > small)
    poles = values[moved]
    apart = _secular_roots(poles, z[moved] ** 2)  # [root, pole]
    # The weights for which these roots are exact make the eigenvectors orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    ratios = apart / -between.T
    np.fill_diagonal(ratios, -np.diag(apart))
    weights = np.copysign(np.sqrt(np.abs(np.prod(ratios, 0))), z[moved])
    turned = (weights / apart).T
    turned /= np.sqrt((turned**2).sum(0))
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[moved] = poles - np.diag(apart)
    new_vectors[:, moved] = vectors[:, moved] @ turned
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigenvalues and eigenvectors of their scatter about it."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, vector: np.ndarray) -> None:
        off = vector - self.mean
        self.values, self.vectors = add_rank_one(self.values, self.vectors, off * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.mean = self.mean + off / self.count

    def merge(self, other: Spectrum) -> None:
        both = self.count + other.count
        off = other.mean - self.mean
        steps = [off * np.sqrt(self.count * other.count / both), *(other.vectors * np.sqrt(np.maximum(other.values, 0))).T]
        for step in steps:
            self.values, self.vectors = add_rank_one(self.values, self.vectors, step)
        self.mean = self.mean + off * (other.count / both)
        self.count = both


def _added_up(vectors: DataFrame, partial: Callable[[Iterator[np.ndarray]], object], add: Callable[[object, object], object]):
    """``partial`` of the vectors of each task, all added up; None without vectors."""

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = partial(np.stack(b["vector"]).astype(float) for b in batches if len(b))
        if found is not None:
            yield pd.DataFrame({"state": [pickle.dumps(found)]})

    def total(states):
        found = None
        for state in states:
            found = pickle.loads(state) if found is None else add(found, pickle.loads(state))
        return found

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = total(state for b in batches for state in b["state"])
        if found is not None:
            yield pd.DataFrame({"state": [pickle.dumps(found)]})

    states, tasks = vectors.mapInPandas(begin, "state binary"), vectors.rdd.getNumPartitions()
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        states = states.repartition(tasks).mapInPandas(fold, "state binary")
    return total(row["state"] for row in states.collect())


@dataclass
class Whitening:
    """How to whiten vectors: the mean and, by falling eigenvalue, the components that the vectors vary along."""

    count: int
    mean: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: str) -> Column:
        """The whitened coordinates of a vector column."""
        mean, directions = self.mean, self.directions

        @F.pandas_udf("array<double>")
        def whiten(column: pd.Series) -> pd.Series:
            if not len(column):
                return pd.Series([], dtype=object)
            return pd.Series(list((np.stack(column).astype(float) - mean) @ directions))

        return whiten(vector)


def fit_whitening(vectors: DataFrame, vector: str, components: int = 8) -> Whitening | None:
    """Learn to whiten all rows of ``vectors``: finite vectors of one width, none null.

    Components are the eigenvectors of the covariance (divisor: number of rows)
    with the largest eigenvalues. Where the vectors vary in fewer directions than
    ``components``, there are fewer; without rows the answer is None.
    """
    rows = vectors.select(F.col(vector).alias("vector"))

    def spectrum(blocks: Iterator[np.ndarray]) -> Spectrum | None:
        found = None
        for block in blocks:
            found = found or Spectrum.empty(block.shape[1])
            for x in block:
                found.add(x)
        return found

    def merged(a: Spectrum, b: Spectrum) -> Spectrum:
        a.merge(b)
        return a

    whole = _added_up(rows, spectrum, merged)
    if whole is None:
        return None
    basis, mean = whole.vectors[:, ::-1], whole.mean
    for step in range(MOST_STEPS):

        def products(blocks: Iterator[np.ndarray], basis=basis, mean=mean) -> tuple[np.ndarray, np.ndarray] | None:
            square, line = 0, 0
            for block in blocks:
                turned = (block - mean) @ basis
                square, line = square + turned.T @ turned, line + turned.sum(0)
            return None if np.isscalar(square) else (square, line)

        square, line = _added_up(rows, products, lambda a, b: (a[0] + b[0], a[1] + b[1]))
        off = line / whole.count
        covariance = square / whole.count - np.outer(off, off)
        spread = np.diag(covariance)
        used = np.flatnonzero(spread > 1e-12 * max(spread.sum(), 1e-300))[:components]
        scale = 1 / np.sqrt(spread[used])
        error = float(np.abs(covariance[np.ix_(used, used)] * np.outer(scale, scale) - np.eye(len(used))).max(initial=0))
        if step and error < PRECISE or step == MOST_STEPS - 1:
            break
        _, turn = np.linalg.eigh(covariance)
        basis, mean = np.linalg.qr(basis @ turn[:, ::-1])[0], mean + basis @ off
    total = spread.sum()
    return Whitening(whole.count, mean, basis[:, used] * scale, spread[used] / total if len(used) else spread[used], error)


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is given, has entries and holds no null or non-finite one.

    Where widths differ, only the vectors of the commonest one stay, the wider on a tie.
    """
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)
    widths = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(2)
    return whole.where(F.size(vector) == widths[0]["width"]) if len(widths) > 1 else whole


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the eight directions in which embeddings vary most, each with variance one.

    Entries are first made whole numbers, ``floor(1024 * entry) + 100000``. One row
    for each vector and component: vec_id, component, n (vectors), deviation,
    whitened, explained (the component's share of all variance) and
    identity_error. ``deviation`` is n squared times the vector's squared distance
    to the mean, exactly, or null where a long cannot hold it. Null and broken
    vectors are left out, rows with a repeated vec_id are all returned, and an
    empty table, or one where all vectors are equal, gives no rows.
    """
    given = whole_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = given.select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000).alias("x")
    )
    model = fit_whitening(rows, "x")
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], result)
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    total = F.array(*[F.lit(row["sum"]).cast("decimal(38,0)") for row in sums])
    off = F.zip_with("x", total, lambda x, s: (x * F.lit(model.count).cast("decimal(19,0)") - s).cast("decimal(19,0)"))
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda all, d: (all + d * d).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return (
        rows.select("vec_id", squares.try_cast("long").alias("deviation"), F.posexplode(model.apply("x")).alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
            F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        )
    )
