"""Whitening of embeddings by an incremental eigendecomposition.

Embeddings are scaled to whole numbers, and each distinct vector counts once.
Every task keeps the mean and the spectrum (eigenvalues and eigenvectors of the
scatter matrix) of the vectors it has seen.  One more vector is a rank-one change
of that matrix: its eigenvalues are the roots of a secular equation, after the
directions that the change doesn't touch are set aside (deflation).  The spectra of
two tasks are combined in the same way, one eigenvector after another, level by
level.  A last distributed pass projects all centred vectors on the combined
eigenvectors and solves that small problem (Rayleigh-Ritz), which takes away the
rounding of the many small steps.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.frames import map_texts, pick, written

SCALE = 256
COMPONENTS = 4
# Partial results that one task combines.
FAN_IN = 16
EPS = np.finfo(np.float64).eps
# Roots need no more: the eigenvectors are fitted to the roots found, whatever they are.
ROOT_ERROR = 1e-12
LONG_MAX = (1 << 63) - 1
# Digits of the widest whole numbers that Spark has.
WIDEST = 10 ** 38


# --- rank-one changes ----------------------------------------------------------

def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0`` for rising poles.

    One root lies after each pole.  It is returned as the place of its nearest
    pole and its distance from there, so that close roots keep their digits.
    """
    size = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (ends - poles) / 2
    gaps = poles[None, :] - poles[:, None]
    at_middle = 1 + (weights / (gaps - middle[:, None])).sum(axis=1)
    # A root in the second half of its interval is measured from the next pole.
    near = np.arange(size) + ((at_middle < 0) & (np.arange(size) < size - 1))
    own = near == np.arange(size)
    gaps = gaps[near]
    low = np.where(own, np.where(at_middle < 0, middle, 0), -middle)
    high = np.where(own, np.where(at_middle < 0, 2 * middle, middle), 0)
    left = np.tri(size)
    before = poles - poles[near]
    after = np.append(poles[1:], np.inf) - poles[near]
    last = np.arange(size) == size - 1
    x = (low + high) / 2
    with np.errstate(all="ignore"):
        for _ in range(100):
            inverse = 1 / (gaps - x[:, None])
            lefts = (inverse * left) @ weights
            rights = inverse @ weights - lefts
            value = 1 + lefts + rights
            done = (np.abs(value) <= ROOT_ERROR * (1 + rights - lefts)) | (high - low <= 2 * EPS * np.abs(x))
            if done.all():
                break
            below = value < 0
            low, high = np.where(below, x, low), np.where(below, high, x)
            # The poles on each side act like a single one with their value and slope:
            # rest + s / (a - step) + r / (b - step) = 0.
            inverse *= inverse
            left_slopes = (inverse * left) @ weights
            a, b = before - x, np.where(last, 1, after - x)
            s, r = left_slopes * a * a, np.where(last, 0, (inverse @ weights - left_slopes) * b * b)
            rest = value - s / a - r / b
            total = rest * (a + b) + s + r
            product = rest * a * b + s * b + r * a
            root = np.sqrt(total * total - 4 * rest * product)
            step = np.where(last, a + s / rest,
                            np.where(total > 0, 2 * product / (total + root), (total - root) / (2 * rest)))
            moved = x + step
            x = np.where(done, x, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return near, x


def rank_one_update(values: np.ndarray, axes: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``axes @ diag(values) @ axes.T + outer(vector, vector)``.

    Eigenvalues rise.  Directions that the vector doesn't touch, and all but one
    of those with equal eigenvalues, keep theirs.
    """
    along = vector @ axes
    length = along @ along
    if not length > 0:
        return values, axes
    scale = max(values[-1], length)
    close = values[1:] - values[:-1] <= 8 * EPS * scale
    if close.any():
        axes = axes.copy()
        bounds = np.flatnonzero(np.concatenate([[True], ~close, [True]]))
        for start, end in zip(bounds[:-1], bounds[1:]):
            part = along[start:end].copy()
            size = np.sqrt(part @ part)
            if end - start > 1 and size > 0:
                # A reflection turns the equal directions until one holds the vector's share.
                part[-1] += np.copysign(size, part[-1])
                part /= np.sqrt(part @ part)
                axes[:, start:end] -= 2 * np.outer(axes[:, start:end] @ part, part)
                along[start:end] -= 2 * part * (part @ along[start:end])
                along[start:end - 1] = 0
    touched = np.flatnonzero(along * along > (8 * EPS) ** 2 * length)
    poles, share = values[touched], along[touched]
    near, offsets = _secular_roots(poles, share * share)
    # Distance of each pole from each root, and the shares that fit these roots exactly.
    apart = poles[None, :] - poles[near][:, None] - offsets[:, None]
    between = poles[None, :] - poles[:, None]
    np.fill_diagonal(between, 1)
    fitted = np.abs(apart / np.where(np.eye(len(poles), dtype=bool), 1, between.T)).prod(axis=0)
    turn = np.copysign(np.sqrt(fitted), share) / apart
    turn /= np.sqrt((turn * turn).sum(axis=1, keepdims=True))
    values, turned = values.copy(), axes.copy()
    values[touched] = poles[near] + offsets
    turned[:, touched] = axes[:, touched] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], turned[:, order]


class Spectrum:
    """Count, mean, and spectrum of the scatter matrix of some vectors."""

    def __init__(self, size: int):
        self.count, self.mean = 0, np.zeros(size)
        self.values, self.axes = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        away = vector - self.mean
        self.count += 1
        self.mean = self.mean + away / self.count
        self._change(away * np.sqrt((self.count - 1) / self.count))

    def _change(self, vector: np.ndarray) -> None:
        self.values, self.axes = rank_one_update(self.values, self.axes, vector)

    def combine(self, other: Spectrum) -> Spectrum:
        """This spectrum with the vectors of another one added."""
        if other.count > self.count:
            return other.combine(self)
        if other.count:
            count = self.count + other.count
            away = other.mean - self.mean
            self._change(away * np.sqrt(self.count / count * other.count))
            for value, axis in zip(other.values, other.axes.T):
                if value > 0:
                    self._change(axis * np.sqrt(value))
            self.mean = self.mean + away * (other.count / count)
            self.count = count
        return self


# --- distributed passes -------------------------------------------------------------

def _combined(vectors: DataFrame, step: str, start: Callable[[], object],
              add: Callable[[object, pa.Array], object], combine: Callable[[object, object], object]):
    """Fold the vectors of each task, then combine the results level by level.

    A result has a size that the vectors' length bounds, and at most ``FAN_IN`` of
    them reach one task or the driver.
    """
    def fold(batches):
        state = start()
        for batch in batches:
            state = add(state, batch.column(0))
        yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(state)]},
                                         pa.schema([("state", pa.binary())]))

    def merge(part: pa.Table) -> pa.Table:
        return pa.table({"part": part["part"][:1], "state": pa.array([together(part["state"])], pa.binary())})

    def together(states) -> bytes:
        states = [pickle.loads(state) for state in states.to_pylist()]
        total = states[0]
        for state in states[1:]:
            total = combine(total, state)
        return pickle.dumps(total)

    parts = written(vectors.mapInArrow(fold, "state binary")
                    .select(F.spark_partition_id().cast("long").alias("part"), "state"), step)
    while parts.count() > FAN_IN:
        parts = written(parts.withColumn("part", F.floor(F.col("part") / FAN_IN))
                        .groupBy("part").applyInArrow(merge, parts.schema), step)
    states = pa.array([row["state"] for row in parts.orderBy("part").collect()], pa.binary())
    return pickle.loads(together(states)) if len(states) else start()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of whole numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _deviations(vectors: np.ndarray, count: int, sums: list[int]) -> pa.Array:
    """The exact sum of ``(count * x - sums) ** 2`` for each vector."""
    widest = count * float(np.abs(vectors).max(initial=0)) + max(map(abs, sums))
    if widest ** 2 * len(sums) < LONG_MAX / 2:
        away = count * vectors - np.array(sums, np.int64)
        return pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
    away = count * vectors.astype(object) - np.array(sums, object)
    totals = [int(total) for total in (away * away).sum(axis=1)]
    return pa.array([total if total < WIDEST else None for total in totals], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable row on the first ``components`` whitened directions.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``:
    the place on a direction divided by the spread along it, the direction's share of
    the variance, the number of distinct vectors, ``n**2`` times the squared distance
    from their mean (exact; NULL beyond 38 digits), and how far the whitened vectors'
    measured covariance is from the identity.

    Rows whose vector is null or holds null or non-finite entries are left out, as are
    vectors of another length than most usable ones have.  Repeated vectors count once
    in the fit, and each of their rows is returned, with its id even where that is null
    or repeated.  Directions without variance (beyond rounding) can't be whitened and are not
    returned: an empty table, or copies of a single vector, give no rows.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = (pick(vectors, vec_id=id_col, vector=vector_col).where(finite)
            .select("vec_id", F.transform("vector", lambda c: F.floor(c.cast("double") * scale)).alias("x")))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    if not size:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == size)
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    totals = (distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place")
              .agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
              .orderBy("place").collect())
    count, sums = totals[0]["n"], [int(row["total"]) for row in totals]
    mean = np.array([total / count for total in sums])

    def grow(spectrum: Spectrum, column: pa.Array) -> Spectrum:
        for vector in _matrix(column, size):
            spectrum.add(vector.astype(np.float64))
        return spectrum

    def products(axes: np.ndarray):
        """Adds up the products of the centred vectors' places along ``axes``."""
        def add(total: np.ndarray, column: pa.Array) -> np.ndarray:
            places = (_matrix(column, size) - mean) @ axes
            return total + places.T @ places
        return add

    rough = _combined(distinct, "spectra", lambda: Spectrum(size), grow, Spectrum.combine)
    basis = np.linalg.qr(rough.axes)[0]
    scatter = _combined(distinct, "ritz-products", lambda: np.zeros((size, size)),
                        products(basis), np.add)
    values, turn = np.linalg.eigh(scatter / count)
    order = np.argsort(-values)[:components]
    order = order[values[order] > size * EPS * values.max(initial=0)]
    if not len(order):
        return spark.createDataFrame([], schema)
    axes = basis @ turn[:, order] / np.sqrt(values[order])
    explained = values[order] / np.trace(scatter) * count
    kept = len(order)
    covariance = _combined(distinct, "whitened-products", lambda: np.zeros((kept, kept)),
                           products(axes), np.add) / count
    error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batch):
        found = _matrix(batch.column(1), size)
        numbers = np.repeat(np.arange(len(found)), kept)
        yield {"vec_id": batch.column(0).take(pa.array(numbers)),
               "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(found)),
               "n": np.full(len(numbers), count),
               "deviation": _deviations(found, count, sums).take(pa.array(numbers)),
               "whitened": ((found - mean) @ axes).ravel(),
               "explained": np.tile(explained, len(found)),
               "identity_error": np.full(len(numbers), error)}

    return map_texts(rows, schema, project)
