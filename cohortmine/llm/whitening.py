"""Whitening of embeddings by an eigendecomposition that grows by rank-one updates.

Each task keeps the spectrum (eigenvalues and eigenvectors) of the scatter of the vectors
it has seen.  Further vectors add centred rank-one terms, and for each term the new
eigenvalues are the roots of a secular equation; equal eigenvalues and directions that the
term does not touch are deflated, that is, left out of it.  Two spectra combine the same
way, one rank-one term per eigenvector.  The combined basis is close to the right one; a last pass
over all vectors measures their covariance in it and solves that small matrix, so the
result is exact to double precision (Rayleigh-Ritz).

A task holds one spectrum (dimensions squared) and one batch, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.session import cut_lineage

# Entries are rounded down to this fraction before anything is computed.
STEPS = 256
COMPONENTS = 4
# So many partial results at most are combined by one task, or by the driver.
FAN_IN = 64
# Eigenvalues below this share of the largest one are rounding noise.
NOISE = 1e-12
EPSILON = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) = 0, one above each pole.

    ``poles`` rise strictly and ``weights`` are positive.  Returns the roots and the matrix
    of ``poles[j] - root[i]``.  A root is sought as its distance from the nearer one of the
    two poles around it, so that no digits cancel.
    """
    ends = np.append(poles, poles[-1] + weights.sum())
    width = np.diff(ends)
    below = 1 + (weights / (poles - poles[:, None] - width[:, None] / 2)).sum(1) < 0
    upper = below.copy()
    upper[-1] = False  # the last root has no pole above it
    origin = ends[np.arange(len(poles)) + upper]
    gaps = poles - origin[:, None]
    start, stop = np.where(upper, -width, 0), np.where(upper, 0, width)
    middle = (start + stop) / 2
    low, high = np.where(below, middle, start), np.where(below, stop, middle)
    at, left = (low + high) / 2, np.tri(len(poles))
    for _ in range(100):
        away = gaps - at[:, None]
        terms = weights / away
        value = 1 + terms.sum(1)
        size = value - 2 * np.einsum("ij,ij->i", terms, left)
        settled = np.abs(value) <= 16 * EPSILON * size
        if settled.all():
            break
        slopes = terms / away
        left_slope = np.einsum("ij,ij->i", slopes, left)
        right_slope = slopes.sum(1) - left_slope
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # The two nearest poles carry nearly all curvature: solve with those alone.
        near, far = start - at, stop - at
        a = (near + far) * value - near * far * (left_slope + right_slope)
        b = near * far * value
        c = value - near * left_slope - far * right_slope
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            following = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        inside = (following > low) & (following < high)
        at = np.where(settled, at, np.where(inside, following, (low + high) / 2))
    return origin + at, away


def add_rank_one(values: np.ndarray, vectors: np.ndarray, added: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of ``vectors @ diag(values) @ vectors.T + outer(added, added)``.

    ``values`` rise; the columns of ``vectors`` are orthonormal.
    """
    z = added @ vectors
    scale = max(values[-1], float(z @ z))
    if scale == 0:
        return values, vectors
    vectors = vectors.copy()
    # Deflate equal eigenvalues: turn their vectors so that one alone meets the new term.
    same = np.flatnonzero(np.diff(values) <= 8 * EPSILON * scale)
    groups = np.split(same, np.flatnonzero(np.diff(same) > 1) + 1) if len(same) else []
    for group in groups:
        span = slice(group[0], group[-1] + 2)
        mirror = z[span].copy()
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, span] -= 2 * np.outer(vectors[:, span] @ mirror, mirror)
            z[span] = 0
            z[span.stop - 1] = length
            vectors[:, span.stop - 1] *= np.sign(added @ vectors[:, span.stop - 1]) or 1
    # Deflate directions that the new term does not touch.
    moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > 8 * EPSILON * scale)
    if len(moved):
        poles, z = values[moved], z[moved]
        roots, away = secular_roots(poles, z * z)
        # The term whose exact roots these are; it makes the new vectors orthogonal.
        spread = poles[:, None] - poles
        np.fill_diagonal(spread, 1)
        z = np.copysign(np.sqrt(np.abs(np.prod(away / spread, axis=0))), z)
        turn = z / away
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        vectors[:, moved] = vectors[:, moved] @ turn.T
        values = values.copy()
        values[moved] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, exact sums and scatter (as eigenvalues and eigenvectors) of some vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def take(self, n: int, sums: np.ndarray, terms: np.ndarray) -> None:
        """Take in ``n`` vectors whose scatter is the sum of ``outer(t, t)`` over ``terms``."""
        if self.n and n:
            gap = self.sums / self.n - sums / n
            terms = np.vstack([gap * np.sqrt(self.n * n / (self.n + n)), terms])
        for term in terms:
            self.values, self.vectors = add_rank_one(self.values, self.vectors, term)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, xs: np.ndarray) -> None:
        """Take in the rows of a matrix.

        More rows than dimensions first shrink to a triangle with the same scatter, which
        bounds the number of updates per batch.
        """
        sums = xs.sum(0)
        terms = xs - sums / len(xs)
        if len(terms) > terms.shape[1]:
            terms = np.linalg.qr(terms, mode="r")
        self.take(len(xs), sums, terms)

    def merge(self, other: "Spectrum") -> None:
        """Take in all vectors of another spectrum, one eigenvector at a time."""
        self.take(other.n, other.sums,
                  (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def pack(self) -> bytes:
        return b"".join((np.int64(self.n).tobytes(), self.sums.tobytes(), self.values.tobytes(),
                         np.ascontiguousarray(self.vectors).tobytes()))

    @classmethod
    def unpack(cls, data: bytes, size: int) -> "Spectrum":
        n, *sums = np.frombuffer(data, np.int64, size + 1)
        rest = np.frombuffer(data, float, offset=8 * (size + 1))
        return cls(int(n), np.array(sums, np.int64), rest[:size], rest[size:].reshape(size, size))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists of ``size`` whole numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def fold(table: DataFrame, column: str, start: Callable[[], object],
         step: Callable[[object, pa.Array], object], pack: Callable[[object], bytes]) -> DataFrame:
    """One packed result per task: ``step`` folds the batches of ``column`` into ``start()``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, rows = start(), 0
        for batch in batches:
            rows += batch.num_rows
            state = step(state, batch.column(column)) if batch.num_rows else state
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([pack(state)], pa.binary())], ["part"])

    return table.select(column).mapInArrow(run, "part binary")


def combine(parts: DataFrame, merge: Callable[[bytes, bytes], bytes]) -> bytes | None:
    """All results of ``fold`` merged into one; tasks merge until few are left."""
    parts = cut_lineage(parts, "spectra")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for batch in batches:
            for part in batch.column("part").to_pylist():
                merged = part if merged is None else merge(merged, part)
        if merged is not None:
            yield pa.RecordBatch.from_arrays([pa.array([merged], pa.binary())], ["part"])

    while (count := parts.count()) > FAN_IN:
        parts = cut_lineage(parts.repartition(-(-count // FAN_IN)).mapInArrow(run, "part binary"),
                            "spectra")
    merged = None
    for row in parts.collect():
        merged = bytes(row["part"]) if merged is None else merge(merged, bytes(row["part"]))
    return merged


def add_matrices(a: bytes, b: bytes) -> bytes:
    return (np.frombuffer(a) + np.frombuffer(b)).tobytes()


def covariance(points: DataFrame, size: int, n: int, project: Callable[[np.ndarray], np.ndarray]
               ) -> np.ndarray:
    """Covariance (divisor n) of ``project(x)``, which centres its input."""

    def step(total, column):
        y = project(matrix(column, size))
        return total + y.T @ y

    width = project(np.zeros((1, size))).shape[1]
    total = combine(fold(points, "x", lambda: np.zeros((width, width)), step,
                         lambda t: t.tobytes()), add_matrices)
    return np.frombuffer(total).reshape(width, width) / n


def whole_vectors(vectors: DataFrame, key: str, column: str) -> tuple[DataFrame, int]:
    """Usable vectors as ``key, x`` with whole-number entries, and their dimensions.

    Vectors that are null or empty, or hold a null, NaN or infinite entry, are left out.
    So are those of another length than the most common one (the shorter one of a tie).
    """
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select(key, column).filter(
        F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    common = (usable.groupBy(F.size(column).alias("size")).count()
              .orderBy(F.desc("count"), "size").first())
    size = common["size"] if common else 0
    x = F.transform(column, lambda v: F.floor(v.cast("double") * STEPS).cast("long"))
    return usable.filter(F.size(column) == size).select(key, x.alias("x")), size


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector on the leading ``components``.

    The fit counts each distinct vector once, so copies do not shift it.  Returns key, x
    (the entries in steps of 1/256), component (from 1, by falling eigenvalue), whitened,
    explained (the component's share of the variance), n and sums (number of distinct
    vectors and their exact sums) and identity_error, how far the whitened coordinates
    are from having the identity as covariance.  Repeated rows and rows without a key stay
    as they are; other columns are ignored.  Where a component has no variance, whitened
    is null, and with a single distinct vector explained and identity_error are too.  An
    empty table gives no rows.  See ``whole_vectors`` for the vectors that are left out.
    """
    usable, size = whole_vectors(vectors, key, column)
    points = cut_lineage(usable.select("x").distinct(), "distinct-vectors")

    def grow(spectrum, xs):
        spectrum.add(matrix(xs, size))
        return spectrum

    def merge(a, b):
        spectrum = Spectrum.unpack(a, size)
        spectrum.merge(Spectrum.unpack(b, size))
        return spectrum.pack()

    packed = combine(fold(points, "x", lambda: Spectrum.empty(size), grow, Spectrum.pack), merge)
    fit = Spectrum.unpack(packed, size) if packed else Spectrum.empty(size)
    n, sums = fit.n, fit.sums
    mean = sums / max(n, 1)
    kept = min(components, size)
    axes, scales, explained, error = np.zeros((size, kept)), np.full(kept, np.nan), [None] * kept, None
    if n > 1:
        basis, _ = np.linalg.qr(fit.vectors)
        values, turn = np.linalg.eigh(covariance(points, size, n, lambda x: (x - mean) @ basis))
        axes = (basis @ turn[:, ::-1])[:, :kept]
        leading = values[::-1][:kept]
        explained = [float(e) for e in np.maximum(leading, 0) / values.sum()]
        real = leading > NOISE * values[-1]
        scales[real] = 1 / np.sqrt(leading[real])
        used = axes[:, real] * scales[real]
        spread = covariance(points, size, n, lambda x: (x - mean) @ used)
        error = float(np.abs(spread - np.eye(spread.shape[0])).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, rows = batch.column("x"), batch.num_rows
            each = np.repeat(np.arange(rows), kept)
            white = ((matrix(xs, size) - mean) @ axes * scales).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(each)), xs.take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                pa.array(white, from_pandas=True),
                pa.array(explained * rows, pa.float64())],
                [key, "x", "component", "whitened", "explained"])

    key_type = usable.schema[key].dataType.simpleString()
    return usable.mapInArrow(
        project, f"`{key}` {key_type}, x array<long>, component int, whitened double, "
                 "explained double").select(
        "*", F.lit(n).cast("long").alias("n"),
        F.array(*[F.lit(int(s)) for s in sums]).cast("array<long>").alias("sums"),
        F.lit(error).cast("double").alias("identity_error"))


def run_whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened leading components of every embedding, with its distance from the mean.

    ``deviation`` is the exact squared distance from the mean, times n squared; it fails
    rather than overflows when that exceeds a long.
    """
    white = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    far = F.aggregate(F.zip_with("x", "sums", lambda x, s: F.col("n") * x - s), F.lit(0).cast("long"),
                      lambda total, d: total + d * d)
    return white.select("vec_id", "component", "n", far.alias("deviation"), "whitened",
                        "explained", "identity_error")
