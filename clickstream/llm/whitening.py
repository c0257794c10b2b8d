"""Whitening of embeddings, with principal components found by spectrum slicing.

Whitened vectors have uncorrelated components of variance one, so that distances no longer
follow the few directions in which embeddings differ most.

1. Spark adds up the vectors, then the products of their deviations from the mean.  Each
   task hands on one matrix, whatever the number of vectors.
2. The covariance matrix, whose size depends on the vectors' length alone, is solved where
   the result is needed.  By Sylvester's law of inertia, the signs in the LDL' factors of
   ``covariance - shift`` tell how many eigenvalues lie above the shift.  Halving an interval
   by these counts isolates the k-th largest eigenvalue; Rayleigh quotient iteration then
   converges cubically to it, and two more counts certify that it is the k-th.
3. Spark projects each vector on the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of the largest variance below which a direction counts as one without variance.
NO_VARIANCE = 1e-12
_PIVOT = (1 + 17 ** 0.5) / 8  # keeps the growth of entries smallest


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its LDL' factors.

    Pivots are chosen from the whole rest of the matrix and may be blocks of two, which
    always hold one positive and one negative eigenvalue.
    """
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        best = int(diagonal.argmax())
        beside = np.abs(np.triu(rest, 1))
        row, column = np.unravel_index(int(beside.argmax()), beside.shape)
        if diagonal[best] >= _PIVOT * beside[row, column]:
            if diagonal[best] == 0:
                break  # only zeros are left: these eigenvalues equal the shift
            pivot = [best]
            positive += int(rest[best, best] > 0)
        else:
            pivot = [int(row), int(column)]
            positive += 1
        others = np.delete(np.arange(len(rest)), pivot)
        below = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - below @ np.linalg.solve(rest[np.ix_(pivot, pivot)], below.T)
    return positive


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Fewer are returned if the others are zero.  Eigenvectors of equal eigenvalues are
    any orthogonal ones.
    """
    scale = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0  # no eigenvalue is larger
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    rng = np.random.default_rng(0)
    close = 1e-13 * scale
    while len(values) < min(count, eigenvalues_above(matrix, NO_VARIANCE * scale)):
        number = len(values)
        low, high = 0.0, scale * (1 + 1e-9)  # more than ``number`` eigenvalues exceed low, ``number`` at most exceed high
        width = 2.0 ** -6
        while True:
            # Halve until the eigenvalue is alone in the interval, or the interval as narrow as rounding allows.
            while high - low > close and (high - low > width * high or eigenvalues_above(matrix, low) > number + 1):
                middle = (low + high) / 2
                low, high = (middle, high) if eigenvalues_above(matrix, middle) > number else (low, middle)
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, rng)
            margin = max(close, 1e-12 * value)
            if eigenvalues_above(matrix, value - margin) > number >= eigenvalues_above(matrix, value + margin):
                break
            if high - low <= close:
                raise ArithmeticError(f"eigenvalue {number + 1} can't be told from its neighbours")
            width /= 64  # the iteration ran to a neighbour: start it closer
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, which is orthogonal to those found."""
    def orthogonal(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    vector, before = orthogonal(rng.standard_normal(len(matrix))), np.inf
    for step in range(30):
        try:
            vector = orthogonal(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += np.spacing(abs(shift)) * 4
            continue
        if step == 0:
            continue  # one more step with the first shift turns the vector towards the nearest eigenvalue
        shift = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - shift * vector))
        if error >= before / 2:
            break
        before = error
    return shift, vector


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _add_up(vectors: DataFrame, mean: np.ndarray | None, project: np.ndarray | None = None) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum, or the sum of products of their deviations from ``mean``.

    With ``project``, deviations are first multiplied by that matrix.
    """
    whole = mean is None and dict(vectors.dtypes)["vector"] == "array<bigint>"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            part = _matrix(batch.column(0))
            number += len(part)
            if mean is not None:
                part = part - mean if project is None else (part - mean) @ project
            total = total + (part.sum(axis=0) if mean is None else part.T @ part)
        if number:
            rows = np.atleast_2d(total)
            yield pa.RecordBatch.from_pydict({"number": [number] * len(rows), "row": list(range(len(rows))),
                                              "total": list(rows)}, pa.schema([("number", pa.int64()), ("row", pa.int32()), ("total", pa.list_(kind))]))

    kind = pa.int64() if whole else pa.float64()
    shares = vectors.select("vector").mapInArrow(task, f"number long, row int, total array<{'long' if whole else 'double'}>")
    rows = (shares.select("number", "row", F.posexplode("total")).groupBy("row", "pos")
            .agg(F.sum("number").alias("number"), F.sum("col").alias("total")).toArrow().sort_by([("row", "ascending"), ("pos", "ascending")]))
    if not rows.num_rows:
        return 0, np.zeros(0)
    totals = rows["total"].to_numpy()
    return rows["number"][0].as_py(), totals if mean is None else totals.reshape(rows["row"][-1].as_py() + 1, -1)


@dataclass
class Whitening:
    """What whitens a vector: ``(vector - total / number) @ components / sqrt(variances)``."""

    number: int
    total: np.ndarray  # sum of all vectors fitted on
    variances: np.ndarray
    components: np.ndarray  # as columns
    spread: float  # variance in all directions together

    @property
    def mean(self) -> np.ndarray:
        return self.total / max(self.number, 1)

    @property
    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    def transform(self, vector: Column) -> Column:
        """The whitened vector, an array of doubles with the component of the largest variance first."""
        mean, scaled = self.mean, self.scaled

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            result = (_matrix(vectors) - mean) @ scaled
            return pa.ListArray.from_arrays(np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], result.ravel())

        return whiten(vector)

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference between the covariance of the whitened ``vectors`` and the identity matrix."""
        number, products = _add_up(vectors, self.mean, self.scaled)
        return float(np.abs(products / number - np.eye(len(products))).max()) if number else 0.0


def usable_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries, and the commonest length.

    Of several lengths that are equally common, the longest counts.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    sound = table.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    usual = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size(vector) == (usual["length"] if usual else 0))


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fit on every row of ``vectors(vector)``, all of one length; see :func:`usable_vectors`.

    ``vector`` holds doubles or longs; sums of longs are exact.  Directions in which the
    vectors don't vary can't be whitened and are left out, so there may be fewer components.
    Repeated vectors each count.  An empty table gives no components.
    """
    number, total = _add_up(vectors, None)
    if not number:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    covariance = _add_up(vectors, total / number)[1] / number
    variances, found = leading_eigenvectors((covariance + covariance.T) / 2, components)
    return Whitening(number, total, variances, found, float(covariance.trace()))


def fixed_point(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """A vector as whole numbers, which any machine adds up to the same sums in any order."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + F.lit(offset).cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 8 whitened components of every sound embedding, one row each, from fixed-point vectors.

    ``deviation`` is the squared distance of ``n`` times the vector from the sum of all; it is
    null where that number is too large for a long.
    """
    table = usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    vectors = table.select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    model = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(v / model.spread)) for v in model.variances)).cast("array<double>")
    total = F.array(*(F.lit(int(s)).cast("long") for s in model.total)).cast("array<bigint>")
    apart = F.transform(F.arrays_zip("vector", total.alias("total")), lambda pair: pair["vector"] * model.number - pair["total"])
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda done, x: F.try_add(done, F.try_multiply(x, x)))
    return (vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(model.transform(F.col("vector"))).alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.number).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error(vectors)).alias("identity_error")))
