"""Whitening of embeddings: uncorrelated components of equal variance.

Covariances come from squares alone. For two dimensions, the variance of their sum exceeds
the sum of their variances by twice their covariance, so it is enough to add up the squared
centred values of every dimension and of every sum of two dimensions. Vectors are whole
numbers here, so that these sums are exact at any number of rows and whatever the mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from .staging import stage

#: Entries from here on do not count as usable; their squares still add up within 38 digits.
LARGEST = 1 << 40


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the rows it was fitted on; its size depends on the dimensions only."""

    rows: int
    sums: list[int]
    #: Unit eigenvectors of the covariance, one per row, by falling eigenvalue.
    components: np.ndarray
    eigenvalues: np.ndarray
    #: Sum of all eigenvalues.
    variance: float

    @property
    def centre(self) -> list[int]:
        return [total // self.rows for total in self.sums]

    @property
    def rest(self) -> list[int]:
        """What the whole-number centre leaves of the sums, less than one per row."""
        return [total % self.rows for total in self.sums]


def whole_steps(vector: str | Column, steps: int = 64) -> Column:
    """A vector in whole steps of ``1 / steps``, rounded down.

    Null where the vector is null or holds entries that are null, not finite or too large to add exactly.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(vector, lambda entry: entry.cast("double") * steps)
    usable = F.forall(scaled, lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda entry: F.floor(entry)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, 0))


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` in a type in which ``terms`` of their squares add up exactly."""
    largest = int(np.abs(values).max(initial=0))
    return values if values.dtype.kind == "f" or 4 * largest ** 2 * terms < 1 << 63 else values.astype(object)


def pair_squares(values: np.ndarray) -> np.ndarray:
    """Sums over the rows of the squared sum of every two columns; on the diagonal, of each column alone."""
    values = _exact(values, len(values))
    found = np.zeros((values.shape[1],) * 2, dtype=values.dtype)
    for left in range(values.shape[1]):
        found[left, left] = (values[:, left] ** 2).sum()
        found[left, left + 1:] = ((values[:, left + 1:] + values[:, left, None]) ** 2).sum(axis=0)
    return found


def covariance(rows: int, sums: list, squares: dict) -> np.ndarray:
    """Covariances, divisor ``rows``, from the sums of columns and of squared columns and column pairs."""
    size = len(sums)

    def spread(total, square):
        return rows * square - total * total

    alone = [spread(sums[at], squares[at, at]) for at in range(size)]
    found = np.zeros((size, size))
    for (left, right), square in squares.items():
        twice = (2 * alone[left] if left == right
                 else spread(sums[left] + sums[right], square) - alone[left] - alone[right])
        found[left, right] = found[right, left] = twice / (2 * rows * rows)
    return found


def _squares_of(rows: DataFrame, vector_col: str, centre: list, kind: str) -> dict:
    """``pair_squares`` over all rows: each task adds up its own, and one small row per pair goes on."""
    size, shift = len(centre), np.array(centre)

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            total = total + pair_squares(_matrix(frame[vector_col]) - shift).astype(object)
        if np.ndim(total):
            left, right = np.triu_indices(size)
            yield pd.DataFrame({"left": left, "right": right, "square": [str(v) for v in total[left, right]]})

    sums = (rows.select(vector_col).mapInPandas(partial, "left int, right int, square string")
            .groupBy("left", "right").agg(F.sum(F.col("square").cast(kind)).alias("square")))
    as_number = float if kind == "double" else int
    return {(row["left"], row["right"]): as_number(row["square"]) for row in sums.toLocalIterator()}


def _column_sums(rows: DataFrame, vector_col: str) -> tuple[int, list]:
    found = (rows.select(F.posexplode(vector_col)).groupBy("pos")
             .agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("total")))
    found = sorted(found.collect())
    return (found[0]["n"], [int(row["total"]) for row in found]) if found else (0, [])


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is not null or empty and has the commonest size (the larger of equals)."""
    sized = vectors.where(F.size(vector_col) > 0)
    common = sized.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sized.where(F.size(vector_col) == (common["size"] if common else 0))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening | None:
    """Learn a whitening from whole-number vectors of one size; null without any rows.

    Components are those of the largest variance, at most ``components``. Directions in which
    the rows do not vary have no unit variance and are left out.
    """
    rows, sums = _column_sums(vectors, vector_col)
    if not rows:
        return None
    squares = _squares_of(vectors, vector_col, [total // rows for total in sums], "decimal(38,0)")
    spread = covariance(rows, [total % rows for total in sums], squares)
    values, axes = np.linalg.eigh(spread)
    order = [at for at in np.argsort(-values, kind="stable") if values[at] > values.max() * len(sums) * 1e-15]
    return Whitening(rows, sums, axes.T[order[:components]], values[order[:components]], float(np.trace(spread)))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> DataFrame:
    """Add ``whitened``, the coordinates of each vector, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, times the squared number of
    rows the model was fitted on; null beyond 38 digits. Columns of these names are replaced.
    """
    centre, rest = np.array(model.centre), np.array(model.rest)
    weights = model.components.T / np.sqrt(model.eigenvalues)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            values = _matrix(frame[vector_col]) - centre
            largest = int(np.abs(values).max(initial=0)) + 1
            fits = (largest * model.rows) ** 2 * len(centre) < 1 << 63
            scaled = (values if fits else values.astype(object)) * model.rows - rest
            frame = frame.drop(columns=["whitened", "deviation"], errors="ignore")
            yield frame.assign(whitened=list((values - rest / model.rows) @ weights),
                               deviation=[str(total) for total in (scaled ** 2).sum(axis=1)])

    kept = vectors.drop("whitened", "deviation")
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return (kept.mapInPandas(project, f"{columns}, whitened array<double>, deviation string")
            .withColumn("deviation", F.expr("try_cast(deviation as decimal(38,0))")))


def identity_error(whitened: DataFrame, vector_col: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    means = [row["mean"] for row in whitened.select(F.posexplode(vector_col)).groupBy("pos")
             .agg(F.avg("col").alias("mean")).orderBy("pos").collect()]
    squares = _squares_of(whitened, vector_col, means, "double")
    spread = covariance(whitened.count(), [0.0] * len(means), squares)
    return float(np.abs(spread - np.eye(len(means))).max(initial=0.0))


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector",
                        components: int = 32) -> DataFrame:
    """Whiten whole-number vectors by their own covariance; one row per vector and component.

    Rows whose vector is null, empty or of an unusual size take no part; ids may repeat or be
    null. Gives ``id_col``, ``component`` (from 1, by falling variance), ``n`` (rows fitted
    on), ``deviation`` (see ``whiten``), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error``. Without usable rows, or if all are equal, it is empty.
    """
    kept = stage(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
                 .where("vector is not null"), "whole-vectors")
    kept = usable_vectors(kept, "vector")
    model = fit_whitening(kept, "vector", components)
    if model is None or not len(model.eigenvalues):
        return (kept.select(F.col("id").alias(id_col), F.lit(0).alias("component"), F.lit(0).cast("bigint").alias("n"),
                            F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(0.0).alias("whitened"),
                            F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error")).where("false"))
    found = stage(whiten(kept, model, "vector").select("id", "deviation", "whitened"), "whitened-vectors")
    shares = F.array([F.lit(float(value / model.variance)) for value in model.eigenvalues])
    return (found.select(F.col("id").alias(id_col), "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(identity_error(found)).alias("identity_error")))
