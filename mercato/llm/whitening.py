"""Whitening of embeddings: uncorrelated components of equal variance.

Raw embeddings share a common direction and have a few dominant ones, which
makes cosine distances say little.  :func:`fit` finds the mean and the leading
principal components over all vectors; :func:`whitened` projects every vector on
them and divides by the spread, so the components have covariance 1.

Spark adds up the means and the products of centred entries; only tables of one
number for each pair of dimensions reach the driver, where
:mod:`~mercato.llm.spectral` takes the covariance apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mercato.llm.spectral import EPS, leading_components


@dataclass(frozen=True)
class Whitening:
    """``sums`` per dimension over ``rows`` vectors; unit ``components`` as rows with their ``variances``, and the
    variance of all dimensions together."""

    rows: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums], dtype=float)

    @property
    def explained(self) -> np.ndarray:
        """Share of all variance in each component."""
        return self.variances / self.total_variance


def usable(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is usable and has as many entries as most (of equally common lengths, the greatest)."""
    kept = vectors.where(usable(F.col(vector_col)))
    length = F.size(vector_col)
    usual = kept.groupBy(length.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return kept.where(length == F.lit(usual["n"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as rows of floating-point numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def totals(vectors: DataFrame, vector_col: str) -> tuple[int, list]:
    """Number of vectors and the sum of each dimension, exact for whole numbers."""
    entries = vectors.select(F.posexplode(vector_col).alias("i", "v")).groupBy("i")
    found = entries.agg(F.count("*").alias("n"), F.sum("v").alias("s")).orderBy("i").collect()
    return (found[0]["n"] if found else 0), [r["s"] for r in found]


def covariance(vectors: DataFrame, vector_col: str, rows: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of all dimensions (divisor ``rows``); entries are centred before they are multiplied."""
    upper = np.triu_indices(len(mean))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
        columns = [pa.array(c.astype(np.int32)) for c in upper] + [pa.array(total[upper])]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "v"])

    parts = vectors.select(vector_col).mapInArrow(products, "i int, j int, v double")
    out = np.zeros((len(mean), len(mean)))
    for i, j, v in parts.groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v / rows
    return out


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit on all ``vectors`` (see :func:`usable_vectors`); None if there are none.

    Directions without variance are no components, so there may be fewer than asked for.
    """
    rows, sums = totals(vectors, vector_col)
    if not rows:
        return None
    spread = covariance(vectors, vector_col, rows, np.array([s / rows for s in sums], dtype=float))
    variances, found = leading_components(spread, components)
    real = variances > len(spread) * EPS * np.trace(spread)
    return Whitening(rows, sums, found[real], variances[real], float(np.trace(spread)))


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of a vector; the model's few rows travel with the plan to every task."""
    mean, weights = model.mean, model.components / np.sqrt(model.variances)[:, None]

    @pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        centred = np.stack(batch.to_list()).astype(float) - mean if len(batch) else np.zeros((0, len(mean)))
        return pd.Series(list(centred @ weights.T))

    return project(vector)


def identity_error(vectors: DataFrame, whitened_col: str) -> float:
    """How far the covariance of whitened vectors is from the identity, at most, measured on all of them."""
    rows, sums = totals(vectors, whitened_col)
    if not rows:
        return 0.0
    spread = covariance(vectors, whitened_col, rows, np.array(sums, dtype=float) / rows)
    return float(np.abs(spread - np.eye(len(spread))).max())
