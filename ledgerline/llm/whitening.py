"""Whitening embeddings: centred, uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

from ledgerline.llm.common import bound_batches
from ledgerline.llm.spectral import leading_eigenpairs

# Components with a smaller share of all variance cannot be told from rounding.
LEAST_SHARE = 1e-11


class Moments(NamedTuple):
    """Number, sums and covariance (divisor ``count``) of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """A fitted whitening: components are columns, by falling variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance."""
        return self.variances / np.trace(self.moments.covariance)


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has no null, infinite or missing entries and the length that most such vectors have."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.coalesce(finite, F.lit(False)))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (lengths["length"] if lengths else 0))


def _array(column: pa.Array) -> np.ndarray:
    """A batch of vectors as rows of 64-bit numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.int64 if values.dtype.kind == "i" else np.float64, copy=False).reshape(len(column), -1)


def _totals(rows: DataFrame, column: str, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all batches of what ``add`` makes of each; every task adds up its own batches first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = add(_array(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    sums = rows.select(column).mapInArrow(run, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])


def moments(rows: DataFrame, column: str) -> Moments:
    """Moments of the vectors in ``column``, which all have one length and no gaps.

    Vectors are centred before they are multiplied, so a mean far from zero
    costs no precision; sums of whole numbers are exact. Only sums come to the
    driver: as many numbers as a covariance matrix has.
    """
    bound_batches(rows.sparkSession)
    whole = isinstance(rows.schema[column].dataType.elementType, IntegralType)
    totals = _totals(rows, column, "bigint" if whole else "double", lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(totals):
        return Moments(0, np.empty(0), np.empty((0, 0)))
    count, sums = int(totals[-1]), totals[:-1]

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x * count - sums) / count
        return centred.T @ centred

    return Moments(count, sums, _totals(rows, column, "double", products).reshape(len(sums), -1) / count)


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Find the leading principal components of all vectors; those without variance are left out."""
    found = moments(rows, column)
    variances, vectors = leading_eigenpairs(found.covariance, components)
    real = variances > LEAST_SHARE * np.trace(found.covariance)
    return Whitening(found, variances[real], vectors[:, real])


def whiten(rows: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: each vector's place along the components, in standard deviations.

    ``rows`` are those that :func:`usable_vectors` keeps; all their columns
    stay, but for one named ``whitened``, which is replaced. Repeated rows
    count and stay as often as they occur. Equal vectors have no variance and
    get an empty array. The fitted matrix, which goes to every task, is as
    large as ``components`` vectors.
    """
    bound_batches(rows.sparkSession)
    (count, sums, _), scale = fitted.moments, fitted.components / np.sqrt(fitted.variances)
    kept = rows.drop("whitened")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                placed = ((_array(batch[column]) * count - sums) / count) @ scale
                offsets = np.arange(len(placed) + 1, dtype=np.int32) * placed.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, placed.ravel())], names=[*batch.schema.names, "whitened"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("whitened", ArrayType(DoubleType()))]))
