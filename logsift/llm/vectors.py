"""Shared steps of the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def equally_long(rows: DataFrame, vector: str) -> DataFrame:
    """The rows with zeros behind shorter vectors, which changes no cosine between vectors of one length."""
    size = rows.agg(F.max(F.size(vector))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("float"), F.lit(size) - F.size(vector))
    return rows.withColumn(vector, F.when(F.size(vector) < size, F.concat(vector, zeros)).otherwise(F.col(vector)))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long vectors as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    # The largest component goes first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, added up in the same order everywhere."""
    return np.clip(np.einsum("ij,ij->i", unit(a), unit(b)), -1.0, 1.0)
