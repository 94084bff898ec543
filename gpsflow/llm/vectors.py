"""Embedding vectors as integers, in Spark columns and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(embeddings: DataFrame, scale: int, shift: int = 0, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, int]:
    """Rows (vec_id, x) with x = floor(``scale`` * component) + ``shift`` as BIGINT, and the number of dimensions.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out.
    A vector shorter than the longest goes on with zeros.
    """
    whole = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v")).where(
        F.col("v").isNotNull() & F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    shortest, longest = whole.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    longest = longest or 0
    filled = F.col("v") if shortest == longest else F.concat("v", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v")))
    return whole.select("vec_id", F.transform(filled, lambda c: F.floor(c * scale).cast("long") + shift).alias("x")), longest


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of lists, each of ``size`` numbers, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
