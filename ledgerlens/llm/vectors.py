"""Vectors of one column as matrices, also where their lengths differ."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def longest(rows: DataFrame, column: str) -> int:
    """The length of the longest vector; 0 without any."""
    return rows.agg(F.max(F.size(column))).first()[0] or 0


def padded(vector: Column, width: int) -> Column:
    """The vector with zeros up to ``width`` behind it; they change no inner product and no cosine."""
    zero = F.transform(F.slice(vector, 1, 1), lambda x: x - x)  # of the vector's own type
    return F.when(F.size(vector) < width, F.concat(vector, F.flatten(F.array_repeat(zero, F.lit(width) - F.size(vector))))).otherwise(vector)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, which have one length, as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
