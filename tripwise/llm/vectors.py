"""Embedding vectors as rows of whole numbers, exact in every sum and product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and no component is null, NaN or infinite."""
    ok = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ok, F.lit(False))


def scaled(vector: str, scale: int) -> Column:
    """Each component as floor(scale * component)."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.Array, width: int, dtype: type = np.int64) -> np.ndarray:
    """A column of lists of ``width`` numbers as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), width)


def list_rows(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel()))
