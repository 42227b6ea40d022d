"""Vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_point(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component ``x`` (array of int).

    Null if the vector is null or holds a null or a number that is not finite. A
    component too large for squared distances to fit into a bigint is an error.
    """
    # With n components of size m, a squared distance is at most n * (2m)^2.
    largest = F.sqrt(F.lit(2.0**63) / F.greatest(F.size(vector), F.lit(1))) / 2 - 1

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * scale
        too_large = F.raise_error(F.lit(f"component too large for whole numbers at scale {scale}"))
        return F.when(F.abs(scaled) < largest, F.floor(scaled).cast("int")).otherwise(too_large.cast("int"))

    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, whole))


def as_matrix(column: pa.Array, width: int, dtype: type = np.int64) -> np.ndarray:
    """The vectors of a list column without nulls as rows of ``width``; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    filled = np.arange(width) < sizes[:, None]
    result = np.zeros(filled.shape, dtype)
    result[filled] = column.flatten().to_numpy()
    return result
