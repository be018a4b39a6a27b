"""Vectors of a table as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_integers(rows: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """Keep vec_id, label and ``v``, the components times ``scale``, rounded down.

    Rows go whose vector is null or empty or holds a null or an infinite component or NaN.
    """
    # NaN is greater than infinity in Spark, and a null component makes the test null
    sound = F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf")))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("int"))
    return rows.where(sound & (F.size(vector) > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", numbers.alias("v")
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as rows of a matrix; all must be ``width`` long."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) != len(column) * width or np.any(np.diff(column.offsets.to_numpy()) != width):
        raise ValueError(f"all vectors must have {width} components")
    return flat.reshape(len(column), width)
