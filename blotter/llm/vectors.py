"""Input validation for vector tables, and conversion between Arrow list arrays and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull

from blotter.operators.frames import (
    get_first_row_per_key,
    require_columns,
    add_missing_columns,
)


def select_finite_vectors(
    df: DataFrame, *extra_cols: str, required: Column | bool = True
) -> DataFrame:
    """Return ``(vec_id, vector, *extra_cols)`` for rows with a non-null id and an all-finite ``embedding``.

    ``required`` is an additional filter on ``vector``. The remaining rows are deduplicated by id, keeping the lowest.
    Missing extra columns are null. Floats are preserved, as they take half the space; other types are cast to double.
    """
    require_columns(df, ["vec_id", "embedding"])
    df = df.toDF(
        *[
            name if name in ("vec_id", "embedding", *extra_cols) else "_"
            for name in df.columns
        ]
    )
    vector_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    df = add_missing_columns(df.drop("_"), dict.fromkeys(extra_cols, "string"))
    vectors_df = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast(vector_type).alias("vector"),
        *extra_cols
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return get_first_row_per_key(
        vectors_df.filter(isnotnull("vec_id") & is_finite & required),
        ["vec_id"],
        ["vector", *extra_cols],
    )


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of ``lists_to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
