"""Generic DataFrame utilities for combining, ranking and gap filling."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lag,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from blotter.functions.text import quoted


def has_columns(df: DataFrame, names: Iterable[str]) -> bool:
    """Return whether ``df`` contains all the given columns."""
    return set(names) <= set(df.columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"Required columns are absent: {', '.join(missing_columns)}")


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any columns missing from ``df`` as nulls of the given type."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from numeric and string literals without requiring Python on the executors."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def union_parts(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_parts(*dfs[:midpoint]).unionByName(
        union_parts(*dfs[midpoint:]), allowMissingColumns=True
    )


def merge_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames into one row. Shared columns must have the same value in each input."""
    combined_df = union_parts(*dfs)
    return combined_df.agg(
        *[F.max(quoted(name)).alias(name) for name in combined_df.columns]
    )


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int | None, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, numbered from 1 in a leading ``rank`` column.

    Each task emits only its local top ``k`` rows. With ``k=None``, a single task ranks all rows,
    which is suitable for per-category totals but not for incident-level data.
    """
    top_df = df if k is None else df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key by ``order_by``, treating null as one key.

    Spark applies the per-key limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate in a way that lets Spark split hot keys across tasks.

    Skew join optimization applies only if both sides come directly from a shuffle. An aggregate on the
    join key would be joined without a new shuffle, so it is rebalanced first.
    """
    return df.join(aggregate_df.hint("rebalance"), list(keys), how)


def fill_gaps(
    df: DataFrame, keys: Sequence[str], index: str, first: int, last: int
) -> DataFrame:
    """Return one row per key and ``index`` value from ``first`` to ``last``, zero-filling the added rows.

    ``df`` must have at most one row per key and index, all within that range.
    """
    window = Window.partitionBy(*keys).orderBy(index)
    start = when(lag(index).over(window).isNull(), first).otherwise(col(index))
    stop = coalesce(lead(index).over(window) - 1, lit(last))
    exploded_df = df.withColumn("_span", sequence(start, stop)).withColumn(
        "_step", explode("_span")
    )
    is_observed = col("_step") == col(index)
    measures = [name for name in df.columns if name not in (*keys, index)]
    filled_measures = [
        when(is_observed, col(name)).otherwise(0).alias(name) for name in measures
    ]
    return exploded_df.select(*keys, col("_step").alias(index), *filled_measures)
