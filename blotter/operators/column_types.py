"""Type inference for string columns and column profiling for typed DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)

from blotter.functions.text import quoted, sql_text

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"
_NUMBER_TYPES = ("int", "bigint", "double")
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}
_STATS_SCHEMA = (
    "header_name string, stored_type string, value_count bigint, null_count bigint, "
    "min_number double, max_number double, min_text string, max_text string"
)


def type_counts(value: Column) -> list[Column]:
    """Return aggregates counting the non-null ``values`` and how many parse as each type. Padding is not accepted."""
    integer_value = when(value.rlike(_INTEGER_PATTERN), value.try_cast("bigint"))
    return [
        count(value).alias("values"),
        count_if(integer_value.between(-(2**31), 2**31 - 1)).alias("int"),
        count(integer_value).alias("bigint"),
        count_if(value.rlike(_DECIMAL_PATTERN)).alias("double"),
        count_if(value.rlike(_BOOLEAN_PATTERN)).alias("boolean"),
    ]


def narrowest_type() -> Column:
    """Pick the first type in ``type_counts`` that fits every value, or string if none fits or there are no values."""
    inferred_type = when(col("values") == 0, "string")
    for dtype in _TYPE_BITS:
        inferred_type = inferred_type.when(col(dtype) == col("values"), dtype)
    return inferred_type.otherwise("string")


def inferred_types(df: DataFrame) -> DataFrame:
    """Return a single row with the ``narrowest_type`` of each string column, under that column's name.

    Each value's compatible types are encoded as a bitmask, so each column needs only one small
    aggregate and each task emits a single row.
    """
    quoted_names = list(map(quoted, df.columns))
    bitmasks_df = df.selectExpr(
        *[f"bit_and({_type_bitmask_sql(name)}) AS {name}" for name in quoted_names]
    )

    def narrowest_type_sql(name: str) -> str:
        cases = " ".join(
            f"WHEN {name} & {bit} > 0 THEN '{dtype}'"
            for dtype, bit in _TYPE_BITS.items()
        )
        return f"CASE {cases} ELSE 'string' END AS {name}"

    return bitmasks_df.selectExpr(*map(narrowest_type_sql, quoted_names))


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its ``narrowest_type``, inferred in a single pass over all rows."""
    if not df.columns:
        return df
    (types,) = inferred_types(df).collect()
    column_types = zip(map(quoted, df.columns), types)
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types]
    )


def describe_columns(typed_df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Return each column's type, counts, minimum and maximum, with its label as ``header_name``.

    A column's values are never collected into a single task. Each task emits one row of partial counts
    and min/max values, and distinct values are counted across hash partitions.
    """
    # Adding zero normalizes -0.0 to 0.0.
    normalized_columns = [
        col(quoted(name)) + 0.0 if dtype == "double" else col(quoted(name))
        for name, dtype in typed_df.dtypes
    ]
    normalized_df = typed_df.select(*normalized_columns).toDF(*typed_df.columns)

    stats = array(
        *[_column_stats(name, labels[name], dtype) for name, dtype in typed_df.dtypes]
    )
    summary_df = normalized_df.agg(
        stats.cast(f"array<struct<{_STATS_SCHEMA}>>").alias("figures")
    )
    column_stats_df = summary_df.select(
        posexplode("figures").alias("place", "own")
    ).select("place", "own.*")
    distinct_counts_df = (
        _unpivot_values(normalized_df).dropna().distinct().groupBy("place").count()
    )
    return column_stats_df.join(distinct_counts_df, "place", "left").selectExpr(
        "header_name",
        "stored_type",
        "value_count",
        "null_count",
        "coalesce(count, 0) AS distinct_count",
        "min_number",
        "max_number",
        "min_text",
        "max_text",
    )


def _column_stats(name: str, label: str, dtype: str) -> Column:
    """Return an aggregate of one column's statistics as a ``_STATS_SCHEMA`` struct."""
    value = col(quoted(name))
    min_max = [F.min(value), F.max(value)]
    nulls = [lit(None)] * 2
    numeric_bounds = (
        [bound.cast("double") for bound in min_max] if dtype in _NUMBER_TYPES else nulls
    )
    string_bounds = min_max if dtype == "string" else nulls
    counts = count(value), count_if(value.isNull())
    return struct(
        lit(label), lit(dtype), *counts, *numeric_bounds, *string_bounds
    ).cast(f"struct<{_STATS_SCHEMA}>")


def _type_bitmask_sql(value: str) -> str:
    """Build SQL for a value's compatible-type bitmask (null for null). A first-character check skips most regex work."""
    int_bit, bigint_bit, double_bit, boolean_bit = _TYPE_BITS.values()
    return f"""CASE
        WHEN NOT contains('+-.0123456789tTfF', left({value}, 1)) THEN 0
        WHEN {value} RLIKE {sql_text(_INTEGER_PATTERN)} THEN CASE
            WHEN try_cast({value} AS INT) IS NOT NULL THEN {int_bit | bigint_bit | double_bit}
            WHEN try_cast({value} AS BIGINT) IS NOT NULL THEN {bigint_bit | double_bit}
            ELSE {double_bit} END
        WHEN {value} RLIKE {sql_text(_DECIMAL_PATTERN)} THEN {double_bit}
        WHEN {value} RLIKE {sql_text(_BOOLEAN_PATTERN)} THEN {boolean_bit}
        WHEN {value} IS NOT NULL THEN 0 END"""


def _unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, cast to string, with its column index as ``place``."""
    string_values = array(
        *[col(quoted(name)).cast("string") for name in df.columns]
    ).cast("array<string>")
    return df.select(posexplode(string_values).alias("place", "value"))
