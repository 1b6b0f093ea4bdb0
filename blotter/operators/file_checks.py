"""Pre-load checks for landing files.

The input has one row per line: ``file_name``, ``line`` and a ``line_no`` that orders a file's lines.
Lines are aggregated map-side, so a whole file is never collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    get,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from blotter.functions.fields import (
    BYTE_ORDER_MARK,
    field_value,
    parse_header,
    is_blank,
    split_fields,
)
from blotter.functions.ratios import total
from blotter.operators.column_types import narrowest_type, type_counts
from blotter.operators.frames import join_skewed_aggregate
from blotter.scratch import materialize
from blotter.vocabulary import INCIDENT_HEADERS


def _get_first_lines(lines_df: DataFrame, *keys: Column) -> DataFrame:
    """Group by file and ``keys``, returning the ``first`` line with its number and the count of ``lines``."""
    grouped_df = lines_df.groupBy(col("file_name").alias("file"), *keys).agg(
        # collect_set makes Spark use hash aggregation instead of sorting every line.
        get(collect_set("file_name"), 0).alias("file_name"),
        F.min(struct("line_no", "line")).alias("first"),
        count("*").alias("lines"),
    )
    return grouped_df.drop("file")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line, if any, as ``file_name``, ``header_no`` and ``header``."""
    first_lines_df = _get_first_lines(lines_df.filter(~is_blank(col("line"))))
    return first_lines_df.selectExpr(
        "file_name", "first.line_no AS header_no", "first.line AS header"
    )


def explode_header_columns(headers_df: DataFrame) -> DataFrame:
    """Explode ``extract_file_headers`` output to one row per field, with ``column_no`` and cleaned ``header_name``."""
    fields_df = headers_df.select("file_name", posexplode(parse_header(col("header"))))
    return fields_df.select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        col("col").alias("header_name"),
    )


def audit_files(
    lines_df: DataFrame, expected_headers: Sequence[str] = tuple(INCIDENT_HEADERS)
) -> DataFrame:
    """Report each file's byte order mark, missing and unknown headers, and blank, short and long lines after the header.

    A file with only blank lines has no header, so all expected headers are missing and all counts are zero.
    """
    line = col("line")
    field_count = when(is_blank(line), 0).otherwise(size(split_fields(line)))
    # Group blank lines individually: only those after the header count, and its position is not known yet.
    line_groups_df = _get_first_lines(
        lines_df,
        field_count.alias("width"),
        when(is_blank(line), col("line_no")).alias("blank_no"),
    )

    def count_lines_where(condition: Column) -> Column:
        return total(when(condition, col("lines")))

    # One pass is enough: the header is the earliest non-blank line of any group and is subtracted from the data line count.
    field_count = col("width")
    header_names = col("names")
    expected_names = lit(list(expected_headers))
    files_df = line_groups_df.groupBy("file_name").agg(
        F.min(when(field_count > 0, col("first"))).alias("header"),
        greatest(count_lines_where(field_count > 0) - 1, lit(0)).alias("data_lines"),
    )
    files_df = files_df.withColumn(
        "names", coalesce(parse_header(col("header.line")), array())
    )
    return (
        join_skewed_aggregate(line_groups_df, files_df, ["file_name"])
        .groupBy(*files_df.columns)
        .agg(
            count_lines_where(
                (field_count == 0) & (col("first") > col("header"))
            ).alias("blank_lines"),
            count_lines_where(
                (field_count > 0) & (field_count < size(header_names))
            ).alias("short_lines"),
            count_lines_where(field_count > size(header_names)).alias("long_lines"),
        )
        .select(
            "file_name",
            coalesce(col("header.line").startswith(BYTE_ORDER_MARK), lit(False)).alias(
                "has_bom"
            ),
            array_join(array_except(expected_names, header_names), ",").alias(
                "missing_headers"
            ),
            array_join(
                F.filter(
                    header_names, lambda name: ~array_contains(expected_names, name)
                ),
                ",",
            ).alias("unknown_headers"),
            "blank_lines",
            "data_lines",
            "short_lines",
            "long_lines",
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double, boolean or string) for each column of each file.

    Compare ``integer_count`` with ``value_count`` to find numeric columns inferred as string due to a few malformed values.
    """
    headers_df = materialize(extract_file_headers(lines_df), "headers")
    line, value = col("line"), col("value")
    values_df = (
        lines_df.join(headers_df.select("file_name", "header_no"), "file_name")
        .filter((col("line_no") > col("header_no")) & ~is_blank(line))
        .select("file_name", posexplode(split_fields(line)))
        .select(
            "file_name",
            (col("pos") + 1).alias("column_no"),
            field_value(col("col")).alias("value"),
        )
    )
    type_counts_df = values_df.groupBy("file_name", "column_no").agg(
        *type_counts(value)
    )
    return (
        explode_header_columns(headers_df)
        .join(type_counts_df, ["file_name", "column_no"], "left")
        .fillna(0)
        .select(
            "file_name",
            "column_no",
            "header_name",
            col("values").alias("value_count"),
            col("bigint").alias("integer_count"),
            narrowest_type().alias("inferred_type"),
        )
    )
