"""Writers and readers for the CSV files exported to external consumers."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from blotter.functions.text import quoted
from blotter.sources.delimited import (
    COMMA_SEPARATED,
    SourceFiles,
    discover_source_files,
    read_source_files,
)
from blotter.sources.parquet import observe_row_count
from blotter.vocabulary import FACT_HEADERS, FACT_TYPES, REPORT_HEADERS

# Exports preserve line breaks inside values. That makes them non-splittable, so rows per file are capped.
_LOSSLESS_DIALECT = replace(COMMA_SEPARATED, multiline=True)
ROWS_PER_FILE = 2_000_000


def write_export(
    df: DataFrame, folder: str, headers: Mapping[str, str] = FACT_HEADERS
) -> int:
    """Overwrite ``folder`` with CSV part files, each with a header, and return the number of rows written.

    All values survive a round trip, except that empty strings are read back as null.
    """
    observed_df, observation = observe_row_count(
        df.toDF(*_map_columns_to_headers(df.columns, headers))
    )
    writer = observed_df.write.mode("overwrite").options(**_LOSSLESS_DIALECT.options())
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder)
    return observation.get["rows"]


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    headers: Mapping[str, str] = FACT_HEADERS,
    null_text: str = "",
) -> DataFrame:
    """Read ``write_export`` output using the original table's schema. Empty fields and ``null_text`` become null."""
    header_names = _map_columns_to_headers(schema.names, headers)
    file_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(header_names, schema)]
    )
    reader = spark.read.options(**_LOSSLESS_DIALECT.options(), nullValue=null_text)
    return reader.csv(folder, schema=file_schema).toDF(*schema.names)


def write_report(
    report_df: DataFrame, folder: str, order_by: Sequence[Column | str]
) -> None:
    """Overwrite ``folder`` with one sorted CSV file. A single task writes it, so pass aggregates, not incidents."""
    sorted_df = report_df.repartition(1).sortWithinPartitions(*order_by)
    writer = sorted_df.toDF(
        *_map_columns_to_headers(report_df.columns, REPORT_HEADERS)
    ).write.mode("overwrite")
    writer.options(**_LOSSLESS_DIALECT.options()).option("maxRecordsPerFile", 0).csv(
        folder
    )


def read_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_report`` output, adding each row's 1-based position in the file as ``line_no``."""
    report_df = read_export(spark, folder, schema, REPORT_HEADERS)
    # The file is read as a single partition, so the generated IDs are consecutive from 0.
    return report_df.withColumn(
        "line_no", (monotonically_increasing_id() + 1).cast("int")
    )


def discover_export_files(spark: SparkSession, folder: str) -> SourceFiles:
    """Discover the ``*.csv`` entries in an export folder. A missing folder yields no files."""
    return discover_source_files(spark, folder, suffix=".csv")


def read_fact_csv_parts(
    source_files: SourceFiles, multiline: bool = False
) -> DataFrame:
    """Read exported fact files into one DataFrame, keeping only the fact columns present in at least one file.

    Values that cannot be cast to their integer type become null. For duplicate header names, the first is used.
    Set ``multiline`` if values may contain line breaks; otherwise large files are split across tasks.
    """
    raw_df = read_source_files(
        source_files,
        _LOSSLESS_DIALECT if multiline else COMMA_SEPARATED,
        FACT_HEADERS,
        only_known=True,
    )
    present_columns = [name for name in FACT_TYPES if name in raw_df.columns]
    return raw_df.selectExpr(
        *[
            f"try_cast({quoted(name)} AS {FACT_TYPES[name]}) AS {name}"
            for name in present_columns
        ]
    )


def _map_columns_to_headers(
    columns: Sequence[str], headers: Mapping[str, str]
) -> list[str]:
    header_by_column = {column: header for header, column in headers.items()}
    return [header_by_column.get(column, column) for column in columns]
