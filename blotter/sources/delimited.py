"""Readers for delimited files whose headers vary between deliveries.

A delivery is a top-level entry of a folder: a single file or a folder of part files. An initial Spark job
extracts each file's header (its first non-blank line), and its tasks stop reading there. The folder is
then parsed positionally in a single scan and joined with the file metadata to map fields to columns.
For large folders, only the distinct headers, which determine the schema, are collected to the driver.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
)

from blotter.functions.fields import BYTE_ORDER_MARK, parse_fields, is_blank, parse_line
from blotter.functions.tasks import row_index_in_partition
from blotter.functions.text import quoted
from blotter.operators.column_types import cast_to_inferred_types
from blotter.operators.frames import get_first_row_per_key, create_literal_table
from blotter.scratch import materialize
from blotter.sources.files import HadoopFileSystem, escape_glob_path
from blotter.sources.lines import (
    count_tasks,
    get_first_row_per_partition,
    read_lines_by_split,
    split_bytes,
)
from blotter.sources.parquet import create_empty_table

# With few splits, shuffling and materializing their first lines would take longer than reading them.
_MOST_SPLITS_TO_COLLECT = 1000
# Metadata for this many files takes roughly 100 MB. Above that, use a shuffle join.
_MAX_BROADCAST_FILES = 500_000
# A file is small if this many files of its size fit in one split. Only small files are coalesced.
_SMALL_FILES_PER_SPLIT = 32
_FILE_PATH_COLUMN = "_metadata.file_path"
_LINE_SCHEMA = "path string, file_size bigint, split bigint, line string"


@dataclass(frozen=True)
class Dialect:
    """CSV dialect: the field separator and the escape character for quotes inside quoted fields.

    ``multiline`` allows line breaks inside quoted fields, but each file must then be read by a single task.
    """

    sep: str
    escape: str
    multiline: bool = False

    def options(self) -> dict[str, str | bool]:
        """Return options for Spark's CSV reader and writer, with whitespace trimming disabled for both."""
        options = {
            "header": True,
            "encoding": "UTF-8",
            "sep": self.sep,
            "quote": '"',
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        return (
            {**options, "multiLine": True, "lineSep": "\n"}
            if self.multiline
            else options
        )

    def names(self, header_line: str) -> list[str]:
        """Parse a header line into cleaned names. Unnamed fields yield an empty string."""
        return list(
            map(
                clean_header,
                parse_line(
                    header_line.replace(BYTE_ORDER_MARK, ""), self.sep, self.escape
                ),
            )
        )


SEMICOLON_SEPARATED = Dialect(sep=";", escape="\\")
COMMA_SEPARATED = Dialect(sep=",", escape='"')


@dataclass(frozen=True)
class SourceFiles:
    """Header and size metadata for the files in a folder.

    ``lines`` is a lazy scan of all their lines. ``files`` has one row per file with a header: its ``path``,
    its delivery's ``file_name``, the ``header`` and the split containing it. ``count`` and ``n_bytes`` cover
    those files; ``small_bytes`` is the size of the largest one that is small enough to be coalesced.
    """

    folder: str
    suffix: str
    sources: list[str]
    lines: DataFrame
    files: DataFrame
    headers: list[str]
    count: int
    n_bytes: int
    small_bytes: int

    def columns(self, dialect: Dialect) -> list[str]:
        """Return the distinct non-empty names across all headers."""
        return list(
            dict.fromkeys(
                name
                for header in self.headers
                for name in dialect.names(header)
                if name
            )
        )


def clean_header(name: str) -> str:
    """Strip byte order marks, surrounding whitespace and surrounding quotes from a header name."""
    return name.replace(BYTE_ORDER_MARK, "").strip().strip('"')


def column_names(
    header: Sequence[str],
    column_mapping: Mapping[str, str],
    reserved: Iterable[str] = (),
) -> list[str]:
    """Map each header field to a column name. Raise ``ValueError`` if two fields collide after cleaning.

    A field not in ``column_mapping`` keeps its cleaned name, prefixed with ``source_`` if it collides with a
    mapped or ``reserved`` column. Spark column names are case-insensitive, so among names that differ
    only by case, all but the first in code point order get a numeric suffix.
    """
    cleaned_names = [clean_header(field) for field in header]
    _require_unique_headers(cleaned_names)
    reserved_names = {name.lower() for name in (*column_mapping.values(), *reserved)}
    used_names = set(reserved_names)
    resolved_names = dict(column_mapping)
    for name in sorted(set(cleaned_names) - set(column_mapping)):
        base_name = f"source_{name}" if name.lower() in reserved_names else name
        candidates = (
            base_name if i == 1 else f"{base_name}_{i}"
            for i in range(1, len(used_names) + 2)
        )
        resolved_names[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(resolved_names[name].lower())
    return [resolved_names[name] for name in cleaned_names]


def normalize_headers(
    df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    reserved: Iterable[str] = (),
) -> DataFrame:
    """Rename the columns of ``df`` using ``column_names``."""
    return df.toDF(*column_names(df.columns, column_mapping or {}, reserved))


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    dialect: Dialect = SEMICOLON_SEPARATED,
    infer_types: bool = True,
) -> DataFrame:
    """Read all files in a folder, using cleaned headers as column names. Type inference takes an extra pass."""
    df = read_source_files(discover_source_files(spark, folder), dialect, {}).drop(
        "file_name"
    )
    return cast_to_inferred_types(df) if infer_types else df


def discover_source_files(
    spark: SparkSession,
    folder: str,
    suffix: str = "",
    paths: Sequence[str] | None = None,
) -> SourceFiles:
    """Discover the deliveries in ``folder`` whose names end in ``suffix``. A missing folder yields no files.

    If ``paths`` is given, only those files in the folder are read.
    """
    hadoop_fs = HadoopFileSystem(spark)
    folder = hadoop_fs.qualified(folder)
    source_paths = [
        escape_glob_path(path)
        for path in ([folder] * hadoop_fs.exists(folder) if paths is None else paths)
    ]
    lines_df = _filter_source_files(
        (
            read_lines_by_split(spark, source_paths)
            if source_paths
            else create_empty_table(spark, _LINE_SCHEMA)
        ),
        folder,
        suffix,
    )

    # Take the first non-blank line of every split, since a file's earlier splits may be entirely blank.
    first_lines_df = get_first_row_per_partition(_drop_blank_lines(lines_df)).select(
        "path",
        get(_split_relative_path(col("path"), folder), 0).alias("file_name"),
        "file_size",
        col("line").alias("header"),
        col("split").alias("header_split"),
    )
    build_metadata = (
        _collect_file_metadata
        if count_tasks(first_lines_df) <= _MOST_SPLITS_TO_COLLECT
        else _materialize_file_metadata
    )
    return SourceFiles(
        folder,
        suffix,
        source_paths,
        lines_df,
        *build_metadata(first_lines_df, split_bytes(spark) // _SMALL_FILES_PER_SPLIT),
    )


def read_source_files(
    source_files: SourceFiles,
    dialect: Dialect,
    column_mapping: Mapping[str, str],
    only_known: bool = False,
) -> DataFrame:
    """Read all rows as strings, aligned by header name, with the delivery's ``file_name`` as the first column.

    Blank lines and unnamed or extra fields are ignored. Empty fields, missing fields and absent columns are null.
    A duplicate name in a header raises ``ValueError``, since one of the columns would be lost. With
    ``only_known``, only the first field for each name in ``column_mapping`` is read, and duplicates are allowed.
    """
    selected_names = [
        name
        for name in source_files.columns(dialect)
        if name in column_mapping or not only_known
    ]
    layouts = [dialect.names(header) for header in source_files.headers]
    for names in () if only_known else layouts:
        _require_unique_headers([name for name in names if name])
    if not layouts:
        return source_files.files.select("file_name")

    layout_index = (array_position(lit(source_files.headers), col("header")) - 1).cast(
        "int"
    )
    files_df = source_files.files.select(
        "path", "file_name", "header_split", layout_index.alias("layout")
    )
    if source_files.count <= _MAX_BROADCAST_FILES:
        files_df = broadcast(files_df)
    if dialect.multiline:
        records_df = _read_multiline_records(
            source_files, dialect, max(map(len, layouts))
        ).join(files_df, "path")
    else:
        records_df = (
            _parse_line_fields(source_files, dialect)
            .join(files_df, "path")
            .filter("row > 0 OR split > header_split")
        )

    indices_by_layout = [
        [str(names.index(name)) if name in names else "-1" for name in selected_names]
        for names in layouts
    ]
    column_exprs = [
        f"nullif(get(fields, array({', '.join(field_indices)})[layout]), '') AS {quoted(column)}"
        for column, field_indices in zip(
            column_names(selected_names, column_mapping, reserved=["file_name"]),
            zip(*indices_by_layout),
        )
    ]
    return records_df.selectExpr("file_name", *column_exprs)


def read_lines(source_files: SourceFiles) -> DataFrame:
    """Read every line of every file as ``(file_name, line_no, line)``, including blank lines and headers.

    ``line_no`` is a sort key within a file, not a sequential number. Part files are named ``delivery/part``.
    Spark's text reader drops a leading byte order mark; use ``find_files_with_bom`` to detect one.
    """
    line_no = struct("split", row_index_in_partition().alias("row"))
    return _replace_path_with_file_name(
        source_files.lines.select("path", line_no.alias("line_no"), "line"),
        source_files,
    )


def find_files_with_bom(source_files: SourceFiles) -> DataFrame:
    """Return the ``file_name``, as in ``read_lines``, of each file with a byte order mark before its header."""
    # When a file is read unsplit as Latin-1, the BOM appears as three ordinary characters.
    latin1_options = {
        "multiLine": True,
        "encoding": "ISO-8859-1",
        "sep": "\x00",
        "quote": "",
    }
    lines_df = (
        _create_recursive_reader(source_files.files.sparkSession)
        .options(**latin1_options)
        .csv(source_files.sources, schema="line string")
    )
    bom_lines_df = lines_df.filter(
        col("line").startswith(BYTE_ORDER_MARK.encode().decode("latin-1"))
    )
    bom_lines_df = bom_lines_df.selectExpr(
        f"{_FILE_PATH_COLUMN} AS path",
        "encode(substring(line, 4), 'ISO-8859-1') AS rest",
    )
    bom_headers_df = bom_lines_df.join(source_files.files, "path").filter(
        "rest = CAST(header AS BINARY)"
    )
    return _replace_path_with_file_name(
        bom_headers_df.select("path").distinct(), source_files
    )


def _require_unique_headers(names: Sequence[str]) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Header names collide after cleaning: {duplicates}")


def _create_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _collect_file_metadata(
    first_lines_df: DataFrame, small_file_threshold: int
) -> tuple[DataFrame, list[str], int, int, int]:
    """Collect each file's earliest split and return the ``SourceFiles`` metadata, distinct headers and statistics."""
    first_row_by_path = {}
    for row in sorted(first_lines_df.collect(), key=lambda row: row.header_split):
        first_row_by_path.setdefault(row.path, row)
    rows = first_row_by_path.values()
    files_df = create_literal_table(
        first_lines_df.sparkSession, rows, first_lines_df.schema.toNullable().toDDL()
    )
    file_sizes = [row.file_size for row in rows]
    small_bytes = max(
        (size for size in file_sizes if size <= small_file_threshold), default=0
    )
    return (
        files_df,
        sorted({row.header for row in rows}),
        len(rows),
        sum(file_sizes),
        small_bytes,
    )


def _materialize_file_metadata(
    first_lines_df: DataFrame, small_file_threshold: int
) -> tuple[DataFrame, list[str], int, int, int]:
    """Like ``_collect_file_metadata``, but use a scratch table to scale to any number of splits."""
    files_df = get_first_row_per_key(first_lines_df, ["path"], ["header_split"])
    size_exprs = (
        "coalesce(sum(file_size), 0)",
        f"coalesce(max(IF(file_size <= {small_file_threshold}, file_size, 0)), 0)",
    )
    observation = Observation()
    metric_exprs = ("sort_array(collect_set(header))", "count(*)", *size_exprs)
    observed_df = files_df.observe(
        observation, struct(*map(expr, metric_exprs)).alias("figures")
    )
    return materialize(observed_df, "headers"), *observation.get["figures"]


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_blank(col("line")))


def _parse_line_fields(source_files: SourceFiles, dialect: Dialect) -> DataFrame:
    """Parse lines into ``(path, split, row, fields)``. Spark's CSV reader would drop lines containing only tabs."""
    fields = parse_fields(col("line"), dialect.sep, dialect.escape)
    return _read_numbered_lines(source_files).select(
        "path", "split", "row", fields.alias("fields")
    )


def _read_numbered_lines(source_files: SourceFiles) -> DataFrame:
    """Read non-blank lines with their ``row`` index in the split, keeping each task within the maximum split size.

    Small files can be coalesced once their lines are numbered. Large files must not be: Spark orders
    splits largest first and coalesces adjacent partitions, so one task would get all the largest splits.
    """

    def number_lines(lines_df: DataFrame) -> DataFrame:
        return _drop_blank_lines(lines_df).withColumn("row", row_index_in_partition())

    spark = source_files.lines.sparkSession
    # Spark pushes this predicate down to the file listing, so each file is read by only one scan.
    is_small = col("file_size") <= source_files.small_bytes
    small_files_df = source_files.lines.filter(is_small)
    large_files_df = source_files.lines.filter(~is_small)
    num_small_tasks = count_tasks(small_files_df)
    parallelism = spark.sparkContext.defaultParallelism
    if num_small_tasks <= parallelism:
        return number_lines(source_files.lines)
    files_per_task = max(1, split_bytes(spark) // max(1, source_files.small_bytes))
    coalesced_df = number_lines(small_files_df).coalesce(
        max(parallelism, math.ceil(num_small_tasks / files_per_task))
    )
    return (
        number_lines(large_files_df).union(coalesced_df)
        if count_tasks(large_files_df)
        else coalesced_df
    )


def _read_multiline_records(
    source_files: SourceFiles, dialect: Dialect, num_fields: int
) -> DataFrame:
    """Read the records after each file's header as ``(path, fields)``. Records may span multiple lines."""
    # An extra unused column makes Spark select fields by index, which avoids error handling on short lines.
    schema = ", ".join(f"_c{i} string" for i in range(num_fields + 1))
    scan_df = (
        _create_recursive_reader(source_files.files.sparkSession)
        .options(**dialect.options())
        .csv(source_files.sources, schema=schema)
    )
    fields_expr = f"array({', '.join(f'_c{i}' for i in range(num_fields))}) AS fields"
    return _filter_source_files(
        scan_df.selectExpr(f"{_FILE_PATH_COLUMN} AS path", fields_expr),
        source_files.folder,
        source_files.suffix,
    )


def _build_path_prefix_pattern(folder: str) -> str:
    """Build a regex that matches the ``folder`` prefix of a file path."""
    return rf"\A(?:[^/]++/++){{{len(re.findall('[^/]+', folder))}}}"


def _filter_source_files(scan_df: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Keep the deliveries whose names end in ``suffix``. Spark pushes the predicate down to the file listing."""
    return (
        scan_df.filter(
            col("path").rlike(
                rf"{_build_path_prefix_pattern(folder)}[^/]*\Q{suffix}\E(?:/|\z)"
            )
        )
        if suffix
        else scan_df
    )


def _split_relative_path(path: Column, folder: str) -> Column:
    """Return the path segments relative to ``folder``, or just the file name if ``folder`` is the file itself."""
    relative_path = nullif(
        regexp_extract(path, f"{_build_path_prefix_pattern(folder)}(.+)", 1), lit("")
    )
    # The path is a URI, so escape plus signs to keep them from being decoded as spaces.
    escaped_path = replace(
        coalesce(relative_path, substring_index(path, "/", -1)), lit("+"), lit("%2B")
    )
    return split(url_decode(escaped_path), "/")


def _replace_path_with_file_name(
    rows: DataFrame, source_files: SourceFiles
) -> DataFrame:
    file_name = array_join(_split_relative_path(col("path"), source_files.folder), "/")
    return rows.select(file_name.alias("file_name"), *rows.columns[1:])
