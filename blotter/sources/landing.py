"""Read the semicolon-separated incident files in the landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.text import quoted
from blotter.operators.frames import add_missing_columns
from blotter.sources.delimited import (
    SEMICOLON_SEPARATED,
    SourceFiles,
    discover_source_files,
    read_source_files,
)
from blotter.sources.files import FileEntry, HadoopFileSystem
from blotter.vocabulary import INCIDENT_COLUMNS, INCIDENT_HEADERS

RAW_COLUMNS = ("file_name", *INCIDENT_COLUMNS)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)


def list_landing_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the names and paths of the entries in the landing folder without opening them."""
    return _require_landing_folder(spark, folder).entries(folder)


def discover_landing_files(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> SourceFiles:
    """Discover all source files in the landing folder, or only those at ``paths``."""
    _require_landing_folder(spark, folder)
    return discover_source_files(spark, folder, paths=paths)


def read_landing_rows(source_files: SourceFiles, pad_columns: bool = True) -> DataFrame:
    """Read the raw rows with ``file_name`` first, then the incident columns, then any extra columns.

    With ``pad_columns``, an incident column that is missing from every file is filled with nulls.
    Otherwise it is omitted, and cleaning skips the rules that depend on it.
    """
    df = read_source_files(source_files, SEMICOLON_SEPARATED, INCIDENT_HEADERS)
    if pad_columns:
        df = add_missing_columns(df, dict.fromkeys(INCIDENT_COLUMNS, "string"))
    known_columns = [name for name in RAW_COLUMNS if name in df.columns]
    extra_columns = sorted(set(df.columns) - set(known_columns))
    return df.select(*known_columns, *map(quoted, extra_columns))


def select_incident_columns(raw_df: DataFrame) -> DataFrame:
    """Select only the incident columns, so that a row's source file cannot affect cleaning."""
    return raw_df.select(*[name for name in INCIDENT_COLUMNS if name in raw_df.columns])


def _require_landing_folder(spark: SparkSession, folder: str) -> HadoopFileSystem:
    """Return the file system, or raise if the folder is missing so that a mistyped path cannot wipe the lake."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(folder):
        raise FileNotFoundError(f"The landing folder {folder} does not exist")
    return fs
