"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from blotter.sources.files import HadoopFileSystem, escape_glob_path
from blotter.vocabulary import INCIDENT_COLUMNS

FEED_SCHEMA = "report_id bigint, received_at timestamp, " + ", ".join(
    f"{name} string" for name in INCIDENT_COLUMNS
)
DELIVERY_SCHEMA = f"delivered_at timestamp, {FEED_SCHEMA}"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Cap the batch size to limit the work lost if a job is interrupted while processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30
MAX_FILES_PER_BATCH = 1000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores a new file whose modification time is more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)


def read_feed_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    schema: str = FEED_SCHEMA,
) -> DataFrame:
    """Stream reports from a folder of Parquet files or from a single file."""
    if not HadoopFileSystem(spark).is_folder(path):
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{escape_glob_path(folder)}{separator}{{{escape_glob_path(file_name)}}}"
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def read_file_arrivals(
    spark: SparkSession, folder: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new file in a folder or its subfolders without reading its contents."""
    reader = _create_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.format("binaryFile").schema(_FILE_SCHEMA).load(folder).select("path")
