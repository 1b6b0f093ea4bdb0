"""Ingest landing files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.delimited import discover_source_files
from blotter.sources.landing import RAW_SCHEMA, read_landing_rows
from blotter.streaming.job import StreamJob


class LandingIngest(StreamJob):
    """Appends each file that ``read_file_arrivals`` finds in ``landing`` to the raw table exactly once.

    The stream only tracks which files are new. They are read by the same code as in a full refresh, so
    each file is mapped by its own header and large files are split across tasks. Files must appear
    atomically, for example by being moved into the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, landing: str):
        super().__init__(spark, folder)
        self._landing = landing

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the file count per batch is bounded, and the paths were already listed on the driver.
        paths = [path for (path,) in batch_df.collect()]
        self.append(
            "raw",
            read_landing_rows(
                discover_source_files(self.spark, self._landing, paths=paths)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read the raw table's ``file_name`` and incident columns. Extra columns are stored but not returned."""
        return self.appended("raw", RAW_SCHEMA)
