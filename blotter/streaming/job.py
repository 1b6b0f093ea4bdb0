"""Output folder, checkpoint and trigger handling shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.session import ROCKSDB_STATE_CONF, overriding
from blotter.sources.parquet import read_parquet


class StreamJob(ABC):
    """Base class for jobs that write a stream to tables with ``foreachBatch``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``prepare``'s output. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``) or with ``availableNow`` if omitted.

        The query always uses the RocksDB state store, regardless of the session config.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with overriding(self.spark, ROCKSDB_STATE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input and stop."""
        self.start(stream_df).awaitTermination()

    def append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to one of the job's tables. A replay overwrites the batch's partition, avoiding duplicates."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch={batch_id}")

    def appended(self, table: str, schema: StructType | str) -> DataFrame:
        """Read all rows appended to one of the job's tables."""
        return read_parquet(self.spark, f"{self.folder}/{table}", schema).drop("batch")
