"""Versioned tables and progress metadata for jobs that derive their next state from the current one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.files import HadoopFileSystem
from blotter.sources.parquet import read_bucketed, write_bucketed

_NUM_SLOTS = 3
_METADATA_FILE = "_snapshot.json"


class ProgressJournal:
    """Stores job progress in two alternating JSON files, so a partial write leaves the previous version intact."""

    def __init__(self, spark: SparkSession, path_prefix: str):
        self._files = HadoopFileSystem(spark)
        self._paths = [f"{path_prefix}-{slot}.json" for slot in range(2)]

    def latest(self) -> dict | None:
        return self._files.newest_note(self._paths)

    def record(self, **progress) -> dict:
        previous = self.latest()
        entry = {**progress, "version": previous["version"] + 1 if previous else 0}
        self._files.write_note(self._paths[entry["version"] % len(self._paths)], entry)
        return entry


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a table and the progress metadata recorded with it."""

    version: int
    path: str
    schema: StructType
    buckets: int | None
    progress: dict


class SnapshotTable:
    """A table whose snapshots rotate through three folders and are committed by writing a metadata file.

    An interrupted job therefore leaves the last snapshot and its progress intact, and storage does
    not grow with the number of commits. Assumes a single writer.

    With ``bucket_key``, the table is written to ``buckets`` buckets (by default the session's shuffle
    partition count), and joins on that key do not shuffle it. The input should come from a shuffle or a
    join on that key, so that each bucket is written by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_key: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.bucket_key = bucket_key
        self.buckets = buckets
        self._files = HadoopFileSystem(spark)

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None before the first commit."""
        metadata = self._files.newest_note(
            f"{self._slot(slot)}/{_METADATA_FILE}" for slot in range(_NUM_SLOTS)
        )
        if metadata is None:
            return None
        schema = StructType.fromJson(metadata["schema"])
        return Snapshot(
            metadata["version"],
            self._slot(metadata["version"]),
            schema,
            metadata["buckets"],
            metadata["progress"],
        )

    def require(self) -> Snapshot:
        """Return the latest committed snapshot, or raise ``FileNotFoundError`` if there is none."""
        snapshot = self.current()
        if snapshot is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return snapshot

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read ``snapshot``, which defaults to the latest committed one."""
        snapshot = snapshot or self.require()
        if self.bucket_key and snapshot.buckets:
            return read_bucketed(
                self.spark,
                snapshot.path,
                snapshot.schema,
                self.bucket_key,
                snapshot.buckets,
            )
        return self.spark.read.schema(snapshot.schema).parquet(snapshot.path)

    def commit(self, df: DataFrame, **progress) -> Snapshot:
        """Atomically commit ``df`` as the new snapshot together with ``progress``."""
        previous = self.current()
        version = previous.version + 1 if previous else 0
        path, num_buckets = self._slot(version), None
        if self.bucket_key:
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            num_buckets = self.buckets or shuffle_partitions
            if (previous.buckets if previous else shuffle_partitions) != num_buckets:
                df = df.repartition(num_buckets, self.bucket_key)
            write_bucketed(df, path, self.bucket_key, num_buckets)
        else:
            df.write.mode("overwrite").parquet(path)
        metadata = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "buckets": num_buckets,
            "progress": progress,
        }
        self._files.write_note(f"{path}/{_METADATA_FILE}", metadata)
        return Snapshot(version, path, df.schema, num_buckets, progress)

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % _NUM_SLOTS}"
