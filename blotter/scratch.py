"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from blotter.session import overriding
from blotter.sources.files import HadoopFileSystem
from blotter.sources.parquet import read_bucketed, write_bucketed

MATERIALIZE_CONF = {
    # Upstream shuffle files are no longer needed once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even when the caller supplies its own session.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session on one machine may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/blotter-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage, avoids rescanning the input downstream, and gives Spark accurate
    size statistics for choosing broadcast joins. The table is not cleaned up; use a ``Workspace``
    for intermediate tables that are only needed temporarily.
    """
    return Workspace(df.sparkSession, label).store(df)


class Workspace:
    """Context manager for a job's intermediate scratch tables, which are deleted on exit.

    A workspace can only delete tables that it created.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._paths: dict[DataFrame | str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._paths)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch table and return a DataFrame that reads it."""
        path = self._write(df.write.parquet)
        return self._own(self._spark.read.schema(df.schema).parquet(path), path)

    def store_bucketed(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like ``store``, but bucket by ``key`` so that later joins and aggregations on it avoid a shuffle."""
        path = self._write(
            lambda output_path: write_bucketed(df, output_path, key, num_buckets)
        )
        return self._own(
            read_bucketed(self._spark, path, df.schema, key, num_buckets), path
        )

    def folder(self) -> str:
        """Return a new folder path for a step that writes its own files. It is cleaned up like a table."""
        path = make_scratch_path(self._spark, self._label)
        self._paths[path] = path
        return path

    def release(self, *tables: DataFrame | str) -> None:
        """Delete tables or folders returned by this workspace. They must not be read afterwards."""
        hadoop_fs = HadoopFileSystem(self._spark)
        for table in tables:
            fs, hadoop_path = hadoop_fs.locate(self._paths.pop(table))
            fs.delete(hadoop_path, True)

    def _write(self, write_fn: Callable[[str], None]) -> str:
        path = make_scratch_path(self._spark, self._label)
        with overriding(self._spark, MATERIALIZE_CONF):
            write_fn(path)
        return path

    def _own(self, df: DataFrame, path: str) -> DataFrame:
        self._paths[df] = path
        return df
