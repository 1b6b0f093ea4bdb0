"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# The IDs held in streaming state outgrow the heap, so store them on disk with RocksDB.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_CONF,
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# This many incidents produce roughly 20 MB of shuffle data.
ROWS_PER_PARTITION = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("blotter").config(
        map={**SESSION_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within a ``with`` block, restoring the overridden values on exit."""
    original_conf = {
        key: old_value
        for key, new_value in settings.items()
        if (old_value := spark.conf.get(key, None)) != new_value
    }
    for key in original_conf:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, old_value in original_conf.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)


def scale_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Scale the shuffle partition count to fit ``rows`` rows within a ``with`` block, never lowering it.

    AQE coalesces small partitions but never splits those of a window or an aggregation.
    With a fixed partition count, the data per task would grow with the table.
    """
    key = "spark.sql.shuffle.partitions"
    return overriding(
        spark,
        {key: str(max(int(spark.conf.get(key)), math.ceil(rows / ROWS_PER_PARTITION)))},
    )
