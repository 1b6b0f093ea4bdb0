"""Read text files so that finding a file's first line requires neither a shuffle nor a separate scan.

Spark exposes row numbers per task, but not per text file. The two are equivalent when every task reads
a single split of a single file. This is also the only module that manipulates JVM query plans directly,
because the Python API has no per-partition limit.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def read_lines_by_split(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files recursively as ``(path, file_size, split, line)``; ``split`` is the split's starting byte offset."""
    # A scan splits files using the config of the session that created it. Clone it to leave the caller's unchanged.
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.set("spark.sql.files.openCostInBytes", str(split_bytes(spark)))
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    scan_df = scan_session.read.option("recursiveFileLookup", True).text(list(paths))
    lines_df = scan_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    return _plan_to_dataframe(spark, lines_df._jdf.logicalPlan())


def get_first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition. Each task stops reading after that row."""
    # A limit is planned as a GlobalLimit over a LocalLimit. Keep only the LocalLimit.
    return _plan_to_dataframe(df.sparkSession, df.limit(1)._jdf.logicalPlan().child())


def count_tasks(scan_df: DataFrame) -> int:
    """Return the number of tasks in a shuffle-free plan without running a job."""
    return scan_df._jdf.queryExecution().toRdd().getNumPartitions()


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a file."""
    return spark._jconf.filesMaxPartitionBytes()


def _plan_to_dataframe(spark: SparkSession, plan: Any) -> DataFrame:
    dataset_class = getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.classic.Dataset"
    )
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)
