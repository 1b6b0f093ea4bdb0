"""Read and write Parquet tables."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from blotter.functions.text import quoted, sql_text
from blotter.sources.files import HadoopFileSystem


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. If ``schema`` is given and the path does not exist, return an empty DataFrame."""
    if schema is None:
        return spark.read.parquet(path)
    if not HadoopFileSystem(spark).exists(path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Overwrite the table at ``path`` and return the row count observed during the write.

    A partitioned table is rebalanced first: small partitions become one file and large ones are split.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    observed_df, observation = observe_row_count(df)
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an observation whose ``rows`` metric holds the row count once it has been written."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in fields]
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    # Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the files.
    table_name = f"blotter_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, bucket_key: str, num_buckets: int) -> None:
    """Overwrite the table at ``path``, bucketed and sorted by ``bucket_key``."""
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer = (
            df.write.format("parquet")
            .bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.mode("overwrite").option(
            "path", HadoopFileSystem(df.sparkSession).qualified(path)
        ).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_key: str,
    num_buckets: int,
) -> DataFrame:
    """Read a table written by ``write_bucketed`` so that joins on ``bucket_key`` do not shuffle it."""
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(bucket_key)}) SORTED BY ({quoted(bucket_key)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_text(HadoopFileSystem(spark).qualified(path))}"
        )
        return spark.table(table_name)
