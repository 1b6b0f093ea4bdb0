"""Global row numbering for large tables, without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from blotter.functions.tasks import row_index_in_partition
from blotter.scratch import Workspace


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    workspace: Workspace,
) -> DataFrame:
    """Add a 1-based row number as the long column ``output_column``. ``order_by`` must not have ties.

    Rows are sorted into range partitions and numbered within each. The result is materialized in
    ``workspace`` so that a task retry cannot change the numbers. The only unpartitioned window
    processes one row per partition.
    """
    index_columns = {"_range": spark_partition_id(), "_row": row_index_in_partition()}
    indexed = workspace.store(df.orderBy(*order_by).withColumns(index_columns))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        indexed.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    return (
        indexed.join(partition_offsets, "_range")
        .withColumn(output_column, expr("_before + _row + 1"))
        .drop(*index_columns, "_before")
    )
