"""Profile a landing folder before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from blotter.operators.file_checks import audit_files, infer_column_types
from blotter.sources.delimited import find_files_with_bom, read_lines
from blotter.sources.landing import discover_landing_files


def audit_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Report header drift and malformed lines for every file in the folder."""
    landing_files = discover_landing_files(spark, folder)
    audit_df = audit_files(read_lines(landing_files))
    bom_files_df = find_files_with_bom(landing_files).withColumn("is_marked", lit(True))
    return (
        audit_df.join(bom_files_df, "file_name", "left")
        .withColumn("has_bom", isnotnull("is_marked"))
        .drop("is_marked")
    )


def infer_landing_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of every file in the folder."""
    return infer_column_types(read_lines(discover_landing_files(spark, folder)))
