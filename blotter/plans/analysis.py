"""Analyze an export folder to produce CSV reports, chart data and findings."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from blotter.functions.ratios import total
from blotter.operators.charts import CHARTS
from blotter.operators.facts import (
    FACT_ROW_COUNT,
    INCIDENT_COUNT,
    is_in_department,
    monthly_totals,
    neighborhood_report,
    offense_report,
    sum_measures,
)
from blotter.operators.findings import all_findings, compute_findings
from blotter.operators.frames import has_columns, union_parts
from blotter.operators.rankings import largest_first
from blotter.plans.refresh import LakeRefresh
from blotter.scratch import materialize
from blotter.session import scale_shuffle_partitions
from blotter.sources.exports import (
    read_fact_csv_parts,
    discover_export_files,
    read_report,
    write_report,
)
from blotter.sources.files import HadoopFileSystem
from blotter.sources.parquet import create_empty_table, read_parquet
from blotter.vocabulary import CAPITAL, FACT_TYPES, MEASURES

log = logging.getLogger(__name__)

# The finest grain that the reports and charts need.
ANALYZED_DIMENSIONS = ("neighborhood", "month_name", "event_year", "offense")

_FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_TYPES.items()
)
_CHART_SCHEMA = "label string, series string, amount bigint, chart string"
_REPORT_LINE_SCHEMA = (
    "report string, line_no int, label string, event_year int, "
    "incident_count bigint, attempted_count bigint, completed_count bigint, attempt_rate_pct double"
)


@dataclass(frozen=True)
class LoadedExport:
    """One department's fact rows, limited to the columns present in the files, with load statistics."""

    fact: DataFrame
    file_count: int
    column_count: int
    rows_before: int
    rows_after: int


class ReportSpec(NamedTuple):
    """A report's aggregation function, grouping keys, measures and sort order."""

    totals: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    order: Callable[..., Sequence[Column | str]]


REPORTS = {
    "neighborhoods": ReportSpec(
        neighborhood_report, ("neighborhood",), MEASURES, largest_first
    ),
    "months": ReportSpec(
        monthly_totals,
        ("event_year", "month_name"),
        (INCIDENT_COUNT,),
        lambda *keys: keys,
    ),
    "offenses": ReportSpec(
        offense_report, ("offense",), (INCIDENT_COUNT,), largest_first
    ),
}


def load_export(
    spark: SparkSession,
    folder: str,
    department: str = CAPITAL,
    dimensions: Sequence[str] | None = None,
    multiline: bool = False,
) -> LoadedExport:
    """Load a department's rows from the folder's CSV files, with row counts before and after filtering.

    The files are parsed once: counts are observed while the filtered rows are materialized. If no file
    has a department column, all rows are kept. If ``dimensions`` is given, rows are aggregated to that
    grain and ``fact_rows`` holds each group's source row count. A missing or empty folder yields an
    empty table.
    """
    export_files = discover_export_files(spark, folder)
    return _build_loaded_export(
        read_fact_csv_parts(export_files, multiline),
        export_files.count,
        department,
        dimensions,
    )


def _build_loaded_export(
    rows: DataFrame, file_count: int, department: str, dimensions: Sequence[str] | None
) -> LoadedExport:
    columns = rows.columns
    if not columns:
        log.warning("Found no fact files")
        return LoadedExport(
            create_empty_table(rows.sparkSession, _FACT_SCHEMA), file_count, 0, 0, 0
        )

    rows = rows.withColumn("_kept", is_in_department(rows, department))
    weight = lit(1)
    if dimensions is not None:
        group_keys = [name for name in dimensions if name in columns]
        measures = [name for name in MEASURES if name in columns]
        rows = rows.groupBy("_kept", *group_keys).agg(
            count("*").alias(FACT_ROW_COUNT), *sum_measures(measures)
        )
        weight = col(FACT_ROW_COUNT)
    observation = Observation()
    rows = rows.observe(
        observation,
        total(weight).alias("before"),
        total(when(col("_kept"), weight)).alias("after"),
    )
    fact = materialize(rows.filter("_kept").drop("_kept"), "export")
    rows_before, rows_after = map(observation.get.get, ("before", "after"))
    log.info("Loaded %d files with %d columns", file_count, len(columns))
    log.info("Kept %d of %d rows for %s", rows_after, rows_before, department)
    return LoadedExport(fact, file_count, len(columns), rows_before, rows_after)


def export_reports(fact: DataFrame, folder: str) -> dict[str, StructType]:
    """Overwrite each report as a single sorted CSV file under ``folder/<report>`` and return their schemas.

    Nothing is written if ``fact`` is empty. A report is skipped if any of its key or measure columns is
    missing. Its previous version stays in place, so ``_reports.json`` lists the reports this run wrote.
    """
    if fact.isEmpty():
        return {}
    report_schemas = {}
    for name, report in REPORTS.items():
        if has_columns(fact, [*report.keys, *report.measures]):
            report_df = report.totals(fact)
            write_report(report_df, f"{folder}/{name}", report.order(*report.keys))
            report_schemas[name] = report_df.schema
    HadoopFileSystem(fact.sparkSession).write_note(
        f"{folder}/_reports.json", {"current": list(report_schemas)}
    )
    log.info("Wrote the reports %s to %s", list(report_schemas), folder)
    return report_schemas


def read_reports(
    spark: SparkSession, folder: str, report_schemas: dict[str, StructType]
) -> DataFrame:
    """Read and union the reports in ``report_schemas``, renaming each one's last key column to ``label``."""
    report_dfs = [
        read_report(spark, f"{folder}/{name}", schema)
        .withColumnRenamed(REPORTS[name].keys[-1], "label")
        .withColumn("report", lit(name))
        for name, schema in report_schemas.items()
    ]
    return union_parts(create_empty_table(spark, _REPORT_LINE_SCHEMA), *report_dfs)


def export_charts(fact: DataFrame, folder: str) -> list[str]:
    """Overwrite ``folder`` with the chart data as Parquet, partitioned by ``chart``, and return the chart names.

    Nothing is written if ``fact`` is empty. Charts whose columns are missing are skipped.
    """
    chart_names = [
        name for name, chart in CHARTS.items() if has_columns(fact, chart.columns)
    ]
    if not chart_names or fact.isEmpty():
        return []
    charts_df = union_parts(
        *[
            CHARTS[name].data(fact).withColumn("chart", lit(name))
            for name in chart_names
        ]
    )
    charts_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("chart").parquet(folder)
    log.info("Stored the data of the charts %s in %s", chart_names, folder)
    return chart_names


def read_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``export_charts``, or return an empty table if there is none."""
    return read_parquet(spark, folder, _CHART_SCHEMA).select(
        "chart", "label", "series", "amount"
    )


def analyze(
    spark: SparkSession,
    export: str,
    output: str,
    department: str = CAPITAL,
    multiline: bool = False,
) -> dict[str, dict]:
    """Write a department's ``reports`` and ``charts`` under ``output``, and return its findings.

    The export is parsed once. If it has no rows for the department, nothing is written and the result is empty.
    """
    loaded = load_export(spark, export, department, ANALYZED_DIMENSIONS, multiline)
    if not _publish_outputs(loaded, output):
        return {}
    finding_rows = {
        name: finding.first() for name, finding in compute_findings(loaded.fact).items()
    }
    return {name: row.asDict() for name, row in finding_rows.items() if row is not None}


def refresh_and_analyze(
    refresh: LakeRefresh, output: str, department: str = CAPITAL
) -> DataFrame:
    """Run the full pipeline: rebuild the lake, analyze its export files, and return all findings as a single row."""
    zone_metrics = refresh.run()
    export_df = refresh.read("export")
    with scale_shuffle_partitions(refresh.spark, zone_metrics["export"]["rows_out"]):
        loaded = _build_loaded_export(
            export_df, len(export_df.inputFiles()), department, ANALYZED_DIMENSIONS
        )
    _publish_outputs(loaded, output)
    return all_findings(loaded.fact)


def _publish_outputs(loaded: LoadedExport, output: str) -> bool:
    if loaded.rows_after:
        export_reports(loaded.fact, f"{output}/reports")
        export_charts(loaded.fact, f"{output}/charts")
    return loaded.rows_after > 0
