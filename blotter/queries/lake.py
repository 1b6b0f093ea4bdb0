"""Queries that write tables or files and return the written data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from blotter.operators import corrections, facts, history, spelling
from blotter.operators.rankings import largest_first
from blotter.plans import incremental, rollover, stages
from blotter.plans.release import publish_release
from blotter.plans.repair import RepairableLake
from blotter.plans.star import StarSchema
from blotter.plans.upsert import CorrectedTable
from blotter.queries import tables
from blotter.scratch import make_scratch_path
from blotter.sources import exports, parquet
from blotter.vocabulary import DIMENSIONS

# Last year included in the star schema's initial load.
_LAST_YEAR_OF_HISTORY = 2023


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table: one valid, standardized row per event, with its time band."""
    path = make_scratch_path(spark, "clean")
    stages.write_clean_table(
        tables.read_incidents(spark, data_dir), path, tables.CLEANING_SPEC
    )
    return parquet.read_parquet(spark, path)


def incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table: clean incident counts grouped by ten dimensions."""
    lake = make_scratch_path(spark, "lake")
    parquet.write_parquet(
        tables.clean(spark, data_dir, needed=[*DIMENSIONS, "attempted"]),
        f"{lake}/clean",
    )
    return _read_refined_table(spark, lake)


def archive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the refined table from an extract without id, hour or department, using the available dimensions."""
    lake = make_scratch_path(spark, "archive")
    stages.write_clean_table(
        tables.table(spark, data_dir, "archive_incidents"),
        f"{lake}/clean",
        tables.CLEANING_SPEC,
    )
    return _read_refined_table(spark, lake)


def _read_refined_table(spark: SparkSession, lake: str) -> DataFrame:
    stages.write_fact_table(
        parquet.read_parquet(spark, f"{lake}/clean"), f"{lake}/refined"
    )
    return parquet.read_parquet(spark, f"{lake}/refined")


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables, and return the unmodified rejected rows with their rejection reason."""
    raw_df = tables.read_incidents(spark, data_dir)
    lake = make_scratch_path(spark, "lake")
    stages.write_clean_and_quarantine(
        raw_df, f"{lake}/clean", f"{lake}/quarantine", tables.CLEANING_SPEC
    )
    return parquet.read_parquet(spark, f"{lake}/quarantine")


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact rows as CSV files and read them back."""
    counts_df = tables.counts(spark, data_dir)
    export_path = make_scratch_path(spark, "export")
    stages.export_fact(counts_df, export_path)
    return exports.read_export(spark, export_path, counts_df.schema)


def neighborhood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the capital's CSV report from raw incidents: neighborhoods ranked by incidents, with attempt counts."""
    return _rank_report_rows(
        facts.neighborhood_report(_count_capital_by_neighborhood(spark, data_dir))
    )


def neighborhood_report_respelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the capital's CSV report after replacing rare spellings with their suggested names."""
    fixes_df = spelling.suggest_spelling_fixes(tables.read_incidents(spark, data_dir))
    counts_df = spelling.apply_spelling_fixes(
        _count_capital_by_neighborhood(spark, data_dir), fixes_df
    )
    counts_df = counts_df.withColumn(
        "respelled_count", when(col("is_respelled"), col(facts.INCIDENT_COUNT))
    )
    return _rank_report_rows(
        facts.neighborhood_report(counts_df, also=["respelled_count"])
    )


def _count_capital_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_df = facts.filter_department(
        tables.clean(spark, data_dir, needed=["department", "attempted"])
    )
    return facts.count_incidents(clean_df, ["neighborhood"])


def _rank_report_rows(report: DataFrame) -> DataFrame:
    spark = report.sparkSession
    report_path = make_scratch_path(spark, "report")
    exports.write_report(report, report_path, largest_first("neighborhood"))
    ranked_df = exports.read_report(
        spark, report_path, report.schema
    ).withColumnRenamed("line_no", "rank")
    return ranked_df.select("neighborhood", "rank", *report.columns[1:])


def upsert_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the raw table, keeping the latest report for each event."""
    events_table = CorrectedTable(spark, make_scratch_path(spark, "corrected"))
    events_table.start(tables.read_incidents(spark, data_dir))
    events_table.merge(tables.feed(spark, data_dir))
    return events_table.read()


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table incrementally by applying the feed in monthly batches."""
    fact_table = incremental.LiveFact(
        spark, make_scratch_path(spark, "live-fact"), tables.CLEANING_SPEC
    )
    fact_table.start(tables.read_incidents(spark, data_dir))
    incremental.apply_monthly_loads(fact_table, tables.feed(spark, data_dir))
    return fact_table.read()


def restated_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capital's monthly neighborhood totals that changed due to late reports and corrections."""
    return corrections.restated_totals(
        tables.read_incidents(spark, data_dir),
        tables.feed(spark, data_dir),
        tables.CLEANING_SPEC,
    )


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's version history from the feed, with a validity interval per version."""
    path = make_scratch_path(spark, "history")
    parquet.write_parquet(
        history.build_version_history(tables.feed(spark, data_dir)), path
    )
    return parquet.read_parquet(spark, path)


def year_window_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean row counts per year before and after advancing the retention window by one year."""
    raw_df = tables.read_incidents(spark, data_dir)
    yearly_table = rollover.YearlyCleanTable(spark, make_scratch_path(spark, "yearly"))
    yearly_table.store(raw_df, tables.CLEANING_SPEC)
    changes_df = rollover.roll_over_and_compare(
        yearly_table,
        raw_df,
        replace(tables.CLEANING_SPEC, as_of_year=tables.CLEANING_SPEC.as_of_year + 1),
    )
    spark.sql(f"DROP TABLE {yearly_table.name}")
    return changes_df


def repair_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined rows and return those moved to the clean table, with their ``repaired_columns``."""
    lake = RepairableLake(
        spark, make_scratch_path(spark, "repairs"), tables.CLEANING_SPEC
    )
    lake.start(tables.read_incidents(spark, data_dir))
    lake.repair()
    return lake.repair_log().drop("raw_values", "repairs")


def release_protected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the public CSV release and read it back. Rare combinations are generalized so no count is below five."""
    return publish_release(
        tables.counts(spark, data_dir), make_scratch_path(spark, "release")
    ).read(spark)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in two batches (through 2023, then the rest) and return facts joined to dimensions."""
    counts_df = tables.counts(spark, data_dir)
    star_schema = StarSchema(spark, make_scratch_path(spark, "star"))
    is_history = coalesce(col("event_year") <= _LAST_YEAR_OF_HISTORY, lit(False))
    star_schema.load("history", counts_df.filter(is_history))
    star_schema.load("recent", counts_df.filter(~is_history))
    return star_schema.read()
