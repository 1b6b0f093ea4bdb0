"""Command line for the jobs and queries: ``python -m blotter <command> --help``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.disclosure import HIERARCHY
from blotter.plans import analysis, inspection, stages
from blotter.plans.gate import GatedRawTable
from blotter.plans.incremental import LiveFact, apply_monthly_loads
from blotter.plans.refresh import LakeRefresh
from blotter.plans.release import publish_release
from blotter.plans.repair import RepairableLake
from blotter.plans.rollover import YearlyCleanTable
from blotter.plans.star import StarSchema
from blotter.plans.upsert import CorrectedTable
from blotter.queries.catalog import all_queries
from blotter.session import build_session
from blotter.sources.landing import select_incident_columns
from blotter.sources.parquet import create_empty_table, read_parquet, write_parquet
from blotter.spec import CleaningSpec
from blotter.streaming.counts import LiveCounts, RejectionMonitor, SurgeWatch
from blotter.streaming.daily_close import DailyClose
from blotter.streaming.landing import LandingIngest
from blotter.streaming.reports import CleanReports
from blotter.streaming.sources import (
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    read_file_arrivals,
    read_feed_stream,
)
from blotter.streaming.upsert import FeedUpsert
from blotter.vocabulary import CAPITAL

FEED_JOBS = {
    "clean": CleanReports,
    "counts": LiveCounts,
    "monitor": RejectionMonitor,
    "surges": SurgeWatch,
    "daily-close": DailyClose,
}


def _build_cleaning_spec(args: argparse.Namespace) -> CleaningSpec:
    return CleaningSpec(as_of_year=args.as_of_year)


def _raw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return select_incident_columns(read_parquet(spark, args.raw))


def _print_json(figures: dict) -> None:
    print(json.dumps(figures, indent=2, ensure_ascii=False))


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the landing files for header drift, malformed lines and column types."""
    inspection.audit_landing(spark, args.landing).orderBy("file_name").show(
        args.rows, truncate=False
    )
    inspection.infer_landing_types(spark, args.landing).orderBy(
        "file_name", "column_no"
    ).show(args.rows, truncate=False)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a lake's raw, clean and refined tables and its CSV export from the landing files."""
    job = LakeRefresh(
        spark,
        args.landing,
        args.lake,
        _build_cleaning_spec(args),
        pad_columns=not args.skip_absent_columns,
    )
    _print_json(job.run(resume=args.resume, retries=args.retries))
    if args.reconcile:
        job.reconcile().show()


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reports and chart data of an export folder, and print the findings."""
    _print_json(
        analysis.analyze(
            spark, args.export, args.output, args.department, args.multiline
        )
    )


def chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a lake from the landing files, analyze its export, and print the findings."""
    job = LakeRefresh(spark, args.landing, args.lake, _build_cleaning_spec(args))
    _print_json(
        analysis.refresh_and_analyze(job, args.output, args.department).first().asDict()
    )


def ingest_typed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the landing files into a table with inferred column types, and show what it holds."""
    described = stages.ingest_typed(spark, args.landing, args.table)
    described.orderBy("header_name").show(args.rows, truncate=40)


def gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Admit new landing files to a raw table, which is started from another if need be, or hold them back."""
    table = GatedRawTable(spark, args.table, _build_cleaning_spec(args), args.factor)
    if not table.is_started():
        table.start(_raw(spark, args))
    table.load(args.landing)
    table.report().orderBy("file_name").show(args.rows, truncate=False)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a raw table into a clean table and a table of the removed rows with their reasons."""
    stages.write_clean_and_quarantine(
        _raw(spark, args), args.clean, args.quarantine, _build_cleaning_spec(args)
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move mended rows from a lake's quarantine to its clean and fact tables, splitting a raw table if need be."""
    lake = RepairableLake(spark, args.lake, _build_cleaning_spec(args))
    if not lake.is_started():
        lake.start(_raw(spark, args))
    _print_json({"repaired_rows": lake.repair()})


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a folder with CSV counts for the public, in which rare combinations are pooled."""
    published = publish_release(
        read_parquet(spark, args.fact), args.folder, args.hierarchy, args.min_count
    )
    _print_json(
        {"released_by_depth": published.released, "withheld": published.withheld}
    )


def load_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add fact rows to a star schema as one named load, and print the new members of each dimension."""
    _print_json(
        StarSchema(spark, args.star).load(args.name, read_parquet(spark, args.fact))
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into a table of raw events, which is started from the raw table if need be."""
    table = CorrectedTable(spark, args.table)
    if not table.is_started():
        table.start(_raw(spark, args))
    table.merge(read_parquet(spark, args.feed))


def update_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the feed's unfinished months to a fact table, which is started from the raw table if need be."""
    fact = LiveFact(spark, args.table, _build_cleaning_spec(args))
    if not fact.is_started():
        fact.start(_raw(spark, args))
    apply_monthly_loads(fact, read_parquet(spark, args.feed))


def roll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move a clean table that is partitioned by year to the as-of year, storing it first if need be."""
    table = YearlyCleanTable(spark, args.table, args.name)
    (table.roll if table.is_stored() else table.store)(
        _raw(spark, args), _build_cleaning_spec(args)
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a landing folder or a feed folder, until caught up or, with --every, for good."""
    if args.job == "landing":
        job = LandingIngest(spark, args.folder, args.source)
        source = read_file_arrivals(spark, args.source)
    elif args.job == "upsert":
        raw = (
            _raw(spark, args)
            if args.raw
            else select_incident_columns(create_empty_table(spark, FEED_SCHEMA))
        )
        job = FeedUpsert(spark, args.folder, raw)
        source = read_feed_stream(spark, args.source)
    else:
        schema = DELIVERY_SCHEMA if args.job == "daily-close" else FEED_SCHEMA
        job = FEED_JOBS[args.job](spark, args.folder, _build_cleaning_spec(args))
        source = read_feed_stream(spark, args.source, schema=schema)
    job.start(source, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder, and show or store its result."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="blotter", description="Clean, count and analyze reported incidents."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, cleans: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        if cleans:
            sub.add_argument(
                "--as-of-year",
                type=int,
                default=CleaningSpec().as_of_year,
                help="last accepted year",
            )
        return sub

    command(audit, "landing", cleans=False).add_argument(
        "--rows", type=int, default=200, help="rows to show"
    )

    sub = command(refresh, "landing", "lake")
    sub.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the last run finished",
    )
    sub.add_argument(
        "--retries", type=int, default=1, help="further tries for a failed stage"
    )
    sub.add_argument(
        "--reconcile", action="store_true", help="count every zone afterwards"
    )
    sub.add_argument(
        "--skip-absent-columns",
        action="store_true",
        help="skip the rules of columns that no file has",
    )

    sub = command(analyze, "export", "output", cleans=False)
    sub.add_argument("--department", default=CAPITAL)
    sub.add_argument(
        "--multiline", action="store_true", help="values may hold line breaks"
    )

    command(chain, "landing", "lake", "output").add_argument(
        "--department", default=CAPITAL
    )
    sub = command(ingest_typed, "landing", "table", cleans=False)
    sub.add_argument("--rows", type=int, default=200, help="rows to show")

    sub = command(gate, "raw", "landing", "table")
    sub.add_argument(
        "--factor",
        default="1.1",
        help="how many times the table's share of invalid rows a file may have",
    )
    sub.add_argument("--rows", type=int, default=200, help="rows to show")

    command(quarantine, "raw", "clean", "quarantine")
    command(repair, "raw", "lake")

    sub = command(release, "fact", "folder", cleans=False)
    sub.add_argument(
        "--min-count",
        type=int,
        default=5,
        help="the smallest count that may be published",
    )
    sub.add_argument(
        "--hierarchy",
        nargs="+",
        default=HIERARCHY,
        metavar="COLUMN",
        help="from coarsest to finest",
    )

    sub = command(load_star, "fact", "star", cleans=False)
    sub.add_argument(
        "--name", required=True, help="a load of this name is applied only once"
    )

    command(merge, "raw", "feed", "table", cleans=False)
    command(update_fact, "raw", "feed", "table")
    command(roll, "raw", "table").add_argument(
        "--name", help="the table's name in the catalog"
    )

    sub = command(stream, "source", "folder")
    sub.add_argument("job", choices=["landing", "upsert", *FEED_JOBS])
    sub.add_argument(
        "--raw", metavar="PATH", help="the table from which upsert starts, if any"
    )
    sub.add_argument("--every", metavar="INTERVAL", help='such as "5 minutes"')

    sub = command(query, "data", cleans=False)
    sub.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sub.add_argument(
        "--output",
        metavar="PATH",
        help="replace this Parquet table instead of showing rows",
    )
    sub.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
