"""Tests that rows per refresh task stay bounded as the table grows, even in a session with few shuffle partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter import session
from blotter.plans import analysis
from blotter.plans.refresh import LakeRefresh
from tests.comparison import collect_sorted_rows
from tests.rows import LANDING_HEADER, CLEANING_SPEC, write_files

ROWS_PER_PARTITION = 100
# Synthetic data with a unique id and neighborhood per line, so no stage reduces the row count.
LINE_TEMPLATE = "E{0};HURTO;2024;MAYO;LUNES;9;MONTEVIDEO;J1;BARRIO {0};NO;;;\n"


@pytest.fixture
def refresh_of(spark, settings, monkeypatch, tmp_path):
    """Return a factory that builds a refresh for a given row count, with small partitions and no AQE coalescing."""
    settings(shuffle_partitions="2", adaptive_coalescePartitions_enabled="false")
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", ROWS_PER_PARTITION)

    def make_refresh(row_count: int) -> LakeRefresh:
        csv_text = f"{LANDING_HEADER}\n" + "".join(
            map(LINE_TEMPLATE.format, range(row_count))
        )
        return LakeRefresh(
            spark,
            write_files(tmp_path / "landing", {"a.csv": csv_text}),
            str(tmp_path / "lake"),
            CLEANING_SPEC,
        )

    return make_refresh


def assert_evenly_partitioned(table_dir: str, expected_row_count: int) -> None:
    """Check the total row count and the per-task row limit. Each write task produces one part file."""
    counts = [
        pq.read_metadata(part_file).num_rows
        for part_file in Path(table_dir).glob("part-*.parquet")
    ]
    assert sum(counts) == expected_row_count and max(counts) <= 1.5 * ROWS_PER_PARTITION


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [(0, "2"), (2 * ROWS_PER_PARTITION, "2"), (5 * ROWS_PER_PARTITION + 1, "6")],
)
def test_shuffle_partitions_only_scale_up_and_are_restored(
    spark, refresh_of, rows, partitions
):
    with session.scale_shuffle_partitions(spark, rows):
        assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


@pytest.mark.parametrize("rows", [400, 1200])
def test_refresh_deduplicates_and_aggregates_in_bounded_partitions(refresh_of, rows):
    refresh = refresh_of(rows)
    assert [zone_metrics["rows_out"] for zone_metrics in refresh.run().values()] == [
        rows
    ] * 4
    assert_evenly_partitioned(refresh.path("clean"), rows)
    assert_evenly_partitioned(refresh.path("refined"), rows)


def test_resumed_refresh_aggregates_in_bounded_partitions(refresh_of, monkeypatch):
    refresh = refresh_of(600)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "count", lambda: 1 / 0)
        refresh.run(retries=0)
    refresh.run(resume=True)
    assert_evenly_partitioned(refresh.path("refined"), 600)
    assert [counts for _, *counts in collect_sorted_rows(refresh.reconcile())] == [
        [600, 600]
    ] * 4


def test_refresh_and_analyze_aggregates_export_in_bounded_partitions(
    refresh_of, monkeypatch, tmp_path
):
    monkeypatch.setattr(analysis, "all_findings", lambda df: df)
    fact_df = analysis.refresh_and_analyze(refresh_of(600), str(tmp_path / "output"))
    assert_evenly_partitioned(
        str(Path(fact_df.inputFiles()[0].removeprefix("file:")).parent), 600
    )
