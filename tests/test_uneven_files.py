"""Tests that no task reads more than one input split's worth of data when landing file sizes are skewed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from blotter.plans import analysis, stages
from blotter.plans.gate import GatedRawTable
from blotter.plans.refresh import LakeRefresh
from blotter.sources import delimited
from blotter.vocabulary import INCIDENT_HEADERS
from tests.comparison import collect_sorted_rows
from tests.rows import (
    LANDING_HEADER,
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    create_df,
    make_incident,
    collect_single_row,
    write_files,
)

SPLIT_BYTES = 16_384
LINE_TEMPLATE = "E{:06d};HURTO;2024;MAYO;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;;\n"
ROWS_PER_SPLIT = SPLIT_BYTES // len(LINE_TEMPLATE.format(0)) + 1
ROWS_PER_FILE = [700, 500, 250, 250] + [1] * 100
TOTAL_ROWS = sum(ROWS_PER_FILE)


@pytest.fixture
def landing(tmp_path, settings) -> str:
    settings(files_maxPartitionBytes=str(SPLIT_BYTES))
    lines = map(LINE_TEMPLATE.format, range(TOTAL_ROWS))
    file_contents = [
        f"{LANDING_HEADER}\n" + "".join(next(lines) for _ in range(row_count))
        for row_count in ROWS_PER_FILE
    ]
    return write_files(
        tmp_path / "landing", {f"{i}.csv": text for i, text in enumerate(file_contents)}
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def count_rows_per_part_file(table_dir: Path) -> list[int]:
    """Return the row count of each part file. Each write task produces one part file."""
    return [
        pq.read_metadata(part_file).num_rows
        for part_file in table_dir.rglob("part-*.parquet")
    ]


def assert_balanced(counts: list[int]) -> None:
    assert sum(counts) == TOTAL_ROWS and max(counts) <= ROWS_PER_SPLIT


@pytest.mark.parametrize("most_collected", [1000, 0])
def test_large_files_get_own_partitions_and_small_files_are_coalesced(
    spark, landing, monkeypatch, most_collected
):
    monkeypatch.setattr(delimited, "_MOST_SPLITS_TO_COLLECT", most_collected)
    df = delimited.read_csv_folder(spark, landing)
    assert_balanced(count_rows_per_partition(df))
    large_split_count = 3 + 2 + 1 + 1
    assert df.rdd.getNumPartitions() <= large_split_count + max(
        2, spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(df.select("ID_EVENTO", "HORA")) == [
        (f"E{i:06d}", 9) for i in range(TOTAL_ROWS)
    ]


def test_gated_load_respects_split_size(spark, landing, tmp_path):
    table = GatedRawTable(spark, str(tmp_path / "table"), CLEANING_SPEC)
    table.start(create_df(spark, [make_incident()], RAW_ARROW_SCHEMA))
    table.load(landing)
    assert_balanced(count_rows_per_part_file(tmp_path / "table/rows/load=1"))
    assert sorted(row.loaded_rows for row in table.report().collect()) == sorted(
        ROWS_PER_FILE
    )


def test_gated_load_respects_split_size_when_decisions_exceed_broadcast_threshold(
    spark, landing, settings, tmp_path
):
    settings(autoBroadcastJoinThreshold="1")
    table = GatedRawTable(spark, str(tmp_path / "table"), CLEANING_SPEC)
    table.start(create_df(spark, [make_incident()], RAW_ARROW_SCHEMA))
    table.load(landing)
    assert_balanced(count_rows_per_part_file(tmp_path / "table/rows/load=1"))
    assert sorted(row.loaded_rows for row in table.report().collect()) == sorted(
        ROWS_PER_FILE
    )


def test_ingest_respects_split_size(spark, landing, tmp_path):
    assert stages.ingest(spark, landing, str(tmp_path / "raw")) == TOTAL_ROWS
    assert_balanced(count_rows_per_part_file(tmp_path / "raw"))


def test_refresh_respects_split_size(spark, landing, tmp_path):
    metrics = LakeRefresh(spark, landing, str(tmp_path / "lake"), CLEANING_SPEC).run()
    assert_balanced(count_rows_per_part_file(tmp_path / "lake/raw"))
    assert [zone_metrics["rows_out"] for zone_metrics in metrics.values()] == [
        TOTAL_ROWS,
        TOTAL_ROWS,
        1,
        1,
    ]


def test_refresh_resumed_at_raw_zone_respects_split_size(spark, landing, tmp_path):
    refresh = LakeRefresh(spark, landing, str(tmp_path / "lake"), CLEANING_SPEC)
    # Simulate an interrupted run: the raw zone has data but no completion marker.
    create_df(spark, [make_incident()], RAW_ARROW_SCHEMA).write.parquet(
        refresh.path("raw")
    )
    refresh.run(resume=True)
    assert_balanced(count_rows_per_part_file(tmp_path / "lake/raw"))
    assert [
        incident_count
        for _, _, incident_count in collect_sorted_rows(refresh.reconcile())
    ] == [TOTAL_ROWS] * 4


def test_refresh_and_analyze_respects_split_size(spark, landing, tmp_path):
    refresh = LakeRefresh(spark, landing, str(tmp_path / "lake"), CLEANING_SPEC)
    assert analysis.refresh_and_analyze(refresh, str(tmp_path / "output")).collect()
    assert_balanced(count_rows_per_part_file(tmp_path / "lake/raw"))
    assert collect_single_row(refresh.read("export"))["incident_count"] == TOTAL_ROWS


def test_untyped_read_with_normalized_headers_respects_split_size(spark, landing):
    df = delimited.normalize_headers(
        delimited.read_csv_folder(spark, landing, infer_types=False), INCIDENT_HEADERS
    )
    assert_balanced(count_rows_per_partition(df))
    assert collect_sorted_rows(df.select("event_id", "event_hour")) == [
        (f"E{i:06d}", "9") for i in range(TOTAL_ROWS)
    ]
