"""End-to-end tests from a small landing file to the reports, with results that can be checked by hand."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from blotter.operators.facts import build_incident_fact
from blotter.plans import analysis
from blotter.plans.refresh import ZONES, LakeRefresh
from blotter.sources.parquet import write_parquet
from blotter.spec import CleaningSpec
from tests.comparison import collect_sorted_rows
from tests.rows import LANDING_HEADER, SMALL_LANDING_FILE, CLEANING_SPEC, write_files

EXPECTED_RECONCILIATION = [
    ("clean", 8, 8),
    ("export", 7, 8),
    ("raw", 20, 20),
    ("refined", 7, 8),
]


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(tmp_path / "landing", {"small.csv": SMALL_LANDING_FILE})


class FlakyRefresh(LakeRefresh):
    """A refresh whose first ``failures`` attempts to write the refined table fail mid-write."""

    failures = 1

    def count(self) -> dict:
        if not self.failures:
            return super().count()
        self.failures -= 1
        count_or_error = when(
            col("neighborhood") == "PRADO", raise_error("lost")
        ).otherwise(col("incident_count"))
        fact_df = build_incident_fact(self.read("clean")).withColumn(
            "incident_count", count_or_error
        )
        return {"rows_out": write_parquet(fact_df, self.path("refined"))}


def list_part_files(lake_dir: Path, zone: str) -> set[str]:
    return {path.name for path in (lake_dir / zone).glob("part-*")}


def read_report_rows(output_dir: Path, name: str) -> list[list[str]]:
    (path,) = (output_dir / "reports" / name).glob("*.csv")
    return list(csv.reader(path.open(encoding="utf-8")))


def test_pipeline_produces_reports_and_findings_from_landing_file(
    spark, landing, tmp_path
):
    refresh = LakeRefresh(spark, landing, str(tmp_path / "lake"), CLEANING_SPEC)
    metrics = refresh.run()
    assert [metrics[zone]["rows_out"] for zone in ZONES] == [20, 8, 7, 7]
    assert list(metrics["clean"]["removed_by_rule"].values()) == [
        1,
        2,
        1,
        1,
        1,
        1,
        2,
        1,
        2,
    ]
    assert list(metrics["clean"]["null_counts"].values()) == [
        0,
        2,
        1,
        1,
        1,
        1,
        0,
        1,
        1,
        1,
        17,
        14,
        19,
    ]
    assert not list((tmp_path / "lake").rglob("_temporary"))

    output_dir = tmp_path / "output"
    for _ in range(2):
        findings = analysis.analyze(spark, refresh.path("export"), str(output_dir))
    assert read_report_rows(output_dir, "neighborhoods") == [
        [
            "BARRIO_MONTEVIDEO",
            "Cantidad_Crimenes",
            "Tentativa_SI",
            "Tentativa_NO",
            "Tasa_Interception_%",
        ],
        ["CENTRO", "3", "1", "2", "33.33"],
        ["CORDÓN", "2", "1", "1", "50.0"],
        ["PRADO", "2", "0", "2", "0.0"],
    ]
    assert read_report_rows(output_dir, "offenses")[1:] == [
        ["HURTO", "4"],
        ["RAPIÑA", "2"],
        ["LESIONES; LEVES", "1"],
    ]
    months = [month for _, month, _ in read_report_rows(output_dir, "months")[1:]]
    assert months == ["MARZO", "ENERO", "FEBRERO", "SEPTIEMBRE", "SETIEMBRE", "ENERO"]
    assert (
        findings["executive_summary"]["incident_count"],
        findings["executive_summary"]["fact_rows"],
    ) == (7, 6)
    assert findings["peak_month_year"] == {
        "month_name": "ENERO",
        "event_year": 2023,
        "incident_count": 2,
    }
    chart_totals_df = (
        analysis.read_charts(spark, str(output_dir / "charts"))
        .groupBy("chart")
        .agg(F.count("*"), F.sum("amount"))
    )
    assert collect_sorted_rows(chart_totals_df) == [
        ("attempts", 6, 7),
        ("heatmap", 15, 7),
        ("neighborhoods", 3, 7),
        ("offenses", 3, 7),
        ("timeline", 5, 6),
    ]


def test_rerun_with_input_split_across_files_gives_same_export(
    spark, landing, tmp_path
):
    lake_dir = str(tmp_path / "lake")
    first_refresh = LakeRefresh(spark, landing, lake_dir, CLEANING_SPEC)
    first_refresh.run()
    expected = collect_sorted_rows(first_refresh.read("export"))

    header, *lines = SMALL_LANDING_FILE.splitlines(keepends=True)
    split_landing_dir = write_files(
        tmp_path / "divided",
        {f"{i}.csv": header + "".join(lines[i::3]) for i in range(3)},
    )
    second_refresh = LakeRefresh(spark, split_landing_dir, lake_dir, CLEANING_SPEC)
    second_refresh.run()
    assert collect_sorted_rows(second_refresh.read("export")) == expected


@pytest.mark.parametrize("files", [{"a.csv": LANDING_HEADER + "\n"}, {}])
def test_empty_input_produces_empty_zones(spark, tmp_path, files):
    refresh = LakeRefresh(
        spark,
        write_files(tmp_path / "landing", files),
        str(tmp_path / "lake"),
        CLEANING_SPEC,
    )
    refresh.run()
    assert collect_sorted_rows(refresh.reconcile()) == [
        (zone, 0, 0) for zone in sorted(ZONES)
    ]


def test_rules_for_missing_columns_can_be_skipped(spark, tmp_path):
    csv_text = "BARRIO_MONTEVIDEO;MES;AÑO;DELITO;JURISDICCION;TENTATIVA\nA;MAYO;2024;X;J;1\nA;MAYO;2024;X;J;0\n"
    landing_dir = write_files(tmp_path / "landing", {"a.csv": csv_text})
    refresh = LakeRefresh(
        spark, landing_dir, str(tmp_path / "lake"), CLEANING_SPEC, pad_columns=False
    )
    refresh.run()
    assert collect_sorted_rows(refresh.read("export")) == [
        ("A", "MAYO", 2024, "X", "J", 1, 1, 2)
    ]


def test_failed_stage_is_retried_within_run(spark, landing, tmp_path):
    refresh = FlakyRefresh(spark, landing, str(tmp_path / "lake"), CLEANING_SPEC)
    refresh.run()
    assert collect_sorted_rows(refresh.reconcile()) == EXPECTED_RECONCILIATION


def test_interrupted_run_resumes_at_failed_stage(spark, landing, tmp_path):
    lake_dir = tmp_path / "lake"
    LakeRefresh(spark, landing, str(lake_dir), CleaningSpec(as_of_year=2023)).run()
    old_export_files = list_part_files(lake_dir, "export")
    with pytest.raises(Exception, match="lost"):
        FlakyRefresh(spark, landing, str(lake_dir), CLEANING_SPEC).run(
            resume=True, retries=0
        )
    completed_zone_files = {
        zone: list_part_files(lake_dir, zone) for zone in ("raw", "clean")
    }
    assert (
        list_part_files(lake_dir, "refined") == set()
        and list_part_files(lake_dir, "export") == old_export_files
    )

    refresh = LakeRefresh(spark, landing, str(lake_dir), CLEANING_SPEC)
    refresh.run(resume=True)
    assert {
        zone: list_part_files(lake_dir, zone) for zone in completed_zone_files
    } == completed_zone_files
    assert collect_sorted_rows(refresh.reconcile()) == EXPECTED_RECONCILIATION
