import json

import pytest

from blotter import cli
from blotter.plans.incremental import LiveFact
from blotter.plans.rollover import YearlyCleanTable
from blotter.plans.upsert import CorrectedTable
from blotter.streaming.counts import RejectionMonitor
from tests.rows import (
    FEED_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    SMALL_LANDING_FILE,
    CLEANING_SPEC,
    make_incident,
    collect_single_row,
    report,
    store,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session, expanding ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command: str) -> str:
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


def test_audit_refresh_and_analyze(run, tmp_path):
    write_files(tmp_path / "landing", {"small.csv": SMALL_LANDING_FILE})
    assert "OBSERVACIONES" in run("audit --landing @landing")
    assert (
        json.loads(run("refresh --landing @landing --lake @lake --as-of-year 2025"))[
            "clean"
        ]["rows_out"]
        == 8
    )
    result = json.loads(
        run("analyze --export @lake/export --output @output --department CANELONES")
    )
    assert result["leader_gap"] == {
        "neighborhood": "COSTA",
        "incident_count": 1,
        "gap": None,
    }


def test_chain_gate_and_ingest_typed(spark, run, tmp_path):
    write_files(tmp_path / "landing", {"small.csv": SMALL_LANDING_FILE})
    result = json.loads(
        run("chain --landing @landing --lake @lake --output @output --as-of-year 2025")
    )
    assert (result["incident_count"], result["top_neighborhood"], result["gap"]) == (
        7,
        "CENTRO",
        1,
    )
    assert {path.name for path in (tmp_path / "output").iterdir()} == {
        "reports",
        "charts",
    }
    assert "held" in run(
        "gate --raw @lake/raw --landing @landing --table @gated --factor 0.5 --as-of-year 2025"
    )
    assert "stored_type" in run("ingest-typed --landing @landing --table @typed")


def test_stateful_commands_can_be_rerun(spark, run, tmp_path):
    store(
        tmp_path / "raw/0.parquet",
        [make_incident(event_year="2005"), make_incident("E2", offense=None)],
        RAW_ARROW_SCHEMA,
    )
    store(
        tmp_path / "feed/0.parquet",
        [report(1, day=0, event_id="E2")],
        FEED_ARROW_SCHEMA,
    )
    run("quarantine --raw @raw --clean @clean --quarantine @removed --as-of-year 2025")
    for year in (2025, 2026):
        run("merge --raw @raw --feed @feed --table @events")
        run("update-fact --raw @raw --feed @feed --table @fact --as-of-year 2025")
        run("stream upsert --source @feed --folder @upserted --raw @raw")
        run("stream monitor --source @feed --folder @monitor --as-of-year 2025")
        run(f"roll --raw @raw --table @yearly --as-of-year {year}")

    assert (
        collect_single_row(spark.read.parquet(f"{tmp_path}/removed"))["rule_name"]
        == "null_offense"
    )
    assert (
        collect_single_row(
            CorrectedTable(spark, f"{tmp_path}/events")
            .read()
            .filter("change_kind = 'updated'")
        )["event_id"]
        == "E2"
    )
    assert LiveFact(spark, f"{tmp_path}/fact", CLEANING_SPEC).read().count() == 2
    assert (
        collect_single_row(
            RejectionMonitor(spark, f"{tmp_path}/monitor", CLEANING_SPEC).read()
        )["report_count"]
        == 1
    )
    assert YearlyCleanTable(spark, f"{tmp_path}/yearly").read().isEmpty()


def test_repaired_rows_propagate_to_release_and_star_schema(run, tmp_path):
    store(
        tmp_path / "raw/0.parquet",
        [make_incident(), make_incident("E2", event_hour="9:30")],
        RAW_ARROW_SCHEMA,
    )
    assert json.loads(run("repair --raw @raw --lake @lake --as-of-year 2025")) == {
        "repaired_rows": 1
    }
    release_summary = json.loads(
        run(
            "release --fact @lake/fact-1 --folder @public --min-count 2 --hierarchy offense"
        )
    )
    assert release_summary == {"released_by_depth": {"0": 0, "1": 2}, "withheld": 0}
    assert set(
        json.loads(
            run("load-star --fact @lake/fact-1 --star @star --name first")
        ).values()
    ) == {1}


def test_query_prints_or_writes_result(spark, run, tmp_path):
    store(tmp_path / "incidents.parquet", [make_incident()], RAW_ARROW_SCHEMA)
    assert "rows_removed" in run("query cleaning_summary --data @")
    run("query cleaning_summary --data @ --output @summary")
    assert (
        collect_single_row(spark.read.parquet(f"{tmp_path}/summary"))["rows_out"] == 1
    )
