"""Tests for repairing quarantined rows and moving them to the clean table."""

import pytest

from blotter.plans.repair import RepairableLake
from blotter.sources.snapshots import ProgressJournal
from blotter.vocabulary import DIMENSIONS, INCIDENT_COLUMNS
from tests import plain_python
from tests.comparison import collect_sorted_rows
from tests.plain_python import to_multiset
from tests.rows import (
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    create_df,
    make_incident,
    collect_single_row,
)

VALID_ROWS = [
    make_incident(f"V{i}", jurisdiction=name)
    for i, name in enumerate(["J3", "J2", "J2", "J3", "J1"])
]
REPAIRABLE_ROWS = [
    make_incident("year", event_year=" 2.019 "),
    make_incident("short", month_name="set."),
    make_incident("number", month_name="09"),
    make_incident("time", event_hour="07:59"),
    make_incident(
        None,
        event_year="2.024",
        month_name="12",
        event_hour="0:00",
        jurisdiction="n/a",
        neighborhood=" centro",
    ),
]
UNREPAIRABLE_ROWS = [
    make_incident("year", offense="ROBO", event_year="2.019"),
    make_incident("too old", event_year="2.004"),
    make_incident("no month", month_name="13"),
    make_incident("three digits", month_name="012"),
    make_incident("no hour", event_hour="24:00"),
    make_incident("no minute", event_hour="7:60"),
    make_incident("nowhere", jurisdiction=None, neighborhood="PRADO"),
    make_incident("half mended", month_name=" ene", offense=""),
]


@pytest.fixture
def lake(spark, tmp_path) -> RepairableLake:
    repairable_lake = RepairableLake(spark, str(tmp_path), CLEANING_SPEC)
    repairable_lake.start(
        create_df(
            spark, VALID_ROWS + REPAIRABLE_ROWS + UNREPAIRABLE_ROWS, RAW_ARROW_SCHEMA
        )
    )
    return repairable_lake


def snapshot_lake(lake: RepairableLake) -> list:
    return [
        collect_sorted_rows(df) for df in (lake.clean(), lake.quarantine(), lake.fact())
    ]


def test_repair_moves_repaired_rows_and_leaves_others_unchanged(lake, tmp_path):
    valid_files = set(tmp_path.glob("clean/*/*.parquet"))
    assert lake.repair() == len(REPAIRABLE_ROWS)
    columns = [
        "event_id",
        "event_year",
        "month_name",
        "event_hour",
        "jurisdiction",
        "repaired_columns",
    ]
    assert collect_sorted_rows(lake.repair_log().select(columns)) == [
        ("number", 2024, "SEPTIEMBRE", 9, "J1", "month_name"),
        ("short", 2024, "SETIEMBRE", 9, "J1", "month_name"),
        ("time", 2024, "MAYO", 7, "J1", "event_hour"),
        ("year", 2019, "MAYO", 9, "J1", "event_year"),
        (
            None,
            2024,
            "DICIEMBRE",
            0,
            "J2",
            "event_year,month_name,event_hour,jurisdiction",
        ),
    ]
    log_entry = collect_single_row(lake.repair_log().filter("event_id = 'year'"))
    assert (
        log_entry["raw_values"]["event_year"],
        log_entry["repairs"]["event_year"],
    ) == (" 2.019 ", "2019")
    assert to_multiset(
        collect_dicts(lake.quarantine()), INCIDENT_COLUMNS
    ) == to_multiset(UNREPAIRABLE_ROWS)
    assert (
        collect_single_row(lake.quarantine().filter("event_id = 'year'"))["rule_name"]
        == "duplicate"
    )
    assert lake.clean().count() == len(
        VALID_ROWS + REPAIRABLE_ROWS
    ) and valid_files < set(tmp_path.glob("clean/*/*.parquet"))
    assert to_multiset(collect_dicts(lake.fact())) == plain_python.fact(
        collect_dicts(lake.clean()), DIMENSIONS
    )


def test_repair_is_atomic_and_idempotent(lake, monkeypatch):
    before = snapshot_lake(lake)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ProgressJournal, "record", lambda *_, **progress: 1 / 0)
        lake.repair()
    assert snapshot_lake(lake) == before and lake.repair_log().isEmpty()
    assert lake.repair() == len(REPAIRABLE_ROWS)
    after = snapshot_lake(lake)
    assert (lake.repair(), snapshot_lake(lake), lake.repair_log().count()) == (
        0,
        after,
        len(REPAIRABLE_ROWS),
    )
