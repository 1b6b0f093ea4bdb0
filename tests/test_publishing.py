"""Tests for the public release, the star schema and the nowcast."""

import re
from collections import Counter
from datetime import date

import pytest

from blotter.operators.disclosure import pooled_counts
from blotter.operators.nowcast import estimate_growth_factors, compute_nowcast
from blotter.plans.release import publish_release
from blotter.plans.star import (
    DIMENSION_KEYS,
    DIMENSION_ATTRIBUTES,
    StarSchema,
    check_referential_integrity,
)
from blotter.sources.snapshots import ProgressJournal
from blotter.vocabulary import DIMENSIONS
from tests.comparison import collect_sorted_rows
from tests.rows import (
    FACT_ARROW_SCHEMA,
    FEED_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    make_fact_row,
    create_df,
    make_incident,
    make_dirty_facts,
    report,
)

LEVELS = ("department", "offense")


def create_counts_df(spark, *cells: tuple):
    return create_df(
        spark,
        [
            make_fact_row(count, department=department, offense=offense)
            for department, offense, count in cells
        ],
        FACT_ARROW_SCHEMA,
    )


def test_small_cells_roll_up_until_they_reach_min_count(spark, tmp_path):
    cells = [
        ("A", "x", 2),
        ("A", "x", 1),
        ("A", "", 3),
        ("A", None, 4),
        ("A", "y", 2),
        ("A", "z", 2),
    ]
    cells += [
        ("B", "x", 2),
        (None, "x", 1),
        ("C", "x", 0),
        ("C", "y", -7),
        (' "D",\n', "x", 3),
    ]
    release = publish_release(
        create_counts_df(spark, *cells), str(tmp_path), LEVELS, min_count=3
    )
    assert collect_sorted_rows(release.read(spark)) == [
        (0, None, None, 3),
        (1, "A", None, 4),
        (2, ' "D",\n', "x", 3),
        (2, "A", "", 3),
        (2, "A", "x", 3),
        (2, "A", None, 4),
    ]
    assert (release.released, release.withheld) == ({0: 3, 1: 4, 2: 13}, 0)


def test_release_overwrites_previous_and_reports_suppressed_counts_without_publishing_them(
    spark, tmp_path
):
    publish_release(create_counts_df(spark, ("OLD", "x", 9)), str(tmp_path), LEVELS)
    release = publish_release(
        create_counts_df(spark, ("A", "x", 5), ("B", "x", 4)), str(tmp_path), LEVELS
    )
    files = [path.read_text().splitlines() for path in tmp_path.glob("[!._]*")]
    assert release.withheld == 4 and {lines[0] for lines in files} == {
        "depth,DEPTO,DELITO,Cantidad_Crimenes"
    }
    assert [line for lines in files for line in lines[1:]] == ["2,A,x,5"]


def test_count_below_minimum_aborts_release(spark, tmp_path, monkeypatch):
    previous_release = publish_release(
        create_counts_df(spark, ("A", "x", 9)), str(tmp_path), LEVELS
    )
    monkeypatch.setattr(
        "blotter.plans.release.pooled_counts",
        lambda fact_df, levels, _: pooled_counts(fact_df, levels, 1),
    )
    with pytest.raises(ValueError, match="nothing was published"):
        publish_release(create_counts_df(spark, ("B", "x", 4)), str(tmp_path), LEVELS)
    assert collect_sorted_rows(previous_release.read(spark)) == [(2, "A", "x", 9)]


def test_pooling_scans_fact_table_once(spark, data_dir, capsys):
    pooled_df = pooled_counts(spark.read.parquet(f"{data_dir}/incident_counts.parquet"))
    pooled_df.collect()
    pooled_df.explain()
    assert (
        re.sub(r"(?s)== Initial Plan ==.*", "", capsys.readouterr().out).count(
            "FileScan"
        )
        == 1
    )


def totals(rows: list[dict]) -> dict:
    counts = Counter()
    for row in rows:
        counts[tuple(row[name] for name in DIMENSIONS)] += row["incident_count"]
    return dict(counts)


def assert_star_totals_match(star: StarSchema, expected_rows: list[dict]) -> None:
    actual_rows = collect_dicts(star.read())
    assert totals(actual_rows) == totals(expected_rows) and len(actual_rows) == len(
        totals(expected_rows)
    )


def test_overlapping_loads_accumulate_and_keep_surrogate_keys_stable(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    first_load = make_dirty_facts(12)
    second_load = first_load[:5] + make_dirty_facts(12, seed=8)
    star.load("first", create_df(spark, first_load, FACT_ARROW_SCHEMA))
    before = {
        name: collect_sorted_rows(star.dimension(name)) for name in DIMENSION_ATTRIBUTES
    }
    new_member_counts = star.load(
        "second", create_df(spark, second_load, FACT_ARROW_SCHEMA)
    )
    assert (
        StarSchema(spark, str(tmp_path)).load(
            "second", create_df(spark, second_load, FACT_ARROW_SCHEMA)
        )
        == new_member_counts
    )
    assert_star_totals_match(star, first_load + second_load)
    for name, columns in DIMENSION_ATTRIBUTES.items():
        members, expected = collect_sorted_rows(star.dimension(name)), {
            tuple(map(row.get, columns)) for row in first_load + second_load
        }
        assert (
            members[: len(before[name])] == before[name]
            and len(members) - len(before[name]) == new_member_counts[name]
        )
        assert [key for key, *_ in members] == list(range(1, len(expected) + 1))


def test_load_rewrites_only_affected_period_partitions(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    rows = [make_fact_row(event_year=2020), make_fact_row(event_year=2021)]
    star.load("both", create_df(spark, rows, FACT_ARROW_SCHEMA))
    files_before = set(tmp_path.glob("fact/*/*.parquet"))
    assert star.load(
        "late", create_df(spark, rows[1:], FACT_ARROW_SCHEMA)
    ) == dict.fromkeys(DIMENSION_ATTRIBUTES, 0)
    assert {
        path.parent.name
        for path in files_before & set(tmp_path.glob("fact/*/*.parquet"))
    } == {"period_key=1"}
    parquet_df = spark.read.parquet(str(tmp_path / "fact"))
    assert collect_sorted_rows(parquet_df.select("period_key", "incident_count")) == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("once_in_place", [False, True])
def test_interrupted_load_is_atomic(spark, tmp_path, monkeypatch, once_in_place):
    star = StarSchema(spark, str(tmp_path))
    original_record = ProgressJournal.record
    interrupted_load = [make_fact_row(), make_fact_row(offense="DAÑOS")]
    later_load = [make_fact_row(5)]

    def record_or_fail(journal, **entry):
        return (
            1 / 0
            if entry["in_place"] == once_in_place
            else original_record(journal, **entry)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ProgressJournal, "record", record_or_fail)
        star.load("stopped", create_df(spark, interrupted_load, FACT_ARROW_SCHEMA))
    star.load("later", create_df(spark, later_load, FACT_ARROW_SCHEMA))
    assert_star_totals_match(star, interrupted_load * once_in_place + later_load)
    assert star.dimension("offense").count() == 1 + once_in_place


@pytest.mark.parametrize("members", [[1], [1, 2, 2]])
def test_integrity_check_rejects_missing_or_duplicate_dimension_key(spark, members):
    fact_df, slots_df = (
        spark.createDataFrame(zip(keys), f"{DIMENSION_KEYS['slot']} long")
        for keys in ([1, 2], members)
    )
    with pytest.raises(ValueError, match=f"slot_key 2 has {members.count(2)} members"):
        check_referential_integrity(fact_df, {"slot": slots_df})


def test_growth_factors_use_only_mature_months():
    triangle = {(1, 0): 10, (1, 1): 6, (1, 2): 4, (2, 0): 10, (2, 1): 4, (3, 0): 99}
    assert estimate_growth_factors(triangle, 3) == [1.0, 20 / 16, 30 / 20 * 20 / 16]
    assert estimate_growth_factors({(1, 1): 5}, 2) == [1.0, 1.0]


def test_nowcast_counts_only_first_report_of_new_events(spark):
    january = {"event_year": "2025", "month_name": "ENERO"}
    february = {"event_year": "2025", "month_name": "FEBRERO"}
    reports = [
        *[report(1, 30.9, "prompt", **january)] * 2,
        report(2, 31, "late", **january),
        report(3, 40, None, neighborhood="prado", **february),
        report(4, 41, None, **january),
        report(5, 5, "known", **january),
        report(6, 5, "premature", **february),
        report(7, 5, "invalid at first", event_hour="x", **january),
        report(8, 6, "invalid at first", **january),
        report(9, 70, "after the last month", **january),
    ]
    nowcast_df = compute_nowcast(
        create_df(spark, [make_incident("known")], RAW_ARROW_SCHEMA),
        create_df(spark, reports, FEED_ARROW_SCHEMA),
        CLEANING_SPEC,
        last_month=2,
    )
    assert collect_sorted_rows(nowcast_df) == [
        ("CENTRO", date(2025, 1, 1), 2, 1.0, 2.0),
        ("PRADO", date(2025, 2, 1), 1, 2.0, 2.0),
    ]
