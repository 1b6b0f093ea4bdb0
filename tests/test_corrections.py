"""Test tables updated incrementally from the feed against a pure Python reference implementation."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, raise_error

from blotter.operators.history import build_version_history
from blotter.plans.incremental import LiveFact, apply_monthly_loads
from blotter.plans.rollover import (
    YearlyCleanTable,
    get_dedup_candidates_for_years,
    roll_over_and_compare,
)
from blotter.plans.upsert import CorrectedTable
from blotter.sources.snapshots import ProgressJournal, SnapshotTable
from blotter.vocabulary import DIMENSIONS, INCIDENT_COLUMNS
from tests import plain_python
from tests.comparison import collect_sorted_rows
from tests.plain_python import to_multiset
from tests.rows import (
    FEED_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    create_df,
    make_incident,
    make_dirty_incidents,
    make_dirty_reports,
    report,
)

STORED = make_dirty_incidents(200)
REPORTS = make_dirty_reports(400, ids=300)


def expected_fact(reports: list[dict]) -> Counter:
    records = {
        **plain_python.deduplicate_by_event_id(STORED),
        **plain_python.get_latest_reports(reports),
    }
    return plain_python.fact(plain_python.clean_rows(records.values()), DIMENSIONS)


def init_live_fact(spark, path, **options) -> LiveFact:
    fact_table = LiveFact(spark, str(path), CLEANING_SPEC, **options)
    fact_table.start(create_df(spark, STORED, RAW_ARROW_SCHEMA))
    return fact_table


def test_failed_commit_preserves_previous_snapshot_and_progress(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(spark.range(1), step=0)
    for step in range(1, 5):
        table.commit(table.read().withColumn("id", col("id") + 1), step=step)
    with pytest.raises(Exception, match="lost"):
        table.commit(table.read().filter(raise_error("lost").isNull()), step=5)
    assert (collect_sorted_rows(table.read()), table.require().progress) == (
        [(4,)],
        {"step": 4},
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_truncated_snapshot_metadata_is_ignored(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.commit(spark.range(1))
    (tmp_path / "slot-1").mkdir()
    (tmp_path / "slot-1/_snapshot.json").write_text('{"version": 1, "sch')
    assert table.require().version == 0


def expected_events(reports: list[dict]) -> Counter:
    base_rows = plain_python.deduplicate_by_event_id(STORED)
    latest_reports = plain_python.get_latest_reports(reports)
    expected = [
        {**row, "report_id": None, "change_kind": "kept"}
        for key, row in base_rows.items()
        if key not in latest_reports
    ]
    expected += [
        {**row, "change_kind": "updated" if key in base_rows else "inserted"}
        for key, row in latest_reports.items()
    ]
    return to_multiset(expected, [*INCIDENT_COLUMNS, "report_id", "change_kind"])


def init_events_table(spark, path, **options) -> CorrectedTable:
    table = CorrectedTable(spark, str(path), **options)
    table.start(create_df(spark, STORED, RAW_ARROW_SCHEMA))
    return table


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    table = init_events_table(spark, tmp_path)
    for batch in (REPORTS[200:], REPORTS[:200], REPORTS):
        table.merge(create_df(spark, batch, FEED_ARROW_SCHEMA))
    assert to_multiset(collect_dicts(table.read())) == expected_events(REPORTS)


def test_small_append_writes_one_file_without_rewriting_existing_files(spark, tmp_path):
    table = init_events_table(spark, tmp_path)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    table.append(create_df(spark, REPORTS[:1], FEED_ARROW_SCHEMA))
    mtimes_after = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    (new_file,) = set(mtimes_after) - set(mtimes_before)
    assert (
        mtimes_before.items() < mtimes_after.items()
        and spark.read.parquet(str(new_file)).count() == 1
    )
    assert to_multiset(
        collect_dicts(CorrectedTable(spark, str(tmp_path)).read())
    ) == expected_events(REPORTS[:1])


def test_each_append_matches_reference_and_respects_max_layers(spark, tmp_path):
    table = init_events_table(spark, tmp_path, max_layers=2, max_share=100)
    applied_reports = []
    for batch in (
        REPORTS[300:],
        REPORTS[:100],
        REPORTS[:100],
        [],
        REPORTS[100:200],
        REPORTS[150:320],
        REPORTS[:9],
    ):
        table.append(create_df(spark, batch, FEED_ARROW_SCHEMA))
        applied_reports += batch
        assert to_multiset(collect_dicts(table.read())) == expected_events(
            applied_reports
        )
        assert (
            len(
                {
                    path.rpartition("/")[0]
                    for path in table.read().inputFiles()
                    if "/layers/" in path
                }
            )
            <= 2
        )
    assert (
        len(list(tmp_path.glob("slot-*"))) == 1
        and len(list(tmp_path.glob("layers/[0-9]*"))) == 4
    )


def test_large_layers_are_compacted_into_snapshot_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    table = init_events_table(spark, tmp_path, max_share=0.01)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "commit", lambda *_: 1 / 0)
        table.append(create_df(spark, REPORTS[:200], FEED_ARROW_SCHEMA))
    assert to_multiset(collect_dicts(table.read())) == expected_events(REPORTS[:200])
    table.append(create_df(spark, REPORTS[200:], FEED_ARROW_SCHEMA))
    assert to_multiset(collect_dicts(table.read())) == expected_events(REPORTS)
    assert not any("/layers/" in path for path in table.read().inputFiles())


def test_reinitializing_table_discards_existing_layers(spark, tmp_path):
    init_events_table(spark, tmp_path).append(
        create_df(spark, REPORTS[:1], FEED_ARROW_SCHEMA)
    )
    assert to_multiset(
        collect_dicts(init_events_table(spark, tmp_path).read())
    ) == expected_events([])


def test_merge_rebuckets_table_to_match_shuffle_partitions(spark, tmp_path, settings):
    table = CorrectedTable(spark, str(tmp_path))
    table.start(create_df(spark, STORED, RAW_ARROW_SCHEMA))
    settings(shuffle_partitions="3")
    table.merge(create_df(spark, REPORTS, FEED_ARROW_SCHEMA))
    assert [
        len(list(slot.glob("*.parquet"))) for slot in sorted(tmp_path.iterdir())
    ] == [8, 3]
    assert table.read().count() == len({row["event_id"] for row in STORED + REPORTS})


def test_incremental_fact_rejects_mismatched_as_of_year(spark, tmp_path):
    init_live_fact(spark, tmp_path)
    with pytest.raises(ValueError, match="as_of_year=2025"):
        LiveFact(spark, str(tmp_path), replace(CLEANING_SPEC, as_of_year=2026)).apply(
            create_df(spark, REPORTS, FEED_ARROW_SCHEMA)
        )


def test_incremental_fact_matches_reference_after_each_batch(spark, tmp_path):
    fact_table = init_live_fact(spark, tmp_path, max_layers=2)
    applied_reports = []
    for batch in (
        REPORTS[300:],
        REPORTS[:100],
        REPORTS[:100],
        [],
        REPORTS[100:200],
        REPORTS[150:320],
    ):
        fact_table.apply(create_df(spark, batch, FEED_ARROW_SCHEMA))
        applied_reports += batch
        assert to_multiset(collect_dicts(fact_table.read())) == expected_fact(
            applied_reports
        )


def test_invalid_correction_removes_event_and_valid_correction_restores_it(
    spark, tmp_path
):
    fact_table = LiveFact(spark, str(tmp_path), CLEANING_SPEC, ["offense"])
    fact_table.start(create_df(spark, [make_incident()], RAW_ARROW_SCHEMA))
    fact_table.apply(
        create_df(spark, [report(1, day=1, event_hour="x")], FEED_ARROW_SCHEMA)
    )
    assert collect_sorted_rows(fact_table.read()) == []
    fact_table.apply(
        create_df(
            spark,
            [report(3, day=2, offense="DAÑOS", attempted="si"), report(2, day=2)],
            FEED_ARROW_SCHEMA,
        )
    )
    assert collect_sorted_rows(fact_table.read()) == [("DAÑOS", 1, 0, 1)]


def test_monthly_loads_resume_from_first_incomplete_month(spark, tmp_path, monkeypatch):
    feed_df = create_df(spark, REPORTS, FEED_ARROW_SCHEMA)
    fact_table = init_live_fact(spark, tmp_path)
    original_record = ProgressJournal.record

    def fail_on_february(journal, **progress):
        if "2025-02" in progress["done"]:
            raise OSError("stopped")
        return original_record(journal, **progress)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ProgressJournal, "record", fail_on_february)
        apply_monthly_loads(fact_table, feed_df)
    assert to_multiset(collect_dicts(fact_table.read())) == expected_fact(
        [row for row in REPORTS if row["received_at"].month == 1]
    )

    resumed_table = LiveFact(spark, str(tmp_path), CLEANING_SPEC)
    assert apply_monthly_loads(resumed_table, feed_df) == ["2025-02", "2025-03"]
    assert apply_monthly_loads(resumed_table, feed_df) == []
    extended_reports = [*REPORTS, report(10**6, day=40, event_id="NEW")]
    assert apply_monthly_loads(
        resumed_table, create_df(spark, extended_reports, FEED_ARROW_SCHEMA)
    ) == ["2025-02"]
    assert to_multiset(collect_dicts(resumed_table.read())) == expected_fact(
        extended_reports
    )
    counts_snapshot_df = (
        SnapshotTable(spark, f"{tmp_path}/counts").read().drop("cell_key")
    )
    assert to_multiset(collect_dicts(counts_snapshot_df)) == expected_fact(
        extended_reports
    )


def expected_versions(reports: list[dict]) -> Counter:
    versions_by_event = defaultdict(list)
    for row in sorted(reports, key=lambda row: (row["received_at"], row["report_id"])):
        history = versions_by_event[row["event_id"]]
        if not history or any(
            row[name] != history[-1][name] for name in INCIDENT_COLUMNS
        ):
            history.append(row)
    return Counter(
        (
            event_id,
            version,
            row["report_id"],
            row["received_at"],
            next_row and next_row["received_at"],
        )
        + tuple(row[name] for name in INCIDENT_COLUMNS[1:])
        for event_id, rows in versions_by_event.items()
        if plain_python.standard(event_id)
        for version, (row, next_row) in enumerate(zip(rows, [*rows[1:], None]), start=1)
    )


@pytest.mark.parametrize("segments", [1, 7, 60])
def test_version_history_is_independent_of_hot_key_segmentation(spark, segments):
    rng = random.Random(segments)
    volatile_reports = [
        report(10**5 + i, rng.randrange(3), "HOT", note=rng.choice([None, None, "x"]))
        for i in range(300)
    ]
    stable_reports = [
        report(10**6 + i, i, "STILL", event_hour="1" if i < 150 else "2")
        for i in range(160)
    ]
    reports = REPORTS + volatile_reports + volatile_reports[:30] + stable_reports
    assert to_multiset(
        collect_dicts(
            build_version_history(
                create_df(spark, reports, FEED_ARROW_SCHEMA), segments
            )
        )
    ) == expected_versions(reports)


def test_rollover_matches_full_refresh_without_rewriting_other_partitions(
    spark, tmp_path
):
    rows = make_dirty_incidents(800)
    raw_df = create_df(spark, rows, RAW_ARROW_SCHEMA)
    table = YearlyCleanTable(spark, str(tmp_path), "rolled_incidents")
    next_year_spec = replace(CLEANING_SPEC, as_of_year=2026)
    table.store(raw_df, CLEANING_SPEC)
    files_before = set(tmp_path.glob("event_year=*/*.parquet"))

    changes = {
        row["event_year"]: row["change_kind"]
        for row in collect_dicts(roll_over_and_compare(table, raw_df, next_year_spec))
    }
    assert changes == {
        2005: "expired",
        2024: "unchanged",
        2025: "unchanged",
        2026: "admitted",
    }
    expected = plain_python.clean_rows(
        plain_python.deduplicate_by_event_id(rows).values(), as_of_year=2026
    )
    assert to_multiset(collect_dicts(table.read())) == to_multiset(
        expected, [*INCIDENT_COLUMNS, "time_band"]
    )
    catalog_df = spark.table("rolled_incidents")
    assert to_multiset(collect_dicts(catalog_df)) == to_multiset(
        expected, catalog_df.columns
    )
    files_after = set(tmp_path.glob("event_year=*/*.parquet"))
    assert files_before < files_after and {
        path.parent.name for path in files_after - files_before
    } == {"event_year=2026"}

    table.roll(raw_df, next_year_spec)
    assert set(tmp_path.glob("event_year=*/*.parquet")) == files_after

    spark.sql("DROP TABLE rolled_incidents")
    assert table.read().count() == len(expected)


def test_dedup_candidates_exclude_events_whose_retained_row_is_in_another_year(spark):
    rows = [
        *(make_incident("E1", event_year=year) for year in ("2024", "2026")),
        *(
            make_incident("E2", offense=offense, event_year=year)
            for offense, year in (("A", "2026"), ("B", "2024"))
        ),
        *(
            make_incident(None, offense=offense, event_year="2026")
            for offense in ("A", "B")
        ),
    ]
    candidates_df = get_dedup_candidates_for_years(
        create_df(spark, rows, RAW_ARROW_SCHEMA), [2026]
    )
    assert collect_sorted_rows(candidates_df.select("event_id", "offense")) == [
        ("E2", "A"),
        (None, "A"),
    ]


def test_load_writes_only_changes_and_noop_load_writes_no_data(spark, tmp_path):
    fact_table = init_live_fact(spark, tmp_path)
    initial_files = set(tmp_path.rglob("*.parquet"))
    fact_table.apply(create_df(spark, REPORTS[:50], FEED_ARROW_SCHEMA))
    files_after_load = set(tmp_path.rglob("*.parquet"))
    assert initial_files < files_after_load and all(
        tmp_path / "changes" in path.parents
        for path in files_after_load - initial_files
    )
    for batch in ([], REPORTS[:50]):
        fact_table.apply(create_df(spark, batch, FEED_ARROW_SCHEMA))
    assert set(tmp_path.rglob("*.parquet")) == files_after_load


def test_interrupted_compaction_does_not_double_count(spark, tmp_path, monkeypatch):
    fact_table = init_live_fact(spark, tmp_path, max_layers=1)
    original_commit = SnapshotTable.commit

    def fail_on_counts_commit(table, df, **progress):
        if table.path.endswith("counts"):
            raise OSError("stopped")
        return original_commit(table, df, **progress)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "commit", fail_on_counts_commit)
        fact_table.apply(create_df(spark, REPORTS[:100], FEED_ARROW_SCHEMA))
    fact_table.apply(create_df(spark, REPORTS, FEED_ARROW_SCHEMA))
    assert to_multiset(collect_dicts(fact_table.read())) == expected_fact(REPORTS)
