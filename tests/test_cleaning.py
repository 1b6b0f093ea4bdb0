from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from blotter.operators import cleaning, dedup, quality
from blotter.operators.facts import build_incident_fact
from blotter.plans import stages
from blotter.spec import CleaningSpec
from blotter.vocabulary import BASE_DIMENSIONS, INCIDENT_COLUMNS, MEASURES
from tests import plain_python
from tests.comparison import collect_sorted_rows
from tests.plain_python import to_multiset
from tests.rows import (
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    create_df,
    make_incident,
    make_dirty_incidents,
    collect_single_row,
)

DIRTY_INCIDENTS = make_dirty_incidents(1500, seed=11)
CLEAN_COLUMNS = (*INCIDENT_COLUMNS, "time_band")
EXPECTED_CLEAN_ROWS = plain_python.clean_rows(
    plain_python.deduplicate_by_event_id(DIRTY_INCIDENTS).values()
)


@pytest.mark.parametrize("partitions", [1, 13])
def test_cleaning_matches_python_reference_regardless_of_partitioning(
    spark, partitions
):
    clean_df = cleaning.clean_incidents(
        create_df(spark, DIRTY_INCIDENTS, RAW_ARROW_SCHEMA).repartition(partitions),
        CLEANING_SPEC,
    )
    assert to_multiset(collect_dicts(clean_df), CLEAN_COLUMNS) == to_multiset(
        EXPECTED_CLEAN_ROWS, CLEAN_COLUMNS
    )


def test_column_pruning_does_not_change_remaining_columns(spark):
    clean_df = cleaning.clean_incidents(
        create_df(spark, DIRTY_INCIDENTS, RAW_ARROW_SCHEMA),
        CLEANING_SPEC,
        needed=["attempted"],
    )
    assert "note" not in clean_df.columns
    assert to_multiset(collect_dicts(clean_df)) == to_multiset(
        EXPECTED_CLEAN_ROWS, clean_df.columns
    )


def test_dedup_keeps_first_row_by_code_point_with_nulls_last(spark):
    rows = [
        make_incident(offense=offense) for offense in (None, "\U0001f6a8", "\uffee")
    ]
    assert (
        collect_single_row(
            dedup.dedup_by_key(create_df(spark, rows, RAW_ARROW_SCHEMA))
        )["offense"]
        == "\uffee"
    )


def test_event_is_dropped_when_dedup_keeps_invalid_row(spark):
    assert cleaning.clean_incidents(
        create_df(
            spark, [make_incident(), make_incident(event_hour="24")], RAW_ARROW_SCHEMA
        ),
        CLEANING_SPEC,
    ).isEmpty()


def test_null_id_and_each_null_marker_spelling_are_distinct_dedup_keys(spark):
    rows = [
        make_incident(event_id, event_hour=str(hour))
        for hour in (1, 2)
        for event_id in (None, "NA", "na")
    ]
    assert [
        row["event_id"]
        for row in collect_dicts(
            cleaning.clean_incidents(
                create_df(spark, rows, RAW_ARROW_SCHEMA), CLEANING_SPEC
            )
        )
    ] == [None] * 3


def test_dedup_without_id_column_removes_only_exact_duplicates(spark):
    raw_df = create_df(
        spark,
        [make_incident(), make_incident(), make_incident(offense="hurto")],
        RAW_ARROW_SCHEMA,
    ).drop("event_id")
    assert cleaning.clean_incidents(raw_df, CLEANING_SPEC).count() == 2
    assert Counter(
        row["is_duplicate"] for row in collect_dicts(dedup.mark_duplicates(raw_df))
    ) == {False: 2, True: 1}


def test_mark_duplicates_handles_hot_keys(spark):
    rows = [make_incident(event_hour=str(i % 7)) for i in range(40)] + [
        make_incident("E2")
    ] * 2
    raw_df = create_df(spark, rows, RAW_ARROW_SCHEMA).repartition(4)
    marked_df = dedup.mark_duplicates(raw_df, hot_rows=5)
    assert marked_df.count() == 42
    assert collect_sorted_rows(
        marked_df.filter("NOT is_duplicate").drop("is_duplicate")
    ) == collect_sorted_rows(dedup.deduplicate(raw_df))


def test_rules_and_dimensions_skip_missing_columns(spark):
    raw_df = create_df(
        spark, [make_incident(event_hour="junk")], RAW_ARROW_SCHEMA
    ).select(*BASE_DIMENSIONS, "attempted")
    assert build_incident_fact(
        cleaning.clean_incidents(raw_df, CLEANING_SPEC)
    ).columns == [*BASE_DIMENSIONS, *MEASURES]
    assert [
        row["rows_removed"]
        for row in collect_dicts(quality.build_rejection_funnel(raw_df, CLEANING_SPEC))
    ] == [0] * 9


def test_build_fact_raises_on_missing_attempted_column(spark):
    clean_df = cleaning.clean_incidents(
        create_df(spark, [make_incident()], RAW_ARROW_SCHEMA).drop("attempted"),
        CLEANING_SPEC,
    )
    with pytest.raises(ValueError, match="attempted"):
        build_incident_fact(clean_df)


@pytest.mark.parametrize("flags", ["true, false, NULL", "1, 2, NULL"])
def test_boolean_and_integer_flags_are_normalized_to_strings(spark, flags):
    normalized_df = cleaning.normalize_flag(
        spark.sql(f"SELECT explode(array({flags})) AS attempted")
    )
    assert [row["attempted"] for row in collect_dicts(normalized_df)] == [
        "SI",
        "NO",
        "NO",
    ]


def test_extra_columns_pass_through_with_null_markers_replaced(spark):
    raw_df = create_df(spark, [make_incident()], RAW_ARROW_SCHEMA).withColumns(
        {"NRO.LOTE": lit(" n/a"), "batch": lit(7)}
    )
    row = collect_single_row(cleaning.clean_incidents(raw_df, CLEANING_SPEC))
    assert (row["NRO.LOTE"], row["batch"]) == (None, 7)


def test_year_window_ends_at_as_of_year(spark):
    raw_df = create_df(
        spark,
        [make_incident(f"E{year}", event_year=str(year)) for year in range(2008, 2014)],
        RAW_ARROW_SCHEMA,
    )
    clean_df = cleaning.clean_incidents(
        raw_df, CleaningSpec(as_of_year=2012, lookback_years=2)
    )
    assert sorted(row["event_year"] for row in collect_dicts(clean_df)) == [
        2010,
        2011,
        2012,
    ]
    assert CleaningSpec().years[-1] == date.today().year


def test_cleaning_report_accounts_for_every_raw_row(spark, tmp_path):
    deduped_rows = plain_python.deduplicate_by_event_id(DIRTY_INCIDENTS).values()
    report = stages.write_clean_table(
        create_df(spark, DIRTY_INCIDENTS, RAW_ARROW_SCHEMA),
        str(tmp_path / "clean"),
        CLEANING_SPEC,
    )

    rejected_by_rule = Counter(
        filter(None, map(plain_python.failed_rule, deduped_rows))
    )
    assert report.removed_by_rule == {
        "duplicate": len(DIRTY_INCIDENTS) - len(deduped_rows),
        **rejected_by_rule,
    }
    for name in INCIDENT_COLUMNS:
        assert report.null_counts[name] == sum(
            plain_python.standard(row[name]) is None for row in deduped_rows
        )
    assert (report.rows_in, report.rows_out) == (
        len(DIRTY_INCIDENTS),
        len(EXPECTED_CLEAN_ROWS),
    )
    assert report.removed_pct == pytest.approx(
        100 * sum(report.removed_by_rule.values()) / len(DIRTY_INCIDENTS)
    )


def test_raw_rows_are_split_between_clean_and_quarantine_with_hot_key(spark, tmp_path):
    rows = DIRTY_INCIDENTS + [
        make_incident(None, event_hour=str(i % 3)) for i in range(800)
    ]
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    stages.write_clean_and_quarantine(
        create_df(spark, rows, RAW_ARROW_SCHEMA).repartition(7),
        clean_path,
        quarantine_path,
        CLEANING_SPEC,
    )

    deduped_rows = list(plain_python.deduplicate_by_event_id(rows).values())
    valid_rows = [row for row in deduped_rows if plain_python.failed_rule(row) is None]
    quarantined_rows = collect_dicts(spark.read.parquet(quarantine_path))
    assert to_multiset(quarantined_rows, INCIDENT_COLUMNS) == to_multiset(
        rows, INCIDENT_COLUMNS
    ) - to_multiset(valid_rows, INCIDENT_COLUMNS)
    assert sum(row["rule_name"] == "duplicate" for row in quarantined_rows) == len(
        rows
    ) - len(deduped_rows)
    assert to_multiset(collect_dicts(spark.read.parquet(clean_path))) == to_multiset(
        plain_python.clean_rows(valid_rows), CLEAN_COLUMNS
    )
