"""Edge case tests for fact table analysis: ties, single-row inputs and constant series."""

from datetime import date

import numpy as np
import pytest

from blotter.operators import facts, panels, rankings, series, summaries
from blotter.vocabulary import STANDARD_MONTH_NUMBERS
from tests.comparison import collect_sorted_rows
from tests.rows import (
    FACT_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    make_fact_row,
    create_df,
    make_dirty_facts,
    collect_single_row,
)

MONTHS = list(STANDARD_MONTH_NUMBERS)


def create_monthly_fact_df(spark, counts: list[int]):
    rows = [
        make_fact_row(count, event_year=2023 + i // 12, month_name=MONTHS[i % 12])
        for i, count in enumerate(counts)
    ]
    return create_df(spark, rows, FACT_ARROW_SCHEMA)


def test_offense_shares_break_ties_by_name_and_use_top_ten_total(spark):
    fact_df = create_df(
        spark,
        [make_fact_row(offense=name) for name in "KJIHGFEDCBA"],
        FACT_ARROW_SCHEMA,
    )
    assert collect_sorted_rows(rankings.compute_offense_shares(fact_df)) == [
        (rank, name, 1, 10.0) for rank, name in enumerate("ABCDEFGHIJ", 1)
    ]
    assert rankings.compute_offense_shares(fact_df, k=None).count() == 11
    assert collect_single_row(rankings.offense_concentration(fact_df)) == {
        "top3_count": 3,
        "top10_count": 10,
        "share_pct": 30.0,
    }


@pytest.mark.parametrize(("names", "gap"), [("A", None), ("BA", 0), ("AAB", 1)])
def test_leader_gap(spark, names, gap):
    leader = collect_single_row(
        rankings.leader_gap(
            create_df(
                spark,
                [make_fact_row(neighborhood=name) for name in names],
                FACT_ARROW_SCHEMA,
            )
        )
    )
    assert (leader["neighborhood"], leader["gap"]) == ("A", gap)


def test_rate_extremes_skip_zero_count_neighborhoods_and_break_ties_by_rank(spark):
    rows = [
        make_fact_row(2, 1, neighborhood="A"),
        make_fact_row(4, 2, neighborhood="B"),
        make_fact_row(0, 0, neighborhood="C"),
    ]
    extremes = collect_single_row(
        rankings.attempt_rate_extremes(create_df(spark, rows, FACT_ARROW_SCHEMA))
    )
    assert (extremes["best_neighborhood"], extremes["worst_neighborhood"]) == ("B", "B")
    assert rankings.attempt_rate_extremes(
        create_df(spark, rows[2:], FACT_ARROW_SCHEMA)
    ).isEmpty()


def test_null_neighborhood_counts_toward_total_but_is_not_ranked(spark):
    fact_df = create_df(
        spark,
        [make_fact_row(3, neighborhood=None), make_fact_row(1, neighborhood="A")],
        FACT_ARROW_SCHEMA,
    )
    concentration = collect_single_row(
        rankings.compute_neighborhood_concentration(fact_df)
    )
    assert (concentration["top_neighborhood"], concentration["top3_share_pct"]) == (
        "A",
        25.0,
    )


def test_monthly_series_includes_only_mapped_september_spellings(spark):
    fact_df = create_df(
        spark,
        [
            make_fact_row(1, month_name="SEPTIEMBRE"),
            make_fact_row(2, month_name="SETIEMBRE"),
        ],
        FACT_ARROW_SCHEMA,
    )
    assert collect_sorted_rows(series.build_monthly_series(fact_df)) == [
        (date(2024, 9, 1), 3)
    ]
    assert collect_sorted_rows(
        series.build_monthly_series(fact_df, months=STANDARD_MONTH_NUMBERS)
    ) == [(date(2024, 9, 1), 1)]


def test_linear_trend_matches_numpy(spark):
    counts = [5, 9, 4, 12, 8, 15, 3, 20, 11, 18, 25, 14, 30, 22]
    days = [
        (date(2023 + i // 12, i % 12 + 1, 1) - date(2023, 1, 1)).days
        for i in range(len(counts))
    ]
    trend = collect_single_row(
        series.linear_trend(
            series.build_monthly_series(create_monthly_fact_df(spark, counts))
        )
    )
    assert [trend["slope"], trend["intercept"]] == pytest.approx(
        list(np.polyfit(days, counts, 1))
    )
    assert trend["r_squared"] == pytest.approx(np.corrcoef(days, counts)[0, 1] ** 2)
    assert trend["direction"] == "CRECIENTE"


@pytest.mark.parametrize("level", [7, 10**14 + 1])
def test_constant_series_has_exactly_zero_slope_and_change(spark, level):
    fact_df = create_monthly_fact_df(spark, [level] * 24)
    trend = collect_single_row(
        series.linear_trend(series.build_monthly_series(fact_df))
    )
    assert (trend["slope"], trend["r_squared"], trend["direction"]) == (
        0.0,
        None,
        "DECRECIENTE",
    )
    assert collect_single_row(series.compute_first_last_change(fact_df)) == {
        "base_year": 2023,
        "change_pct": 0.0,
        "direction": "REDUCCION",
    }
    assert (
        collect_single_row(series.month_extremes(series.build_monthly_series(fact_df)))[
            "busiest_month"
        ]
        == "2023-01"
    )


def test_single_month_has_null_trend_and_change(spark):
    fact_df = create_monthly_fact_df(spark, [4])
    assert (
        collect_single_row(series.fit_trend_line(series.build_monthly_series(fact_df)))[
            "fitted_count"
        ]
        is None
    )
    assert (
        collect_single_row(panels.fit_panel_trends(fact_df, CLEANING_SPEC.years))[
            "slope"
        ]
        is None
    )
    assert set(
        collect_single_row(series.compute_first_last_change(fact_df)).values()
    ) == {None}


def test_pivot_infers_years_and_keeps_calendar_order(spark):
    rows = [
        make_fact_row(1, month_name="OCTUBRE"),
        make_fact_row(2, month_name="SETIEMBRE", event_year=2020),
        make_fact_row(month_name="X"),
    ]
    assert collect_dicts(
        series.pivot_months_by_year(create_df(spark, rows, FACT_ARROW_SCHEMA))
    ) == [
        {"month_name": "SETIEMBRE", "month_position": 9, "y2020": 2, "y2024": 0},
        {"month_name": "OCTUBRE", "month_position": 11, "y2020": 0, "y2024": 1},
    ]


@pytest.mark.parametrize(("count", "spikes"), [(5, 0), (6, 1)])
def test_spike_threshold_is_exclusive(spark, count, spikes):
    assert (
        panels.detect_monthly_spikes(
            create_monthly_fact_df(spark, [1, 3] * 6 + [count]), CLEANING_SPEC.years
        ).count()
        == spikes
    )


def test_executive_summary_matches_montevideo_department_summary(spark):
    fact_df = create_df(spark, make_dirty_facts(400), FACT_ARROW_SCHEMA)
    summary = collect_single_row(
        summaries.executive_summary(facts.filter_department(fact_df))
    )
    department_row = collect_single_row(
        summaries.summarize_departments(fact_df).filter("department = 'MONTEVIDEO'")
    )
    common_columns = summary.keys() & department_row.keys()
    assert len(common_columns) == 6 and all(
        summary[name] == department_row[name] for name in common_columns
    )


def test_department_filter_keeps_all_rows_when_column_is_missing(spark):
    assert (
        facts.filter_department(
            create_df(
                spark, [make_fact_row(department="SALTO")], FACT_ARROW_SCHEMA
            ).drop("department")
        ).count()
        == 1
    )
