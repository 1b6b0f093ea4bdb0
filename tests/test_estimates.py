"""Test approximate aggregations and sampling against exact counts."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from blotter.operators.sampling import stratified_sample
from blotter.operators.sketches import DELAY_QUANTILES
from blotter.queries import quality, tables
from blotter.vocabulary import MONTH_NUMBERS
from tests import plain_python
from tests.comparison import collect_sorted_rows
from tests.plain_python import to_multiset, number, standard
from tests.rows import collect_dicts, store_odd_tables


@pytest.fixture(scope="module", params=["usual", "odd"])
def folder(request, data_dir, tmp_path_factory) -> str:
    return (
        data_dir
        if request.param == "usual"
        else store_odd_tables(tmp_path_factory.mktemp("odd"))
    )


def test_column_cardinality_is_within_five_percent(spark, folder):
    raw_table = tables.read_incidents(spark, folder).toArrow()
    profile = collect_sorted_rows(quality.approx_column_cardinality(spark, folder))
    assert [name for name, *_ in profile] == sorted(raw_table.column_names)
    for name, non_null_count, estimate in profile:
        values = raw_table[name].drop_null().to_pylist()
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_subtotals_count_each_event_once(spark, folder):
    ids_by_cell = defaultdict(list)
    for row in collect_dicts(tables.read_incidents(spark, folder)) + collect_dicts(
        tables.feed(spark, folder)
    ):
        jurisdiction = standard(row["jurisdiction"])
        year = number(row["event_year"])
        if standard(row["event_id"]) and jurisdiction and 2005 <= year <= 2025:
            for cell in (
                (jurisdiction, year),
                (jurisdiction, None),
                (None, year),
                (None, None),
            ):
                ids_by_cell[cell].append(row["event_id"])
    cells = collect_sorted_rows(quality.approx_distinct_events(spark, folder))
    assert len(cells) == len(ids_by_cell)
    for jurisdiction, year, row_count, estimate in cells:
        assert row_count == len(ids_by_cell[jurisdiction, year])
        assert estimate == pytest.approx(
            len(set(ids_by_cell[jurisdiction, year])), rel=0.05, abs=3
        )


def test_delay_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    delays = defaultdict(list)
    for row in plain_python.clean_rows(
        plain_python.deduplicate_reports(collect_dicts(tables.feed(spark, folder)))
    ):
        event_month_start = date(row["event_year"], MONTH_NUMBERS[row["month_name"]], 1)
        delays[row["jurisdiction"]].append(
            (row["received_at"].date() - event_month_start).days
        )
    result = collect_dicts(quality.approx_reporting_delay(spark, folder))
    report_counts = {row["jurisdiction"]: row["report_count"] for row in result}
    assert report_counts == {
        jurisdiction: len(days) for jurisdiction, days in delays.items()
    }
    for row in result:
        days = delays[row["jurisdiction"]]
        for name, quantile in DELAY_QUANTILES.items():
            assert row[name] in days
            assert sum(day < row[name] for day in days) <= (quantile + 0.01) * len(days)
            assert sum(day <= row[name] for day in days) >= (quantile - 0.01) * len(
                days
            )


def test_review_sample_is_unbiased_subset_with_exact_stratum_sizes(spark, folder):
    clean_rows = [
        row for row in collect_dicts(tables.clean(spark, folder)) if row["event_id"]
    ]
    sample = collect_dicts(quality.review_sample(spark, folder))
    stratum_sizes = Counter(row["jurisdiction"] for row in clean_rows)
    quotas = {name: math.ceil(size / 100) for name, size in stratum_sizes.items()}
    assert Counter(row["jurisdiction"] for row in sample) == quotas
    assert all(
        row["jurisdiction_rows"] == stratum_sizes[row["jurisdiction"]] for row in sample
    )
    assert to_multiset(sample, list(clean_rows[0])) <= to_multiset(clean_rows)
    for column in ("event_year", "time_band"):
        expected = Counter()
        for row in clean_rows:
            expected[row[column]] += (
                quotas[row["jurisdiction"]] / stratum_sizes[row["jurisdiction"]]
            )
        observed = Counter(row[column] for row in sample)
        assert all(
            abs(observed[value] - mean) <= 5 * math.sqrt(mean) + 5
            for value, mean in expected.items()
        )


def test_stratified_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    df = spark.range(60_001).selectExpr(
        "string(id) AS event_id", "IF(id < 60000, 'HOT', 'LONE') AS jurisdiction"
    )
    hashed_df = df.filter("jurisdiction = 'HOT'").selectExpr(
        "event_id", "xxhash64(0, event_id) AS draw"
    )
    lowest_hash_rows = hashed_df.orderBy("draw").take(600)
    expected = sorted(
        [
            *((row.event_id, "HOT", 60_000) for row in lowest_hash_rows),
            ("60000", "LONE", 1),
        ]
    )
    assert (
        collect_sorted_rows(stratified_sample(df))
        == collect_sorted_rows(stratified_sample(df.repartition(5)))
        == expected
    )
    assert collect_sorted_rows(stratified_sample(df, seed=1)) != expected
