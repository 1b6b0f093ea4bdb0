import pytest

from blotter.operators import frames
from blotter.operators.numbering import add_global_row_number
from blotter.scratch import Workspace
from tests.comparison import collect_sorted_rows
from tests.rows import collect_single_row


def test_union_parts_aligns_by_name_and_keeps_duplicates(spark):
    dfs = [
        spark.sql("SELECT 1 AS a, 'x' AS b"),
        spark.sql("SELECT 'x' AS b, 1 AS a"),
        spark.sql("SELECT 2 AS a"),
    ]
    assert collect_sorted_rows(frames.union_parts(*dfs)) == [
        (1, "x"),
        (1, "x"),
        (2, None),
    ]


def test_merge_single_row_tables_keeps_nulls_and_merges_shared_columns(spark):
    left_df = spark.sql("SELECT 1 AS a, CAST(NULL AS INT) AS b")
    right_df = spark.sql("SELECT 1 AS a, 'z' AS c")
    assert collect_single_row(frames.merge_single_row_tables(left_df, right_df)) == {
        "a": 1,
        "b": None,
        "c": "z",
    }


def test_get_top_k_rows_without_limit_ranks_all_rows(spark):
    assert collect_sorted_rows(frames.get_top_k_rows(spark.range(3), ["id"], None)) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_fill_gaps_zero_fills_leading_interior_and_trailing_gaps(spark):
    observed_df = spark.sql(
        "SELECT * FROM VALUES ('a', 2, 7), ('a', 4, 8), (NULL, 5, 9) AS t (key, at, n)"
    )
    counts = {}
    for key, _, n in collect_sorted_rows(
        frames.fill_gaps(observed_df, ["key"], "at", 1, 5)
    ):
        counts.setdefault(key, []).append(n)
    assert counts == {"a": [0, 7, 0, 8, 0], None: [0, 0, 0, 0, 9]}


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="absent: b, c"):
        frames.require_columns(spark.sql("SELECT 1 AS a"), ["a", "b", "c"])


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings(adaptive_coalescePartitions_enabled="false")
    df = spark.range(500, numPartitions=3).selectExpr("id % 2 AS side", "-id AS value")
    with Workspace(spark, "numbers") as workspace:
        assert [
            row_number
            for *_, row_number in collect_sorted_rows(
                add_global_row_number(df, ["side", "value"], "no", workspace)
            )
        ] == list(range(1, 501))
        assert (
            collect_sorted_rows(
                add_global_row_number(df.limit(0), ["value"], "no", workspace)
            )
            == []
        )
