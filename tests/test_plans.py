"""Physical plan checks for properties that determine whether a job scales to larger data."""

import re

import pytest

from blotter.operators.column_types import describe_columns
from blotter.operators.corrections import merge_corrections
from blotter.operators.dedup import mark_duplicates, with_event_key
from blotter.operators.file_checks import extract_file_headers
from blotter.operators.frames import join_skewed_aggregate
from blotter.plans.incremental import LiveFact
from blotter.plans.upsert import CorrectedTable
from blotter.queries import analysis, comparisons, quality, steps, tables
from blotter.queries.catalog import all_queries
from blotter.sources.snapshots import SnapshotTable
from tests.rows import (
    FEED_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    create_df,
    make_dirty_incidents,
    make_dirty_reports,
)

LAZY_MODULES = {module.__name__ for module in (analysis, comparisons, quality, steps)}


def get_executed_plan(df, capsys) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return re.sub(r"(?ms)^\+- == Initial Plan ==.*", "", capsys.readouterr().out)


@pytest.mark.parametrize(
    "name",
    [name for name, query in all_queries().items() if query.__module__ in LAZY_MODULES],
)
def test_query_avoids_python_udfs_and_cross_joins(spark, data_dir, capsys, name):
    all_queries()[name](spark, data_dir).explain()
    assert not re.search(
        "Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin",
        capsys.readouterr().out,
    )


def test_scan_pushes_down_department_filter_and_prunes_columns(spark, data_dir, capsys):
    analysis.top_neighborhoods(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(department,MONTEVIDEO)" in plan and "TakeOrderedAndProject" in plan
    assert (
        "ReadSchema: struct<neighborhood:string,department:string,incident_count:bigint>"
        in plan
    )


def test_cleaning_shuffles_once_after_partial_window_group_limit(
    spark, data_dir, capsys
):
    tables.clean(spark, data_dir).explain()
    post_shuffle, pre_shuffle = capsys.readouterr().out.split("Exchange")
    assert "WindowGroupLimit" in post_shuffle and re.search(
        "WindowGroupLimit.*Partial", pre_shuffle
    )


def test_audit_prunes_note_column(spark, data_dir, capsys):
    quality.rejection_funnel(spark, data_dir).explain("formatted")
    assert not any(
        "note" in columns
        for columns in re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.neighborhood_concentration,
        analysis.trend_line,
        quality.landing_file_audit,
    ],
)
def test_input_is_scanned_once(spark, data_dir, capsys, query):
    assert get_executed_plan(query(spark, data_dir), capsys).count("FileScan") == 1


def test_header_extraction_does_not_sort(spark, data_dir, capsys):
    extract_file_headers(tables.table(spark, data_dir, "landing_lines")).explain()
    assert "Sort" not in capsys.readouterr().out


def test_describe_columns_aggregates_before_shuffling_by_column(
    spark, capsys, settings
):
    settings(autoBroadcastJoinThreshold="-1")
    typed_df = spark.range(1000, numPartitions=4).selectExpr(
        "id", "concat('E', id) AS text"
    )
    profile_df = describe_columns(typed_df, {"id": "N", "text": "T"})
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(place#\d+, \d+\).*\n(.*)",
        get_executed_plan(profile_df, capsys),
    )
    assert shuffle_inputs
    assert all(
        re.search(r"Aggregate\(keys=\[place#\d+\]|AS header_name#", node)
        for node in shuffle_inputs
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        ("N", "bigint", 1000, 0, 1000, 0.0, 999.0, None, None),
        ("T", "string", 1000, 0, 1000, None, None, "E0", "E999"),
    ]


def test_merge_shuffles_only_the_feed(spark, tmp_path, capsys):
    CorrectedTable(spark, str(tmp_path)).start(
        create_df(spark, make_dirty_incidents(50), RAW_ARROW_SCHEMA)
    )
    target_df = SnapshotTable(spark, str(tmp_path), bucket_key="event_key").read()
    plan = get_executed_plan(
        merge_corrections(
            target_df,
            create_df(spark, make_dirty_reports(50, ids=50), FEED_ARROW_SCHEMA),
        ),
        capsys,
    )
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert spark.catalog.listTables(pattern="blotter_*") == []


def test_incremental_fact_read_does_not_shuffle_stored_counts(spark, tmp_path, capsys):
    fact_table = LiveFact(spark, str(tmp_path), CLEANING_SPEC)
    fact_table.start(create_df(spark, make_dirty_incidents(50), RAW_ARROW_SCHEMA))
    fact_table.apply(
        create_df(spark, make_dirty_reports(50, ids=50), FEED_ARROW_SCHEMA)
    )
    plan_above_scan, _ = get_executed_plan(fact_table.read(), capsys).split(
        "Bucketed: true"
    )
    assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan


def test_mark_duplicates_shuffles_once(spark, data_dir, capsys):
    mark_duplicates(tables.read_incidents(spark, data_dir)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_event_lookup_does_not_shuffle_ledger(spark, tmp_path, capsys, settings):
    settings(autoBroadcastJoinThreshold="-1")
    LiveFact(spark, str(tmp_path), CLEANING_SPEC).start(
        create_df(spark, make_dirty_incidents(50), RAW_ARROW_SCHEMA)
    )
    ledger_df = SnapshotTable(
        spark, f"{tmp_path}/ledger", bucket_key="event_key"
    ).read()
    affected_keys_df = (
        with_event_key(
            create_df(spark, make_dirty_reports(50, ids=50), FEED_ARROW_SCHEMA)
        )
        .select("event_key")
        .distinct()
    )
    plan = get_executed_plan(
        ledger_df.join(affected_keys_df, "event_key", "left_semi"), capsys
    )
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_aggregate_join_splits_skewed_partition(spark, capsys, settings):
    settings(
        autoBroadcastJoinThreshold="-1",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="1k",
        adaptive_advisoryPartitionSizeInBytes="1k",
    )
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    assert "skew=true" in get_executed_plan(
        join_skewed_aggregate(df, df.groupBy("key").count(), ["key"]), capsys
    )
