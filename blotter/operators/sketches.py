"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from blotter.functions.dates import month_index, month_start, utc_date
from blotter.functions.text import (
    is_missing,
    map_values,
    quoted,
    normalize_text,
    parse_unsigned_int,
)
from blotter.operators.cleaning import VALIDATED_COLUMNS, clean_rows, filter_year_window
from blotter.operators.dedup import EVENT_ID
from blotter.operators.frames import union_parts
from blotter.spec import CleaningSpec
from blotter.vocabulary import MONTH_NUMBERS

# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
_HLL_PRECISION = 14
# Per-partition sketches are first merged into this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 64
_QUANTILE_ACCURACY = 10_000
DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def _build_hll_sketch(column_name: str) -> Column:
    # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
    quoted_name = quoted(column_name)
    return expr(
        f"hll_sketch_agg(IF({quoted_name} IS NULL, NULL, xxhash64({quoted_name})), {_HLL_PRECISION})"
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return expr(f"coalesce(hll_sketch_estimate(hll_union_agg({sketch_column})), 0)")


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    columns = df.columns
    partial_aggregates = (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            *[
                count(quoted(name)).alias(f"filled_{i}")
                for i, name in enumerate(columns)
            ],
            *[
                _build_hll_sketch(name).alias(f"sketch_{i}")
                for i, name in enumerate(columns)
            ],
        )
    )
    profiles = [
        struct(
            lit(name).alias("column_name"),
            expr(f"coalesce(sum(filled_{i}), 0)").alias("filled_count"),
            _estimate_distinct_count(f"sketch_{i}").alias("distinct_estimate"),
        )
        for i, name in enumerate(columns)
    ]
    return partial_aggregates.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def estimate_distinct_events(spec: CleaningSpec, *sources: DataFrame) -> DataFrame:
    """Count rows and approximate distinct ids per jurisdiction and year. A null in either marks a subtotal.

    Subtotals merge the groups' sketches, so an id that occurs in several groups is counted once.
    """
    combined = union_parts(
        *[source.select(EVENT_ID, "jurisdiction", "event_year") for source in sources]
    )
    valid = filter_year_window(combined, spec.years).filter(
        ~is_missing(EVENT_ID, spec.markers) & ~is_missing("jurisdiction", spec.markers)
    )
    group_sketches = valid.groupBy(
        normalize_text("jurisdiction").alias("jurisdiction"),
        parse_unsigned_int("event_year").alias("event_year"),
    ).agg(count("*").alias("rows"), _build_hll_sketch(EVENT_ID).alias("sketch"))
    return group_sketches.cube("jurisdiction", "event_year").agg(
        F.sum("rows").alias("row_count"),
        _estimate_distinct_count("sketch").alias("event_estimate"),
    )


def compute_delay_quantiles(feed: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Estimate per-jurisdiction quantiles of the days from the start of an event's month to a valid report."""
    valid = clean_rows(
        feed.select("report_id", "received_at", *VALIDATED_COLUMNS), spec
    )
    event_month_start = month_start(
        month_index(col("event_year"), map_values("month_name", MONTH_NUMBERS))
    )
    delays = valid.select(
        "report_id",
        "jurisdiction",
        datediff(utc_date("received_at"), event_month_start).alias("days"),
    )
    quantiles = percentile_approx(
        "days", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        delays.distinct()
        .groupBy("jurisdiction")
        .agg(
            count("*").alias("report_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)],
        )
    )
