"""Cross-row consistency checks on clean data: implausible value pairs and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    struct,
)

from blotter.operators.dedup import EVENT_ID
from blotter.scratch import materialize

# (given, checked) column pairs, where the first value usually predicts the second.
VALUE_PAIRS = (
    ("neighborhood", "jurisdiction"),
    ("jurisdiction", "department"),
    ("robbery_victim", "offense"),
    ("theft_victim", "offense"),
)
DRIFT_COLUMNS = (
    "offense",
    "neighborhood",
    "jurisdiction",
    "department",
    "weekday_name",
    "time_band",
    "attempted",
    "robbery_victim",
    "theft_victim",
)


def find_implausible_pairs(
    clean_df: DataFrame,
    pairs: Sequence[tuple[str, str]] = VALUE_PAIRS,
    rarity_factor: int = 100,
) -> DataFrame:
    """Return a row per incident and value pair seen in under ``1 / rarity_factor`` of the rows with its given value.

    Pairs containing a null are ignored. ``usual_value`` is the most frequent checked value for the
    given value, with ties broken by the lowest value. ``clean_df`` is scanned twice.
    """
    pair_keys = ["given_column", "checked_column", "given_value", "checked_value"]
    pair_structs = [
        struct(
            *[
                value.alias(name)
                for name, value in zip(
                    pair_keys, (lit(given), lit(checked), col(given), col(checked))
                )
            ]
        )
        for given, checked in pairs
    ]
    value_pairs_df = clean_df.select(EVENT_ID, inline(array(*pair_structs))).dropna(
        subset=pair_keys
    )
    given_window = Window.partitionBy(*pair_keys[:3])
    pair_counts_df = value_pairs_df.groupBy(*pair_keys).agg(
        count("*").alias("pair_count")
    )
    rare_pairs_df = pair_counts_df.select(
        "*",
        F.sum("pair_count").over(given_window).alias("given_count"),
        min_by("checked_value", struct(-col("pair_count"), "checked_value"))
        .over(given_window)
        .alias("usual_value"),
    ).filter(col("pair_count") * rarity_factor < col("given_count"))
    return value_pairs_df.join(
        materialize(rare_pairs_df, "rare-pairs"), pair_keys
    ).select(EVENT_ID, *rare_pairs_df.columns)


def category_drift(
    clean_df: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure year-over-year drift in each column's value distribution, treating null as a category.

    ``distance`` is the total variation distance, from 0 to 1. ``top_value`` has the largest change in share
    (lowest value on ties) and ``top_change`` is that signed change. Years with no prior-year data are omitted.
    """
    group_keys = ["column_name", "event_year"]
    value_counts_df = (
        clean_df.unpivot("event_year", list(columns), "column_name", "value")
        .groupBy(*group_keys, "value")
        .count()
    )
    stack_years_sql = "stack(2, event_year, count, 0L, event_year + 1, 0L, count) AS (event_year, now, before)"
    stacked_df = value_counts_df.selectExpr("column_name", "value", stack_years_sql)
    paired_counts_df = stacked_df.groupBy(*group_keys, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    year_totals = {
        f"all_{period}": F.sum(period).over(Window.partitionBy(*group_keys))
        for period in ("now", "before")
    }
    # Scaling to a common denominator keeps the changes integral, so ties compare exactly.
    scaled_change = expr(
        "CAST(now AS DECIMAL(18, 0)) * all_before - CAST(before AS DECIMAL(18, 0)) * all_now"
    )
    changes_df = (
        paired_counts_df.withColumns(year_totals)
        .filter("all_now > 0 AND all_before > 0")
        .withColumn("change", scaled_change)
    )

    abs_change = F.abs("change")
    denominator = col("all_now").cast("double") * col("all_before")
    largest_change = min_by(
        struct("value", "change"), struct(-abs_change, isnull("value"), "value")
    )
    return (
        changes_df.groupBy(*group_keys, "all_now", "all_before")
        .agg(
            F.sum(abs_change).alias("moved"),
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("vanished_values"),
            largest_change.alias("top"),
        )
        .select(
            *group_keys,
            col("all_now").alias("row_count"),
            (col("moved").cast("double") / (2 * denominator)).alias("distance"),
            "new_values",
            "vanished_values",
            col("top.value").alias("top_value"),
            (col("top.change").cast("double") / denominator).alias("top_change"),
        )
    )
