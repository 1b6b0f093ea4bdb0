"""Iterative scaling of contingency tables to match known marginal totals.

Incidents are aggregated once. Each iteration then operates on the cells, one per combination of
categories, and adds only window functions to the query plan, so the plan grows linearly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from blotter.operators.facts import INCIDENT_COUNT, totals
from blotter.scratch import materialize


def allocate_missing_locations(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate event counts per jurisdiction and neighborhood, including events missing one of the two.

    Uses expectation maximization: such events are allocated to the matching cells in proportion to the
    cell weights, which are initialized to the observed counts. Events that match no cell are ignored.
    """
    location_cols = ["jurisdiction", "neighborhood"]
    counts_df = materialize(
        events.groupBy(*location_cols).agg(count("*").alias("observed_count")), "places"
    )
    cells_df = counts_df.dropna(subset=location_cols).withColumn(
        "estimated_count", col("observed_count").cast("double")
    )
    for known_col, missing_col in (location_cols, location_cols[::-1]):
        incomplete_df = counts_df.filter(isnull(missing_col)).select(
            known_col, col("observed_count").alias(f"only_{known_col}")
        )
        cells_df = cells_df.join(incomplete_df, known_col, "left").fillna(
            0, [f"only_{known_col}"]
        )

    # Alternate the column order so that each iteration reuses the partitioning left by the previous one.
    partition_order = location_cols[::-1]
    for _ in range(iterations):
        for known_col in partition_order:
            allocation_sql = f"only_{known_col} * estimated_count / sum(estimated_count) OVER (PARTITION BY {known_col})"
            cells_df = cells_df.withColumn(f"from_{known_col}", expr(allocation_sql))
        cells_df = cells_df.withColumn(
            "estimated_count",
            expr("observed_count + from_jurisdiction + from_neighborhood"),
        )
        partition_order = partition_order[::-1]
    return cells_df.select(*location_cols, "observed_count", "estimated_count")


def expected_counts(
    fact: DataFrame,
    dimensions: Sequence[str] = ("neighborhood", "offense", "time_band"),
    iterations: int = 10,
) -> DataFrame:
    """Compute observed and expected incident counts over three dimensions by iterative proportional fitting.

    Expected counts are fit to the two-way marginal totals only, so a large deviation indicates a
    three-way interaction. A cell is included if all three of its value pairs were observed.
    """
    first_dim, second_dim, third_dim = dimensions
    pairs = [[first_dim, second_dim], [first_dim, third_dim], [second_dim, third_dim]]
    observed_df = totals(
        fact.filter(col(INCIDENT_COUNT) > 0), dimensions
    ).withColumnRenamed(INCIDENT_COUNT, "observed_count")
    observed_df = materialize(observed_df, "observed")
    marginal_dfs = [
        observed_df.groupBy(*pair).agg(F.sum("observed_count").alias(f"total_{i}"))
        for i, pair in enumerate(pairs)
    ]

    cells_df = (
        marginal_dfs[0]
        .join(marginal_dfs[1], first_dim)
        .join(marginal_dfs[2], pairs[2])
        .join(observed_df, list(dimensions), "left")
        .fillna(0, ["observed_count"])
        .withColumn("expected_count", lit(1.0))
    )
    fitted = col("expected_count")
    scaling_steps = [
        fitted * col(f"total_{i}") / F.sum(fitted).over(Window.partitionBy(*pair))
        for i, pair in enumerate(pairs)
    ]
    for _ in range(iterations):
        # Repartition by the first dimension so that both windows that include it share one shuffle.
        cells_df = cells_df.repartition(first_dim)
        for step in scaling_steps:
            cells_df = cells_df.withColumn("expected_count", step)
    return cells_df.select(*dimensions, "observed_count", "expected_count")
