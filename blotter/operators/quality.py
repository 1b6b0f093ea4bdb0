"""Data quality reports on which rows cleaning removes and why."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_prepend,
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    when,
)

from blotter.functions.ratios import percent
from blotter.functions.text import (
    compact_key,
    is_missing,
    is_one_of,
    quoted,
    normalize_text,
)
from blotter.operators.cleaning import (
    DUPLICATE,
    RULE_NAMES,
    VALIDATED_COLUMNS,
    filter_valid,
    rule_failures,
    standardize,
    with_failed_rule,
)
from blotter.operators.dedup import (
    EVENT_ID,
    EVENT_KEY,
    deduplicate,
    mark_duplicates,
    with_event_key,
)
from blotter.operators.frames import (
    join_skewed_aggregate,
    merge_single_row_tables,
    get_top_k_rows,
    union_parts,
)
from blotter.spec import CleaningSpec
from blotter.vocabulary import MISSING_MARKERS, NO_FLAGS


def _count_input_rows(raw: DataFrame) -> DataFrame:
    # A separate count reads no columns, so it is cheaper than carrying a count through deduplication.
    return raw.agg(count("*").alias("rows_in"))


def _deduplicate_and_validate(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    return with_failed_rule(deduplicate(raw, VALIDATED_COLUMNS), spec)


def count_rows_by_rule() -> Column:
    """Return an aggregate expression for an array of row counts, one per rule, based on ``rule_name``."""
    return expr(
        "array("
        + ", ".join(f"count_if(rule_name = '{rule}')" for rule in RULE_NAMES)
        + ")"
    )


def null_counts(
    columns: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return an aggregate expression for an array of missing-value counts, one per column."""
    return array(*[count_if(is_missing(name, markers)) for name in columns])


def profile_nulls(
    raw: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count missing values per column after deduplication, also as a percentage of the raw rows."""
    nulls = deduplicate(raw).agg(null_counts(raw.columns, markers).alias("nulls"))
    per_column = explode(map_from_arrays(lit(raw.columns), "nulls")).alias(
        "column_name", "null_count"
    )
    return (
        merge_single_row_tables(nulls, _count_input_rows(raw))
        .select("rows_in", per_column)
        .filter("null_count > 0")
        .select(
            "column_name",
            "null_count",
            percent(col("null_count"), col("rows_in")).alias("null_pct"),
        )
    )


def build_rejection_funnel(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Count the rows removed by each cleaning step, in order. A row is attributed to the first rule it fails."""
    counts = _deduplicate_and_validate(raw, spec).agg(
        count("*").alias("events"), count_rows_by_rule().alias("rejected")
    )
    removed_counts = array_prepend("rejected", col("rows_in") - col("events"))
    steps = merge_single_row_tables(counts, _count_input_rows(raw)).select(
        posexplode(removed_counts).alias("position", "rows_removed")
    )
    return steps.select(
        (col("position") + 1).alias("step"),
        get(lit([DUPLICATE, *RULE_NAMES]), col("position")).alias("rule_name"),
        "rows_removed",
    )


def summarize_cleaning(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the row counts before and after cleaning, and the percentage removed."""
    output_count = filter_valid(deduplicate(raw, VALIDATED_COLUMNS), spec).agg(
        count("*").alias("rows_out")
    )
    removed_count = col("rows_in") - col("rows_out")
    return merge_single_row_tables(_count_input_rows(raw), output_count).withColumns(
        {
            "rows_removed": removed_count,
            "removed_pct": percent(removed_count, col("rows_in")),
        }
    )


def label_removed_rows(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Prepend a ``rule_name`` column to the raw rows with the rejection reason, or null if the row is kept."""
    validated = with_failed_rule(mark_duplicates(raw), spec)
    reason = when(col("is_duplicate"), DUPLICATE).otherwise(col("rule_name"))
    return validated.select(reason.alias("rule_name"), *map(quoted, raw.columns))


def count_rule_failure_combinations(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Count events per combination of failed rules, to show how many relaxing a rule would recover."""
    failures = rule_failures(raw.columns, spec)
    flags = deduplicate(raw, VALIDATED_COLUMNS).select(
        *[condition.alias(rule) for rule, condition in failures.items()]
    )
    failed_rules = array_compact(array(*[when(col(rule), rule) for rule in failures]))
    return (
        flags.groupBy(*failures)
        .agg(count("*").alias("row_count"))
        .withColumn("failed", failed_rules)
        .select(
            when(size("failed") == 0, "none")
            .otherwise(array_join("failed", ","))
            .alias("failed_rules"),
            size("failed").alias("rule_count"),
            "row_count",
        )
    )


def build_jurisdiction_scorecard(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return each jurisdiction's rejected event count and the rule that rejects the most events."""
    counts = (
        standardize(
            _deduplicate_and_validate(raw, spec).select("jurisdiction", "rule_name"),
            spec,
        )
        .groupBy("jurisdiction")
        .agg(
            count("*").alias("row_count"),
            count("rule_name").alias("rejected_count"),
            count_rows_by_rule().alias("per_rule"),
        )
    )
    top_rule_position = array_position("per_rule", array_max("per_rule")).cast("int")
    return counts.select(
        "jurisdiction",
        "row_count",
        "rejected_count",
        percent(col("rejected_count"), col("row_count")).alias("rejected_pct"),
        when(
            col("rejected_count") > 0, get(lit(list(RULE_NAMES)), top_rule_position - 1)
        ).alias("top_rule"),
    )


def profile_missing_markers(
    raw: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count the occurrences and distinct spellings of each missing-value marker per column."""
    as_strings = raw.select(
        *[col(quoted(name)).cast("string").alias(name) for name in raw.columns]
    )
    unpivoted = as_strings.unpivot(
        [], list(map(quoted, raw.columns)), "column_name", "value"
    )
    spelling_counts = (
        unpivoted.filter(is_missing("value", markers))
        .groupBy("column_name", "value")
        .count()
    )
    normalized = normalize_text("value")
    marker = (
        when(normalized.isNull(), "(null)")
        .when(normalized == "", "(empty)")
        .otherwise(normalized)
    )
    return spelling_counts.groupBy("column_name", marker.alias("marker")).agg(
        F.sum("count").alias("value_count"), count("*").alias("spelling_count")
    )


def find_duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Return duplicated ids with their number of distinct versions and the columns that conflict."""
    value_columns = [name for name in raw.columns if name != EVENT_ID]
    key_aliases = {name: f"key_{i}" for i, name in enumerate(value_columns)}
    compact_keys = [compact_key(name).alias(key) for name, key in key_aliases.items()]
    keyed = with_event_key(raw).select(EVENT_KEY, EVENT_ID, *compact_keys)
    # Most ids are unique, so filter to duplicates before the two wide aggregations.
    duplicates = join_skewed_aggregate(
        keyed,
        keyed.groupBy(EVENT_KEY).count().filter("count > 1"),
        [EVENT_KEY],
        "left_semi",
    )
    versions = duplicates.groupBy(EVENT_ID, *key_aliases.values()).count()
    conflicting_columns = [
        when(
            expr(
                f"count({key}) > 0 AND (count({key}) < count(*) OR min({key}) < max({key}))"
            ),
            name,
        )
        for name, key in key_aliases.items()
    ]
    return versions.groupBy(EVENT_ID).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(",", *conflicting_columns).alias("differing_columns"),
    )


def compute_attempt_flag_sensitivity(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Compare each offense's attempt rate with unrecognized flags counted as completed versus excluded."""
    valid = filter_valid(deduplicate(raw, (*VALIDATED_COLUMNS, "attempted")), spec)
    counts = valid.groupBy(normalize_text("offense").alias("offense")).agg(
        count_if(is_one_of("attempted", spec.yes_flags)).alias("yes_count"),
        count_if(is_one_of("attempted", NO_FLAGS)).alias("no_count"),
        count("*").alias("row_count"),
    )
    yes_count = col("yes_count")
    known_count = col("yes_count") + col("no_count")
    row_count = col("row_count")
    return counts.select(
        "offense",
        "yes_count",
        "no_count",
        (row_count - known_count).alias("unknown_count"),
        percent(yes_count, row_count).alias("reported_rate_pct"),
        percent(yes_count, known_count).alias("known_rate_pct"),
    )


def profile_tables(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dataset and column, with the dataset's row and column counts."""

    def profile_table(dataset: str, df: DataFrame) -> DataFrame:
        column_rows = df.agg(count("*").alias("row_count")).select(
            "row_count", posexplode(lit(df.columns))
        )
        return column_rows.select(
            lit(dataset).alias("dataset"),
            (col("pos") + 1).alias("column_no"),
            col("col").alias("column_name"),
            "row_count",
            lit(len(df.columns)).alias("column_count"),
        )

    return union_parts(
        *[profile_table(dataset, df) for dataset, df in datasets.items()]
    )


def measure_filter_impact(df: DataFrame, condition: Column) -> DataFrame:
    """Count the rows that a filter keeps and removes."""
    counts = df.agg(
        count("*").alias("rows_before"), count_if(condition).alias("rows_after")
    )
    return counts.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def preview(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = 5
) -> DataFrame:
    """Return the first ``k`` rows, sorted by the selected columns so that the output is deterministic."""
    selected_columns = [
        quoted(name) for name in columns or df.columns if name in df.columns
    ]
    return get_top_k_rows(
        df.select(*selected_columns),
        [asc_nulls_last(name) for name in selected_columns],
        k,
        rank="row_no",
    )
