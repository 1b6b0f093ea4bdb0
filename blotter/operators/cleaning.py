"""Incident cleaning pipeline: deduplicate, validate, standardize.

Every step skips columns that are absent from its input. Validation works on raw values, so it can run
before the more expensive standardization and can label rows without modifying them.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from blotter.functions.text import (
    is_missing,
    is_number_between,
    is_one_of,
    quoted,
    normalize_text,
    null_if_missing,
    parse_unsigned_int,
)
from blotter.operators.dedup import deduplicate
from blotter.spec import CleaningSpec
from blotter.vocabulary import (
    MISSING_MARKERS,
    MONTH_NAMES,
    NO,
    TIME_BANDS,
    UNKNOWN_WEEKDAY,
    YES,
    YES_FLAGS,
)

# The not-null rule for each required column, followed by all rules in the order used to attribute failures.
NULL_RULES = {
    "null_offense": "offense",
    "null_year": "event_year",
    "null_month": "month_name",
    "null_neighborhood": "neighborhood",
    "null_jurisdiction": "jurisdiction",
}
RULE_NAMES = (*NULL_RULES, "year_range", "month_spelling", "hour_range")
DUPLICATE = "duplicate"

REQUIRED_COLUMNS = tuple(NULL_RULES.values())
VALIDATED_COLUMNS = (*REQUIRED_COLUMNS, "event_hour")
NUMBER_COLUMNS = ("event_year", "event_hour")
CATEGORY_COLUMNS = (
    "offense",
    "month_name",
    "weekday_name",
    "department",
    "jurisdiction",
    "neighborhood",
    "attempted",
    "robbery_victim",
    "theft_victim",
)
DEFAULTS = {"weekday_name": UNKNOWN_WEEKDAY, "attempted": NO}
FIRST_HOUR, LAST_HOUR = 0, 23


def _existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    columns = set(df.columns)
    return [name for name in names if name in columns]


def _replace(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(columns)) if columns else df


def sentinel_to_null(
    df: DataFrame, markers: Collection[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column, leaving other values unchanged."""
    return _replace(
        df,
        {
            name: null_if_missing(name, markers)
            for name, dtype in df.dtypes
            if dtype == "string"
        },
    )


def standardize_text(
    df: DataFrame, columns: Iterable[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Trim leading and trailing spaces and convert to uppercase. Accents and other whitespace are preserved."""
    return _replace(
        df, {name: normalize_text(name) for name in _existing_columns(df, columns)}
    )


def parse_numbers(df: DataFrame, columns: Iterable[str] = NUMBER_COLUMNS) -> DataFrame:
    """Parse the columns as integers; anything other than plain digits becomes null."""
    return _replace(
        df, {name: parse_unsigned_int(name) for name in _existing_columns(df, columns)}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = DEFAULTS) -> DataFrame:
    """Replace nulls with each column's default string."""
    filled_columns = {
        name: coalesce(col(quoted(name)).cast("string"), lit(defaults[name]))
        for name in _existing_columns(df, defaults)
    }
    return _replace(df, filled_columns)


def normalize_flag(
    df: DataFrame, column: str = "attempted", truthy: Collection[str] = YES_FLAGS
) -> DataFrame:
    """Map truthy values to ``SI`` and everything else, including unrecognized or missing values, to ``NO``."""
    if column not in df.columns:
        return df
    return df.withColumn(column, when(is_one_of(column, truthy), YES).otherwise(NO))


def add_time_band(
    df: DataFrame, bands: Mapping[str, tuple[int, int]] = TIME_BANDS
) -> DataFrame:
    """Add the ``time_band`` that contains the integer ``event_hour``, or null if no band matches."""
    if "event_hour" not in df.columns:
        return df
    hour = col("event_hour")
    return df.withColumn(
        "time_band",
        first_matching_name(
            {band: hour.between(*bounds) for band, bounds in bands.items()}
        ),
    )


def require_not_null(
    df: DataFrame,
    columns: Iterable[str] = REQUIRED_COLUMNS,
    markers: Collection[str] = MISSING_MARKERS,
) -> DataFrame:
    """Drop rows with a null or a missing-value marker in any of the given columns."""
    missing_conditions = [
        is_missing(name, markers) for name in _existing_columns(df, columns)
    ]
    return (
        df.filter(~reduce(lambda left, right: left | right, missing_conditions))
        if missing_conditions
        else df
    )


def filter_year_window(df: DataFrame, years: range) -> DataFrame:
    """Keep rows whose year is an integer within ``years``."""
    return (
        df.filter(is_number_between("event_year", years[0], years[-1]))
        if "event_year" in df.columns
        else df
    )


def filter_month_domain(
    df: DataFrame, month_names: Collection[str] = MONTH_NAMES
) -> DataFrame:
    """Keep rows whose month is in ``month_names``, ignoring case and padding."""
    return (
        df.filter(is_one_of("month_name", month_names))
        if "month_name" in df.columns
        else df
    )


def filter_hour_range(df: DataFrame) -> DataFrame:
    """Keep rows whose hour is an integer from 0 to 23. Rows with a missing hour are also dropped."""
    return (
        df.filter(is_number_between("event_hour", FIRST_HOUR, LAST_HOUR))
        if "event_hour" in df.columns
        else df
    )


def rule_failures(columns: Collection[str], spec: CleaningSpec) -> dict[str, Column]:
    """Return a non-null failure condition for each validation rule that applies to ``columns``.

    A missing year or month fails only its not-null rule.
    """
    failures = {
        rule: is_missing(name, spec.markers)
        for rule, name in NULL_RULES.items()
        if name in columns
    }
    if "event_year" in columns:
        in_year_range = is_number_between("event_year", spec.years[0], spec.years[-1])
        failures["year_range"] = ~(in_year_range | failures["null_year"])
    if "month_name" in columns:
        failures["month_spelling"] = ~(
            is_one_of("month_name", spec.month_names) | failures["null_month"]
        )
    if "event_hour" in columns:
        failures["hour_range"] = ~is_number_between("event_hour", FIRST_HOUR, LAST_HOUR)
    return failures


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for name, condition in conditions.items():
        case_expr = case_expr.when(condition, name)
    return case_expr


def with_failed_rule(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Add ``rule_name``: the first rule that the row fails, or null if it is valid."""
    return df.withColumn(
        "rule_name", first_matching_name(rule_failures(df.columns, spec))
    )


def filter_valid(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the rows that pass every validation rule, unmodified."""
    return (
        df.transform(require_not_null, markers=spec.markers)
        .transform(filter_year_window, spec.years)
        .transform(filter_month_domain, spec.month_names)
        .transform(filter_hour_range)
    )


def standardize(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Parse year and hour, convert missing-value markers to null and normalize categories. No rows are dropped."""
    return (
        df.transform(parse_numbers)
        .transform(sentinel_to_null, spec.markers)
        .transform(standardize_text)
    )


def standardize_rows(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Convert rows to the clean table format: standardize, normalize the flag, fill defaults and add the time band."""
    return (
        df.transform(standardize, spec)
        .transform(normalize_flag, truthy=spec.yes_flags)
        .transform(fill_defaults)
        .transform(add_time_band)
    )


def clean_rows(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Validate and standardize rows without deduplicating. Also supports streaming DataFrames."""
    return standardize_rows(filter_valid(df, spec), spec)


def clean_incidents(
    raw_df: DataFrame, spec: CleaningSpec, needed: Collection[str] | None = None
) -> DataFrame:
    """Return one valid, standardized row per event, using a single shuffle.

    Deduplication runs first, so an event whose retained row is invalid is dropped even if it has a
    valid duplicate. If ``needed`` is given, only those and the validated columns are guaranteed in the output.
    """
    return clean_rows(
        deduplicate(raw_df, None if needed is None else {*needed, *VALIDATED_COLUMNS}),
        spec,
    )
