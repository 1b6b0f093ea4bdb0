"""Repairs for invalid values in rejected rows, where the intended value can be safely inferred."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    isnotnull,
    left,
    lit,
    replace,
    struct,
    substring_index,
    try_element_at,
    when,
)

from blotter.functions.text import is_missing, is_one_of, normalize_text
from blotter.operators.frames import get_first_row_per_key, join_skewed_aggregate
from blotter.spec import CleaningSpec
from blotter.vocabulary import STANDARD_MONTH_NUMBERS

# Listed in schema order.
REPAIRABLE_COLUMNS = ("event_year", "month_name", "event_hour", "jurisdiction")


def get_most_common_jurisdictions(clean: DataFrame) -> DataFrame:
    """Return each neighborhood's most common jurisdiction, breaking ties by the lowest value."""
    counts = clean.groupBy("neighborhood", "jurisdiction").count()
    return get_first_row_per_key(
        counts, ["neighborhood"], [desc("count"), "jurisdiction"]
    ).drop("count")


def with_proposed_repairs(
    raw: DataFrame, jurisdictions: DataFrame, spec: CleaningSpec
) -> DataFrame:
    """Add a ``repairs`` struct with a proposed value, or null, per repairable column. Raw values are unchanged.

    - A thousands separator is removed from a year such as ``2.019``.
    - An invalid month is matched to a month name by its first three letters or its number.
    - A time such as ``10:30`` is truncated to its hour.
    - A missing jurisdiction is imputed by looking up the neighborhood in ``jurisdictions``.
    """
    lookup = jurisdictions.selectExpr(
        "neighborhood AS _place", "jurisdiction AS _usual"
    )
    joined = join_skewed_aggregate(
        raw.withColumn("_place", normalize_text("neighborhood")),
        lookup,
        ["_place"],
        "left",
    )
    year = normalize_text("event_year")
    hour = normalize_text("event_hour")
    repairs = struct(
        when(year.rlike(r"^[0-9]\.[0-9]{3}\z"), replace(year, lit("."))).alias(
            "event_year"
        ),
        _repair_month_name(spec).alias("month_name"),
        when(
            hour.rlike(r"^[0-9]{1,2}:[0-5][0-9]\z"), substring_index(hour, ":", 1)
        ).alias("event_hour"),
        when(is_missing("jurisdiction", spec.markers), col("_usual")).alias(
            "jurisdiction"
        ),
    )
    return joined.withColumn("repairs", repairs).drop("_place", "_usual")


def apply_repairs(df: DataFrame) -> DataFrame:
    """Apply the repairs from ``with_proposed_repairs``, recording the original ``raw_values`` and the ``repaired_columns``."""
    repaired_values = {
        name: coalesce(col(f"repairs.{name}"), col(name)) for name in REPAIRABLE_COLUMNS
    }
    repaired_columns = concat_ws(
        ",", *[when(isnotnull(f"repairs.{name}"), name) for name in REPAIRABLE_COLUMNS]
    )
    with_audit_columns = df.withColumns(
        {
            "raw_values": struct(*REPAIRABLE_COLUMNS),
            "repaired_columns": repaired_columns,
        }
    )
    return with_audit_columns.withColumns(repaired_values)


def _repair_month_name(spec: CleaningSpec) -> Column:
    by_prefix = {name[:3]: name for name in spec.month_names}
    by_number = {
        f"{number:0{width}}": name
        for name, number in STANDARD_MONTH_NUMBERS.items()
        for width in (1, 2)
    }
    # Month numbers are shorter than three characters, so the prefix lookup matches them too.
    month_lookup = create_map(
        *[lit(text) for pair in (by_prefix | by_number).items() for text in pair]
    )
    is_invalid = ~is_missing("month_name", spec.markers) & ~is_one_of(
        "month_name", spec.month_names
    )
    return when(
        is_invalid,
        try_element_at(month_lookup, left(normalize_text("month_name"), lit(3))),
    )
