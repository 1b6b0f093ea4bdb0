from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, transform

from blotter.functions import dates, fields, ratios, text
from tests.rows import create_df, timestamp_at_day


def evaluate(spark, expression, values, dtype=pa.string(), name="value") -> list:
    df = create_df(
        spark, [{name: value} for value in values], pa.schema([(name, dtype)])
    )
    return [row[0] for row in df.select(expression).collect()]


def test_normalize_text_uppercases_and_trims_only_spaces(spark):
    values = [" cordón ", "\tx\u00a0", "stra\u00dfe", None]
    assert evaluate(spark, text.normalize_text("value"), values) == [
        "CORDÓN",
        "\tX\u00a0",
        "STRASSE",
        None,
    ]


def test_is_missing_matches_null_markers_regardless_of_case_and_padding(spark):
    missing = [None, "", "   ", " sin Dato", "n/a", "None", "\u017fin dato\u017f"]
    present = ["\t", "NA\t", "SIN  DATO", "0", "NADA"]
    assert (
        evaluate(spark, text.is_missing("value"), missing + present)
        == [True] * 7 + [False] * 5
    )


def test_helpers_handle_special_characters_in_column_names_and_markers(spark):
    column_name, marker = "a.b `c`", "IT'S \\ GONE"
    assert evaluate(
        spark,
        text.is_missing(column_name, [marker]),
        [marker.lower(), "NA"],
        name=column_name,
    ) == [True, False]
    assert evaluate(
        spark, text.null_if_missing(column_name, []), ["NA", ""], name=column_name
    ) == ["NA", ""]


def test_parse_unsigned_int_accepts_only_ascii_digits(spark):
    valid = {" 07 ": 7, "0" * 30 + "9": 9, "2147483647": 2**31 - 1}
    invalid = ["+7", "-0", "7.0", "7\n", "\t7", "1 2", "\u0667", "2147483648", "", None]
    assert evaluate(spark, text.parse_unsigned_int("value"), [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_compact_key_distinguishes_long_strings_by_last_character(spark):
    first_key, second_key, short_key = evaluate(
        spark, text.compact_key("value"), ["x" * 20_000 + "a", "x" * 20_000 + "b", "x"]
    )
    assert first_key != second_key and len(first_key) == 64 and short_key == "x"


@pytest.mark.parametrize(
    ("attempted", "cases", "rate"),
    [(1, 32, 3.12), (3, 32, 9.38), (23, 4000, 0.57), (0, 0, None)],
)
def test_attempt_rate_rounds_double_half_to_even(spark, attempted, cases, rate):
    counts_df = spark.range(1).selectExpr(
        f"{attempted}L AS attempted_count", f"{cases - attempted}L AS completed_count"
    )
    assert counts_df.select(ratios.rounded_attempt_rate()).first()[0] == rate


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        timestamp_at_day(0),
        timestamp_at_day(0.99),
        timestamp_at_day(-0.01),
        timestamp_at_day(-21_000.5),
    ]
    assert evaluate(
        spark, dates.utc_date("value"), timestamps, pa.timestamp("us", "UTC")
    ) == [ts.date() for ts in timestamps]


def test_month_index_and_month_start_are_inverse(spark):
    start_date = dates.month_start(dates.month_index(lit(2024), col("value")))
    assert evaluate(spark, start_date, [1, 12], pa.int32()) == [
        date(2024, 1, 1),
        date(2024, 12, 1),
    ]


def test_fields_are_split_at_unquoted_semicolons(spark):
    values = transform(fields.split_fields(col("value")), fields.field_value)
    long_note = 'a;\\"' * 20_000
    lines = ["a;;b;", '"a;b";""; c ', r'"say \"x\"";a"b', f'"{long_note}";z']
    assert evaluate(spark, values, lines) == [
        ["a", None, "b", None],
        ["a;b", None, " c "],
        ['say "x"', 'a"b'],
        ['a;"' * 20_000, "z"],
    ]
