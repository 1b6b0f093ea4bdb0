"""Predicates and conversions for raw text columns.

These functions take column names and build SQL expressions. Cleaning applies them to every column, and
parsing one expression is much faster than building a tree of ``Column`` calls.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from blotter.vocabulary import MISSING_MARKERS

_DIGEST_LENGTH = 64


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_list(values: Iterable[str]) -> str:
    return ", ".join(map(sql_text, values)) or "NULL"


def _trim_sql(name: str) -> str:
    return f"trim(CAST({quoted(name)} AS STRING))"


def _is_one_of_sql(name: str, values: Collection[str]) -> str:
    # Uppercasing never shortens a string, so the length check can safely skip upper() for long values.
    max_length = max(map(len, values), default=-1)
    return f"(length({_trim_sql(name)}) <= {max_length} AND upper({_trim_sql(name)}) IN ({_sql_list(values)}))"


def _parse_int_sql(name: str) -> str:
    trimmed_sql = _trim_sql(name)
    return f"CASE WHEN trim(LEADING '0123456789' FROM {trimmed_sql}) = '' THEN try_cast({trimmed_sql} AS INT) END"


def normalize_text(name: str) -> Column:
    """Trim surrounding spaces and convert to uppercase. Tabs and accents are preserved."""
    return expr(f"upper({_trim_sql(name)})")


def is_one_of(name: str, values: Collection[str]) -> Column:
    """Check whether the normalized value is in ``values``. Returns false for null."""
    return expr(f"{quoted(name)} IS NOT NULL AND {_is_one_of_sql(name, values)}")


def is_missing(name: str, markers: Collection[str] = MISSING_MARKERS) -> Column:
    """Check whether the value is null or a missing-value marker."""
    return expr(f"{quoted(name)} IS NULL OR {_is_one_of_sql(name, markers)}")


def null_if_missing(name: str, markers: Collection[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return expr(
        f"CASE WHEN NOT {_is_one_of_sql(name, markers)} THEN {quoted(name)} END"
    )


def parse_unsigned_int(name: str) -> Column:
    """Parse a trimmed string of ASCII digits as an int. Returns null for signs, decimal points or other text."""
    return expr(_parse_int_sql(name))


def is_number_between(name: str, low: int, high: int) -> Column:
    """Check whether the value is an unsigned integer from ``low`` to ``high`` inclusive. Never returns null."""
    return expr(
        f"coalesce({_parse_int_sql(name)} BETWEEN {int(low)} AND {int(high)}, false)"
    )


def map_values(name: str, mapping: Mapping[str, str | int]) -> Column:
    """Look up the column's value in ``mapping`` without normalizing it. Unmapped values become null."""
    when_clauses = " ".join(
        f"WHEN {sql_text(key)} THEN {sql_text(value) if isinstance(value, str) else int(value)}"
        for key, value in mapping.items()
    )
    return expr(f"CASE {quoted(name)} {when_clauses} END")


def compact_key(name: str) -> Column:
    """Return a bounded-length comparison key: the value as a string if short, otherwise its SHA-256 digest."""
    string_sql = f"CAST({quoted(name)} AS STRING)"
    return expr(
        f"CASE WHEN length({string_sql}) < {_DIGEST_LENGTH} THEN {string_sql} ELSE sha2({string_sql}, 256) END"
    )
