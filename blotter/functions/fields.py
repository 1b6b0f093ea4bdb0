"""Parse delimited lines into fields. The defaults match the landing file format."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column, sep: str = ";", escape: str = "\\") -> Column:
    """Split a line into raw fields, preserving quotes. Separators inside quoted fields are not split on."""
    return when(line.contains('"'), _split_quoted_fields(line, sep, escape)).otherwise(
        split(line, re.escape(sep))
    )


def parse_fields(line: Column, sep: str = ";", escape: str = "\\") -> Column:
    """Split a line into unquoted, unescaped fields. Lines without quotes skip the quote-aware regex."""
    unquoted = transform(
        _split_quoted_fields(line, sep, escape), lambda field: _unquote(field, escape)
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, re.escape(sep)))


def parse_line(line: str, sep: str, escape: str) -> list[str]:
    """Parse one line in Python, matching ``parse_fields`` so that headers and data rows split identically."""

    def unquote(field: str) -> str:
        is_quoted = field.startswith('"') and field.endswith('"')
        return (
            re.sub(_escape_pattern(escape), r"\1", field[1:-1]) if is_quoted else field
        )

    return list(map(unquote, re.findall(_field_pattern(sep, escape), line + sep)))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if the result is empty."""
    return nullif(_unquote(field, "\\"), lit(""))


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, stripping the byte order mark and surrounding whitespace and quotes."""

    def clean_name(field: Column) -> Column:
        trimmed = regexp_replace(field_value(field), r"(?U)^\s+|\s+\z", "")
        return coalesce(btrim(trimmed, lit('"')), lit(""))

    return transform(split_fields(replace(line, lit(BYTE_ORDER_MARK))), clean_name)


def _field_pattern(sep: str, escape: str) -> str:
    # Match a quoted or unquoted field and its trailing separator. Possessive quantifiers avoid backtracking on long text.
    sep_re = re.escape(sep)
    escape_re = re.escape(escape)
    escape_sequence_re = '""' if escape == '"' else f"{escape_re}."
    return f'(?s)("(?:[^"{escape_re}]++|{escape_sequence_re})*+"|[^{sep_re}]*+){sep_re}'


def _escape_pattern(escape: str) -> str:
    escape_re = re.escape(escape)
    return f'{escape_re}(["{escape_re}])'


def _split_quoted_fields(line: Column, sep: str, escape: str) -> Column:
    return regexp_extract_all(
        concat(line, lit(sep)), lit(_field_pattern(sep, escape)), 1
    )


def _unquote(field: Column, escape: str) -> Column:
    unescaped = regexp_replace(
        field.substr(lit(2), length(field) - 2), _escape_pattern(escape), "$1"
    )
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
