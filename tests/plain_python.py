"""Row-by-row Python reference implementation of the cleaning rules, used to verify the Spark code."""

import re
from collections import Counter

from blotter.vocabulary import INCIDENT_COLUMNS, MISSING_MARKERS, MONTH_NAMES, YES_FLAGS


def standard(value: str | None) -> str | None:
    text = (value or "").strip(" ").upper()
    return None if text in MISSING_MARKERS else text


def number(value: str | None) -> int:
    return int(value) if re.fullmatch("[0-9]+", standard(value) or "") else -1


def failed_rule(row: dict, as_of_year: int = 2025) -> str | None:
    rule_results = {
        "null_offense": standard(row["offense"]),
        "null_year": standard(row["event_year"]),
        "null_month": standard(row["month_name"]),
        "null_neighborhood": standard(row["neighborhood"]),
        "null_jurisdiction": standard(row["jurisdiction"]),
        "year_range": as_of_year - 20 <= number(row["event_year"]) <= as_of_year,
        "month_spelling": standard(row["month_name"]) in MONTH_NAMES,
        "hour_range": 0 <= number(row["event_hour"]) <= 23,
    }
    return next((rule for rule, passed in rule_results.items() if not passed), None)


def clean_rows(rows, as_of_year: int = 2025) -> list[dict]:
    """Return the valid rows with normalized values, without deduplicating them."""
    return [
        {
            **row,
            **{name: standard(row[name]) for name in INCIDENT_COLUMNS},
            **{
                name: standard(row[name]) and row[name] for name in ("event_id", "note")
            },
            **{name: number(row[name]) for name in ("event_year", "event_hour")},
            "weekday_name": standard(row["weekday_name"]) or "DESCONOCIDO",
            "attempted": "SI" if standard(row["attempted"]) in YES_FLAGS else "NO",
            "time_band": ("MADRUGADA", "MAÑANA", "TARDE", "NOCHE")[
                number(row["event_hour"]) // 6
            ],
        }
        for row in rows
        if failed_rule(row, as_of_year) is None
    ]


def deduplicate_by_event_id(raw_rows: list[dict]) -> dict:
    """Map each event ID to its first row when sorted by the other incident columns, nulls last."""
    sorted_rows = sorted(
        raw_rows,
        key=lambda row: [
            (row[name] is None, row[name] or "") for name in INCIDENT_COLUMNS[1:]
        ],
    )
    return {row["event_id"]: row for row in reversed(sorted_rows)}


def get_latest_reports(reports: list[dict]) -> dict:
    return {
        row["event_id"]: row
        for row in sorted(
            reports, key=lambda row: (row["received_at"], row["report_id"])
        )
    }


def deduplicate_reports(reports: list[dict]) -> list[dict]:
    return list({row["report_id"]: row for row in reports}.values())


def fact(cleaned_rows: list[dict], dimensions) -> Counter:
    """Aggregate rows by the given dimensions and return the fact rows as a multiset of tuples."""
    total_counts = Counter(
        tuple(row[name] for name in dimensions) for row in cleaned_rows
    )
    attempted_counts = Counter(
        tuple(row[name] for name in dimensions)
        for row in cleaned_rows
        if row["attempted"] == "SI"
    )
    return Counter(
        (*key, attempted_counts[key], total - attempted_counts[key], total)
        for key, total in total_counts.items()
    )


def to_multiset(rows: list[dict], columns=None) -> Counter:
    return Counter(tuple(row[name] for name in columns or row) for row in rows)
