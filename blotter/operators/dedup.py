"""Incident deduplication. Values are compared without normalization, and results are independent of input order."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from blotter.functions.text import quoted
from blotter.operators.frames import get_first_row_per_key

EVENT_ID = "event_id"
EVENT_KEY = "event_key"

# Any ID outside the N most frequent accounts for at most 1/N of the rows.
_MAX_HOT_IDS = 10_000


def with_event_key(df: DataFrame) -> DataFrame:
    """Add a non-null join key that maps one-to-one to the event ID.

    A null-safe join on the ID itself could not use bucketing or reuse an earlier shuffle on that ID.
    """
    return df.withColumn(
        EVENT_KEY, expr(f"CAST(coalesce({EVENT_ID} || '.', '') AS BINARY)")
    )


def _tiebreak_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    non_key_columns = [name for name in df.columns if name not in keys]
    return [asc_nulls_last(quoted(name)) for name in non_key_columns or keys]


def dedup_by_key(df: DataFrame, keys: Sequence[str] = (EVENT_ID,)) -> DataFrame:
    """Keep the first row per key, sorting by the non-key columns in schema order with nulls last."""
    return get_first_row_per_key(df, keys, _tiebreak_order(df, keys))


def dedup_exact(df: DataFrame) -> DataFrame:
    """Remove duplicate rows that match in every column."""
    return df.distinct()


def prune_dedup_columns(raw_df: DataFrame, needed: Collection[str]) -> DataFrame:
    """Drop the columns after the last ID or ``needed`` column, as they cannot affect the deduplicated ``needed`` values.

    They only break ties between rows that match on all needed columns, and the trailing free-text
    note accounts for most of the table's size.
    """
    columns = raw_df.columns
    last_index = max(
        index
        for index, name in enumerate(columns)
        if name == EVENT_ID or name in needed
    )
    return raw_df.select(*map(quoted, columns[: last_index + 1]))


def deduplicate(raw_df: DataFrame, needed: Collection[str] | None = None) -> DataFrame:
    """Keep one row per event ID, treating null as one ID. Without an ID column, remove exact duplicates.

    Pass ``needed`` to prune other columns where doing so cannot change the result.
    """
    if EVENT_ID not in raw_df.columns:
        return dedup_exact(raw_df)
    return dedup_by_key(
        raw_df if needed is None else prune_dedup_columns(raw_df, needed)
    )


def mark_duplicates(raw_df: DataFrame, hot_rows: int = 100_000) -> DataFrame:
    """Add ``is_duplicate``, which is true for the rows that ``deduplicate`` would remove.

    All rows are retained, so hot keys cannot be reduced before the shuffle. A key-only scan finds the
    most frequent IDs with more than ``hot_rows`` rows. Their rows are salted by input partition and ranked,
    and only the top row of each partition is ranked again in a single task. All other rows are shuffled once.
    """
    keys = [EVENT_ID] if EVENT_ID in raw_df.columns else raw_df.columns
    salted_window = Window.partitionBy(*map(quoted, keys), "_heat").orderBy(
        *_tiebreak_order(raw_df, keys)
    )
    is_first_row = row_number().over(salted_window) == 1
    final_salt = lit(-1)

    def add_duplicate_flag(salted_df: DataFrame) -> DataFrame:
        return salted_df.withColumn(
            "is_duplicate", ~(is_first_row & (col("_heat") == final_salt))
        ).drop("_heat")

    key_hash = xxhash64(*map(quoted, keys))
    hot_key_counts_df = (
        raw_df.groupBy(key_hash.alias("mark")).count().filter(col("count") > hot_rows)
    )
    is_hot = key_hash.isin(
        hot_hashes := [
            row.mark
            for row in hot_key_counts_df.orderBy(desc("count")).take(_MAX_HOT_IDS)
        ]
    )
    flagged_df = add_duplicate_flag(
        raw_df.filter(~is_hot).withColumn("_heat", final_salt)
    )
    if not hot_hashes:
        return flagged_df
    hot_df = raw_df.filter(is_hot).withColumn("_heat", spark_partition_id())
    return flagged_df.union(
        add_duplicate_flag(
            hot_df.withColumn(
                "_heat", when(is_first_row, final_salt).otherwise(col("_heat"))
            )
        )
    )
