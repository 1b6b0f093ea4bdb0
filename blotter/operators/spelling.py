"""Fuzzy matching of rare name variants to their common spelling, without a cross join.

Candidate pairs are joined on blocking keys that any two names within edit distance 2 are guaranteed to
share. Short names are keyed by their variants with up to two characters deleted. The number of such keys
is quadratic in the length, so long names are split into twelve segments and keyed by their variants with
two segments removed. Two long names then become candidates only if five sixths of their text matches,
regardless of how long a prefix they share with other names.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    length,
    levenshtein,
    lit,
    nullif,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from blotter.functions.text import is_missing, quoted, normalize_text
from blotter.operators.frames import get_first_row_per_key
from blotter.scratch import materialize

MAX_EDIT_DISTANCE = 2
_LONGEST_SHORT_NAME, _PARTS = 40, 12
# All length changes that up to two edits can cause in a pair of segments.
_LENGTH_DELTAS = [
    pair
    for pair in product(range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDIT_DISTANCE
]


def suggest_spelling_fixes(
    raw_df: DataFrame, column: str = "neighborhood", min_frequency_ratio: int = 10
) -> DataFrame:
    """Return each name's best match within two edits that is at least ``min_frequency_ratio`` times as frequent.

    Matches are ranked by edit distance, then by descending frequency, then in code point order. Names
    are normalized before comparison, and suggestions are not resolved transitively.
    """
    spelling_counts = raw_df.groupBy(column).count().filter(~is_missing(column))
    name_counts = spelling_counts.groupBy(normalize_text(column).alias("name")).agg(
        F.sum("count").alias("rows")
    )
    # Similar names share many keys and Levenshtein is slow on long strings, so deduplicate the pairs first.
    # Filter on distance last: an earlier filter would be pushed down into the join and evaluated per key.
    pairs = generate_candidate_pairs(
        materialize(name_counts, "names"), column, min_frequency_ratio
    ).distinct()
    distance = nullif(levenshtein(column, "suggested_name", MAX_EDIT_DISTANCE), lit(-1))
    sort_order = [
        asc_nulls_last("edit_distance"),
        desc("suggested_count"),
        "suggested_name",
    ]
    best_matches = get_first_row_per_key(
        pairs.withColumn("edit_distance", distance), [column], sort_order
    )
    return best_matches.filter(isnotnull("edit_distance"))


def generate_candidate_pairs(
    name_counts: DataFrame, column: str, min_frequency_ratio: int
) -> DataFrame:
    """Pair each name with those at least ``min_frequency_ratio`` times as frequent, one row per shared blocking key.

    ``name_counts`` must have the columns ``(name, rows)``.
    """
    common_df = name_counts.filter(col("rows") >= min_frequency_ratio).withColumn(
        "key", explode(_build_index_keys())
    )
    rare_df = name_counts.filter(
        col("rows") * min_frequency_ratio <= name_counts.agg(F.max("rows")).scalar()
    )
    rare_df = rare_df.withColumn("key", explode(_build_search_keys())).toDF(
        column, "row_count", "key"
    )
    pairs = rare_df.join(
        common_df.toDF("suggested_name", "suggested_count", "key"), "key"
    ).drop("key")
    meets_ratio = col("suggested_count") >= col("row_count") * min_frequency_ratio
    return pairs.filter(meets_ratio & (col("suggested_name") != col(quoted(column))))


def _build_index_keys() -> Column:
    """Return the blocking keys under which a name is indexed."""
    name = col("name")
    return when(
        length(name) <= _LONGEST_SHORT_NAME, _hash_deletion_variants(name)
    ).otherwise(_hash_without_segments(name, [(0, 0)]))


def _build_search_keys() -> Column:
    """Return the blocking keys used to look up all indexed names within two edits of a name."""
    name = col("name")
    empty_array = array().cast("array<bigint>")
    short_keys = when(
        length(name) <= _LONGEST_SHORT_NAME + MAX_EDIT_DISTANCE,
        _hash_deletion_variants(name),
    )
    long_keys = when(
        length(name) > _LONGEST_SHORT_NAME - MAX_EDIT_DISTANCE,
        _hash_without_segments(name, _LENGTH_DELTAS),
    )
    return array_union(
        short_keys.otherwise(empty_array), long_keys.otherwise(empty_array)
    )


def _hash_deletion_variants(name: Column) -> Column:
    """Hash every variant of the name with up to two characters deleted."""

    def delete_char(text: Column, position: Column) -> Column:
        return overlay(text, lit(""), position, lit(1))

    # Deleting past the end is a no-op, which yields the name itself and its single-deletion variants.
    past_end = length(name) + 1

    def hash_variants_from(first_pos: Column) -> Column:
        shortened = delete_char(name, first_pos)
        return transform(
            sequence(first_pos, past_end),
            lambda second_pos: xxhash64(delete_char(shortened, second_pos)),
        )

    return array_distinct(
        flatten(transform(sequence(lit(1), past_end), hash_variants_from))
    )


def _hash_without_segments(
    name: Column, length_deltas: list[tuple[int, int]]
) -> Column:
    """Hash every variant of the name with two segments removed, once per pair of ``length_deltas``.

    The deltas say how much longer the two removed segments are than in the indexed name, whose length
    determines the segment boundaries.
    """

    def to_array_literal(pairs) -> Column:
        return expr(
            f"array({', '.join(f'array({first}, {second})' for first, second in pairs)})"
        )

    def build_key(removed: Column, deltas: Column) -> Column:
        indexed_length = length(name) - deltas[0] - deltas[1]

        def slice_segments(
            start_segment: Column, stop_segment: Column, offset: Column | int
        ) -> Column:
            start, end = (
                (indexed_length * segment / _PARTS).cast("int")
                for segment in (start_segment, stop_segment)
            )
            return name.substr(start + offset + 1, end - start)

        return xxhash64(
            indexed_length,
            removed,
            slice_segments(lit(0), removed[0], 0),
            slice_segments(removed[0] + 1, removed[1], deltas[0]),
            slice_segments(removed[1] + 1, lit(_PARTS), deltas[0] + deltas[1]),
        )

    segment_pairs = to_array_literal(combinations(range(_PARTS), 2))
    delta_pairs = to_array_literal(length_deltas)
    return flatten(
        transform(
            segment_pairs,
            lambda removed: transform(
                delta_pairs, lambda deltas: build_key(removed, deltas)
            ),
        )
    )


def apply_spelling_fixes(
    df: DataFrame, fixes_df: DataFrame, column: str = "neighborhood"
) -> DataFrame:
    """Replace each name listed in ``fixes_df`` with its suggestion, non-transitively, and flag it as ``is_respelled``."""
    joined = df.join(fixes_df.select(column, "suggested_name"), column, "left")
    column_updates = {
        column: coalesce("suggested_name", column),
        "is_respelled": isnotnull("suggested_name"),
    }
    return joined.withColumns(column_updates).drop("suggested_name")
