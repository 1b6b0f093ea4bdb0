"""Test spelling correction, connected components and near-duplicate linkage against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from blotter.operators.cleaning import clean_incidents
from blotter.operators.components import connected_components
from blotter.operators.linkage import COMPARED_COLUMNS, link_near_duplicates
from blotter.operators.spelling import generate_candidate_pairs, suggest_spelling_fixes
from blotter.queries import lake, quality, tables
from tests import plain_python
from tests.comparison import collect_sorted_rows
from tests.rows import (
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    create_df,
    make_incident,
    make_dirty_incidents,
)

NAMES_SCHEMA = pa.schema([("neighborhood", pa.string())])
EDGES_SCHEMA = pa.schema([("one", pa.int64()), ("other", pa.int64())])


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_corrections(values: list[str | None]) -> list[tuple]:
    counts = Counter(filter(None, map(plain_python.standard, values)))
    corrections = []
    for name, row_count in counts.items():
        candidates = [
            other
            for other in counts
            if counts[other] >= 10 * row_count and abs(len(other) - len(name)) <= 2
        ]
        ranked = sorted(
            (edit_distance(name, other), -counts[other], other) for other in candidates
        )
        distance, _, best_match = ranked[0] if ranked else (3, 0, "")
        if distance <= 2:
            corrections.append(
                (name, row_count, best_match, counts[best_match], distance)
            )
    return sorted(corrections)


def add_typos(rng: random.Random, name: str, alphabet: str) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", *alphabet])
            + name[position + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize(
    "lengths",
    [range(1, 9), range(37, 45), [90, 91]],
    ids=["short", "at-the-switch", "long"],
)
def test_spelling_fixes_match_brute_force(spark, lengths):
    rng = random.Random(5)
    alphabet = "ABÑ\U0001f6a8\u0301"
    canonical_names = [
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in range(3)
    ]
    values = [
        name
        for name in canonical_names
        for _ in range(rng.choice([9, 10, 10, 20, 100]))
    ]
    values += [
        add_typos(rng, name, alphabet).lower()
        for name in canonical_names
        for _ in range(12)
    ] + [None, " na "] * 10
    corrections = collect_sorted_rows(
        suggest_spelling_fixes(
            create_df(
                spark, [{"neighborhood": value} for value in values], NAMES_SCHEMA
            )
        )
    )
    assert corrections == brute_force_corrections(values) and len(corrections) > 20


def test_very_long_names_are_compared_without_truncation(spark):
    name = "AB" * 10_000
    values = [name] * 10 + [name[:-1] + "X", name[:-3] + "XXX"]
    corrections = collect_sorted_rows(
        suggest_spelling_fixes(
            create_df(
                spark, [{"neighborhood": value} for value in values], NAMES_SCHEMA
            )
        )
    )
    assert corrections == [(values[10], 1, name, 10, 1)]


def test_spelling_fixes_match_brute_force_on_default_dataset(spark, data_dir):
    values = (
        tables.read_incidents(spark, data_dir)
        .select("neighborhood")
        .toArrow()[0]
        .to_pylist()
    )
    assert collect_sorted_rows(
        quality.neighborhood_spelling_fixes(spark, data_dir)
    ) == brute_force_corrections(values)


def reference_components(edges) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(7)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    components_df = connected_components(
        create_df(
            spark, [{"one": src, "other": dst} for src, dst in edges], EDGES_SCHEMA
        )
    )
    roots = {
        node: min(component) for node, component in reference_components(edges).items()
    }
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_near_duplicate_linkage_matches_brute_force(spark):
    # Synthetic notes at the minimum length for linkage and one character below it.
    boundary_rows = [
        make_incident(f"N{length}{i}", note="ñ" * length)
        for length in (39, 40)
        for i in range(3)
    ]
    rows = make_dirty_incidents(500) + boundary_rows
    clean_rows = plain_python.clean_rows(
        plain_python.deduplicate_by_event_id(rows).values()
    )
    eligible_rows = [
        row for row in clean_rows if row["event_id"] and len(row["note"] or "") >= 40
    ]
    edges = [
        (left["event_id"], right["event_id"])
        for left, right in combinations(eligible_rows, 2)
        if left["note"] == right["note"]
        and sum(left[column] != right[column] for column in COMPARED_COLUMNS) <= 1
    ]
    expected = sorted(
        (event_id, min(component), len(component))
        for event_id, component in reference_components(edges).items()
    )
    assert (
        collect_sorted_rows(
            link_near_duplicates(
                clean_incidents(create_df(spark, rows, RAW_ARROW_SCHEMA), CLEANING_SPEC)
            )
        )
        == expected
    )
    assert ("N402", "N400", 3) in expected and max(size for *_, size in expected) > 5


def test_long_names_with_common_prefix_pair_only_with_their_own_variants(spark):
    rng = random.Random(6)
    prefix = "COMPLEJO HABITACIONAL DEL CAMINO VIEJO, SECTOR "
    canonical_names = [
        prefix + "".join(rng.choices("ABCDEFGHIJKLMNOP", k=20)) for _ in range(1000)
    ]
    rows = [(name, 10) for name in canonical_names] + [
        (f"{name[:55]}Z{name[56:]}", 1) for name in canonical_names
    ]
    pairs_df = generate_candidate_pairs(
        spark.createDataFrame(rows, "name string, rows long"), "name", 10
    ).distinct()
    assert pairs_df.count() == len(canonical_names)


def test_respelled_report_merges_rare_spellings_into_canonical_names(spark, data_dir):
    corrections = {
        name: canonical
        for name, _, canonical, *_ in collect_sorted_rows(
            quality.neighborhood_spelling_fixes(spark, data_dir)
        )
    }
    counts = Counter()
    attempts = Counter()
    reassigned = Counter()
    for name, _, incidents, attempted, *_ in collect_sorted_rows(
        lake.neighborhood_report(spark, data_dir)
    ):
        counts[corrections.get(name, name)] += incidents
        attempts[corrections.get(name, name)] += attempted
        reassigned[corrections.get(name, name)] += incidents * (name in corrections)
    expected = [
        (
            name,
            rank,
            counts[name],
            attempts[name],
            counts[name] - attempts[name],
            reassigned[name],
        )
        for rank, name in enumerate(
            sorted(counts, key=lambda name: (-counts[name], name)), start=1
        )
    ]
    assert collect_sorted_rows(
        lake.neighborhood_report_respelled(spark, data_dir).drop("attempt_rate_pct")
    ) == sorted(expected)
    assert reassigned.total() > 0
