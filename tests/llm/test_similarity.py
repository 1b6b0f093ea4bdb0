"""Test SimHash clustering and nearest-neighbor search against brute-force pairwise comparison."""

import math
import random
from functools import partial
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from blotter.llm import queries, simhash
from blotter.llm.neighbors import SearchSettings, nearest_neighbors
from blotter.llm.stable_hashing import HashTables
from blotter.llm.tiles import split_into_tiles
from blotter.llm.vectors import matrix_to_lists
from blotter.scratch import Workspace
from tests.llm.samples import (
    collect_by_doc_id,
    create_docs_df,
    make_texts_with_edge_cases,
    split_words,
    load_texts,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def fingerprint(text: str) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicate_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def test_fingerprints_and_components_match_reference_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(
        simhash, "map_blocks", partial(simhash.map_blocks, block_bytes=1000)
    )
    texts = make_texts_with_edge_cases()
    fingerprints = {doc_id: fingerprint(text or "") for doc_id, text in texts.items()}
    rows = collect_by_doc_id(
        simhash.near_duplicates(create_docs_df(spark, texts), max_distance=10)
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in rows.items()
    } == reference_near_duplicate_components(fingerprints, 10)


def test_simhash_query_matches_reference(spark, data_dir):
    fingerprints = {
        doc_id: fingerprint(text or "") for doc_id, text in load_texts(data_dir).items()
    }
    expected = {
        doc_id: [f"{fingerprints[doc_id]:016x}", root]
        for doc_id, root in reference_near_duplicate_components(fingerprints, 4).items()
    }
    assert {
        doc_id: rest
        for doc_id, *rest in queries.simhash_components(spark, data_dir).collect()
    } == expected


@pytest.mark.parametrize("count, n_segments", [(100, 5), (10**6, 3), (10**11, 2)])
def test_spanning_edges_connect_dense_clusters_for_any_segment_count(
    spark, monkeypatch, count, n_segments
):
    monkeypatch.setattr(simhash, "_TILE_SIZE", 16)
    rng, distinct_hashes = random.Random(count), set()
    for center in (0, 2**64 - 1, rng.getrandbits(64)):
        distinct_hashes |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(200)
        }
    fingerprints = dict(enumerate(distinct_hashes))
    segments = simhash.choose_segments(count, 4)
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    nodes_df = spark.createDataFrame(signed_rows, "node long, fingerprint long")
    with Workspace(spark, "links") as workspace:
        edges = simhash.find_spanning_edges(nodes_df, segments, 4, workspace).collect()
    assert len(segments) == n_segments
    assert reference_components(
        fingerprints, edges
    ) == reference_near_duplicate_components(fingerprints, 4)


def test_skewed_bucket_is_split_into_tiles_across_tasks(spark, settings):
    settings(adaptive_coalescePartitions_enabled="false")
    skewed_df = spark.createDataFrame(
        [(i, i * (i >= 1000)) for i in range(3000)], "id long, key long"
    )
    with Workspace(spark, "tiles") as workspace:
        tiles = (
            split_into_tiles(skewed_df, ["key"], "id", 50, workspace)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert len({row.task for row in tiles if row.key == 0}) > 4
    assert sorted(member.id for row in tiles for member in row.members) == list(
        range(3000)
    )
    assert max(len(row.members) for row in tiles) < 100


def exact_neighbors(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[int]:
    candidates = [
        (math.dist(vectors[query_id], vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    ]
    return [vec_id for _, vec_id in sorted(candidates)[:k]]


def test_neighbor_query_meets_recall_target_with_exact_scores(spark, large_data_dir):
    table = pq.read_table(
        Path(large_data_dir, "embeddings.parquet"), columns=["vec_id", "embedding"]
    )
    vectors = dict(zip(*table.to_pydict().values()))
    rows = sorted(queries.nearest_neighbors(spark, large_data_dir).collect())
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for vec_id in exact_neighbors(vectors, query_id, 10)
    }
    assert [row[:2] for row in rows] == [
        (query_id, rank)
        for query_id in sorted(vectors)
        if query_id % 100 == 0
        for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, row.score, row.vec_id))
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in rows
    )
    assert len(expected & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * len(
        expected
    )


def test_falls_back_to_exact_search_when_probing_is_insufficient(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate([*rng.normal(size=(600, 16)).tolist(), *[[1.0] * 16] * 400])
    )
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    settings = SearchSettings(max_probes=1, cell_size=256, tile_size=256)
    rows = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5, settings
    ).collect()
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 1000, 50)
        for rank, vec_id in enumerate(exact_neighbors(vectors, query_id, 5), 1)
    ]
    assert sorted(row[:3] for row in rows) == expected


def test_neighbors_do_not_depend_on_tile_size(spark):
    vectors_df = spark.createDataFrame(
        list(enumerate(np.random.default_rng(3).normal(size=(3000, 16)).tolist())),
        VECTORS_SCHEMA,
    )
    small_tile_rows, large_tile_rows = (
        sorted(
            nearest_neighbors(
                vectors_df,
                vectors_df.filter("vec_id < 300"),
                5,
                SearchSettings(0.6, tile_size=size),
            ).collect()
        )
        for size in (16, 4096)
    )
    assert small_tile_rows == large_tile_rows and len(small_tile_rows) == 1500


def test_clustered_vectors_reach_high_recall_with_few_comparisons(spark):
    rng, count = np.random.default_rng(4), 60_000
    vectors = rng.normal(size=(1500, 32))[
        rng.integers(1500, size=count)
    ] + 0.15 * rng.normal(size=(count, 32))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(count), "embedding": matrix_to_lists(vectors)})
    )
    rows = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 200 = 0")
    ).collect()
    distances_by_query = {
        query_id: np.square(vectors - vectors[query_id]).sum(axis=1)
        for query_id in range(0, count, 200)
    }
    expected = {
        (query_id, vec_id)
        for query_id, distances in distances_by_query.items()
        for vec_id in np.argpartition(distances, 11)[:11]
        if vec_id != query_id
    }
    assert len(expected & {(row.query_id, row.vec_id) for row in rows}) >= 0.95 * len(
        expected
    )
    assert np.mean([row.n_compared for row in rows]) < count / 10


def test_only_vectors_of_the_same_dimension_are_compared(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 0.0],
        [5.0, 0.0],
        [1.0, 0.0, 0.0],
        [1.0, 3.0, 4.0],
        [7.0],
    ]
    vectors_df = spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)
    queries_df = vectors_df.union(
        spark.createDataFrame([(9, [1.0] * 4)], VECTORS_SCHEMA)
    )
    rows = (
        nearest_neighbors(vectors_df, queries_df, k=1)
        .select("query_id", "vec_id", "score")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (0, 1, 1.0),
        (1, 0, 1.0),
        (2, 1, 3.0),
        (3, 4, 5.0),
        (4, 3, 5.0),
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (5, [9.0, 9.0]),
        (3, [1.0, -1.0]),
        (3, [1.0, -1.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS vector", "2 AS bucket", "3 AS VEC_ID")
    queries_df = vectors_df.toDF("vec_id", "embedding", *"abc").filter(
        "vec_id = 0 OR vec_id > 9"
    )
    rows = nearest_neighbors(vectors_df, queries_df).collect()
    assert sorted(row[:4] for row in rows) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
    ]
    assert (
        nearest_neighbors(vectors_df.limit(0), vectors_df).count()
        == nearest_neighbors(vectors_df, vectors_df.limit(0)).count()
        == 0
    )


def test_buckets_are_probed_in_order_of_collision_probability():
    rng = np.random.default_rng(2)
    hashes = HashTables.fit(
        4, 200, 4.0, tables=1, bucket_size=32, cell_size=256, seed=1
    ).own
    projections = hashes.places(rng.normal(size=4))
    (probabilities,), (keys,) = hashes.likeliest(projections, 0.4, 30)
    sampled_keys = hashes.keys(
        projections + 0.4 * rng.normal(size=(50_000, *projections.shape))
    )
    assert len(set(keys)) == 30 and probabilities.tolist() == sorted(
        probabilities, reverse=True
    )
    assert probabilities.tolist() == pytest.approx(
        [(sampled_keys == key).mean() for key in keys], abs=0.01
    )
    assert (
        probabilities.tolist()
        == hashes.likeliest(projections, 0.4, 10_000)[0][0, :30].tolist()
    )


@pytest.mark.parametrize("recall", [0.5, 0.97])
def test_combined_probes_closely_match_target_recall(recall):
    rng = np.random.default_rng(5)
    tables = HashTables.fit(
        8, 10**6, 8.0, tables=8, bucket_size=32, cell_size=2048, seed=1
    )
    query = np.arange(8.0)
    probes = tables.probes(query, 0.2 * tables.width, recall, 20_000)
    probed_buckets = {
        cell: set(probes.buckets[:count])
        for cell, count in zip(probes.cells, probes.counts)
    }
    cells, buckets = (
        hashes.keys(
            hashes.places(query) + 0.2 * rng.normal(size=(20_000, *hashes.shifts.shape))
        )
        for hashes in (tables.shared, tables.own)
    )
    missed = [
        probed_buckets.get(cell, set()).isdisjoint(bucket_keys)
        for cell, bucket_keys in zip(cells[:, 0], buckets.astype(np.int32))
    ]
    assert recall - 0.01 < 1 - np.mean(missed) < recall + 0.05
    assert (
        tables.probes(query, 0.2 * tables.width, recall, probes.counts.sum() - 1)
        is None
    )
    assert tables.probes(query, math.inf, recall, 20_000) is None
