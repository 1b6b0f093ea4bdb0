"""Test product quantization against a brute-force k-means reference implementation."""

import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter.llm import part_trie, queries
from blotter.llm.part_trie import PartTrie
from blotter.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    distinct_subvectors,
    with_label_errors,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label string"


def reference_quantize(
    vectors: dict[int, list[float]],
    n_subvectors: int,
    n_centroids: int,
    n_iterations: int,
) -> tuple[dict, list]:
    """Return ``(code, error)`` by vector ID, and the codebooks as nested lists."""
    subvector_dim = len(next(iter(vectors.values()))) // n_subvectors
    int_vectors = [
        [math.floor(256 * value) for value in vectors[vec_id]]
        for vec_id in sorted(vectors)
    ]
    codebooks, assignments = [], []

    def find_nearest_centroid(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    for subspace in range(n_subvectors):
        subvectors = [
            vector[subspace * subvector_dim :][:subvector_dim] for vector in int_vectors
        ]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)]
                or old_centroid
                for cluster, old_centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    codes = [
        (bytes(i for _, i in matches), sum(error for error, _ in matches))
        for matches in zip(*assignments)
    ]
    return dict(zip(sorted(vectors), codes)), codebooks


def assert_matches_reference(
    vectors_df, vectors: dict[int, list[float]], *quantizer_args: int
) -> None:
    codes_df, codebooks = compress_vectors(vectors_df, *quantizer_args)
    actual = {row.vec_id: (row.code, row.error) for row in codes_df.collect()}
    assert (actual, codebooks.entries.tolist()) == reference_quantize(
        vectors, *quantizer_args
    )
    assert codes_df.count() == len(vectors)


def test_trie_has_one_node_per_distinct_prefix():
    subvectors = np.array([[2, 1, 0], [-1, 5, 5], [2, 1, 0], [2, 1, -3], [2, 0, 0]])
    trie = PartTrie.of(subvectors)
    assert [level.tolist() for level in trie.values] == [
        [-1, 2],
        [5, 0, 1],
        [5, 0, -3, 0],
    ]
    assert [level.tolist() for level in trie.parents] == [
        [0, 0],
        [0, 1, 1],
        [0, 1, 2, 2],
    ]
    assert (trie.leaves[trie.leaf_of] == subvectors).all()


@pytest.mark.parametrize("at_once, width", [(1, 3), (70, 5), (1 << 16, 1), (200, 1500)])
def test_trie_finds_first_nearest_centroid_for_any_batch_size(
    monkeypatch, at_once, width
):
    monkeypatch.setattr(part_trie, "_DISTANCES_AT_ONCE", at_once)
    rng = np.random.default_rng(width)
    subvectors = rng.integers(-2, 3, (300, width))
    centroids = rng.integers(-2, 3, (9, width))
    weights = np.arange(300)
    distances = np.square(subvectors[:, None] - centroids).sum(axis=2)
    trie = PartTrie.of(subvectors)
    codes, errors = (
        leaf_values[trie.leaf_of] for leaf_values in trie.nearest(centroids)
    )
    assert (codes == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    counts, sums = trie.weighted_sums(centroids, weights)
    membership_weights = (codes == np.arange(9)[:, None]) * weights
    assert (counts == membership_weights.sum(axis=1)).all() and (
        sums == membership_weights @ subvectors
    ).all()


@pytest.mark.parametrize("n_entries, rounds", [(7, 3), (256, 1), (3, 0)])
def test_codes_match_reference_with_ties_and_skew_across_batches(
    spark, settings, n_entries, rounds
):
    settings(
        execution_arrow_maxRecordsPerBatch="37",
        adaptive_coalescePartitions_enabled="false",
    )
    values = np.random.default_rng(rounds).integers(-3, 3, (240, 6)) / 100
    values[::3] = values[0]
    vectors = dict(zip(range(500, -700, -5), values.tolist()))
    vectors_df = spark.createDataFrame(
        [(*row, None) for row in vectors.items()], VECTORS_SCHEMA
    )
    assert_matches_reference(vectors_df, vectors, 2, n_entries, rounds)


def test_duplicate_subvectors_are_aggregated_into_one_weighted_row(spark):
    int_vectors_df = spark.createDataFrame(
        [([4, 4, 1, 2],)] * 50 + [([4, -4, 1, 2],)], "vector array<long>"
    )
    assert [
        tuple(row) for row in distinct_subvectors(int_vectors_df, 2, 2).collect()
    ] == [
        (0, [4, -4], 1),
        (0, [4, 4], 50),
        (1, [1, 2], 51),
    ]


def test_drops_invalid_rows_pads_short_vectors_and_ignores_extra_columns(spark):
    valid_rows = [
        (1, [0.5, -0.5, 0.1]),
        (1, [0.5, -0.5, 0.1]),
        (2, [0.0, 0.0]),
        (2, [9.0]),
        (3, []),
        (4, [-0.001]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [1.0, -math.inf]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, None) for row in valid_rows + invalid_rows], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", *[f"1 AS {name}" for name in "vector code error part LABEL VEC_ID".split()]
    )
    padded_vectors = {
        1: [0.5, -0.5, 0.1, 0],
        2: [0] * 4,
        3: [0] * 4,
        4: [-0.001, 0, 0, 0],
    }
    assert_matches_reference(vectors_df, padded_vectors, 2, 64, 2)


def test_empty_input_without_label_column_yields_no_codes(spark):
    codes_df, codebooks = compress_vectors(
        spark.createDataFrame([], VECTORS_SCHEMA).drop("label")
    )
    assert (
        with_label_errors(codes_df).collect() == []
        and codebooks.sha256() == hashlib.sha256().hexdigest()
    )


def test_rejects_components_too_large_for_exact_sums(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e300], "a")], VECTORS_SCHEMA))


def test_sums_errors_by_label_with_null_as_its_own_group(spark):
    codes_df = spark.createDataFrame(
        [(None, 1), (None, 2), ("", 4), ("a", 8), ("a", 16)], "label string, error long"
    )
    totals = {
        row.error: row.label_error for row in with_label_errors(codes_df).collect()
    }
    assert totals == {1: 3, 2: 3, 4: 4, 8: 24, 16: 24}


def test_reconstruction_error_matches_reported_error(spark):
    values = np.random.default_rng(5).normal(size=(200, 8))
    vectors_df = spark.createDataFrame(
        [(vec_id, vector, "a") for vec_id, vector in enumerate(values.tolist())],
        VECTORS_SCHEMA,
    )
    codes_df, codebooks = compress_vectors(vectors_df, 4, 16)
    rows = (
        codebooks.decode(codes_df).join(codes_df, "vec_id").orderBy("vec_id").collect()
    )
    residuals = np.floor(256 * np.array([row.embedding for row in rows])) - np.floor(
        256 * values
    )
    assert np.square(residuals).sum(axis=1).tolist() == [row.error for row in rows]


def test_saved_codebooks_encode_new_vectors_to_nearest_centroids(spark, tmp_path):
    values = np.random.default_rng(6).normal(size=(90, 6))
    values[-1, 2:] = 0
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(
            [*values[:-1].tolist(), values[-1, :2].tolist(), None]
        )
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    path = str(tmp_path / "codebooks.json")
    train_codes_df, codebooks = compress_vectors(vectors_df.filter("vec_id < 40"), 3, 8)
    codebooks.save(spark, path)
    codes = Codebooks.load(spark, path).encode(vectors_df).orderBy("vec_id").collect()
    assert codes[:40] == train_codes_df.orderBy("vec_id").collect()
    distances = np.square(
        np.floor(256 * values).reshape(90, 3, 1, 2) - codebooks.entries
    ).sum(axis=3)
    assert [list(row.code) for row in codes] == distances.argmin(axis=2).tolist()
    assert [row.error for row in codes] == distances.min(axis=2).sum(axis=1).tolist()


@pytest.mark.parametrize(
    "shape, reason", [((2, 4, 1), "at most 2 components"), ((3, 0, 1), "no vectors")]
)
def test_encode_rejects_oversized_vectors_and_empty_codebooks(spark, shape, reason):
    with pytest.raises(ValueError, match=reason):
        Codebooks(np.zeros(shape, np.int64), 256).encode(
            spark.createDataFrame([(1, [0.1] * 3, "a")], VECTORS_SCHEMA)
        )


def test_loading_missing_codebooks_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Codebooks.load(spark, str(tmp_path / "codebooks.json"))


def test_compressed_vectors_query_matches_reference(spark, data_dir):
    rows = pq.read_table(Path(data_dir, "embeddings.parquet")).to_pylist()
    codes, codebooks = reference_quantize(
        {row["vec_id"]: row["embedding"] for row in rows}, 16, 64, 2
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    labels = {row["vec_id"]: row["label"] for row in rows}
    totals = Counter()
    for vec_id, (_, error) in codes.items():
        totals[labels[vec_id]] += error
    expected = [
        (vec_id, code.hex(), error, totals[labels[vec_id]], digest)
        for vec_id, (code, error) in codes.items()
    ]
    assert (
        sorted(map(tuple, queries.compressed_vectors(spark, data_dir).collect()))
        == expected
    )
