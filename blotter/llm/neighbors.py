"""Approximate nearest neighbor search using multi-probe p-stable LSH, reranked by exact distance.

1. Each vector is stored once, in its cell, along with its bucket key for each hash table, so the tables
   hold only ids. Duplicate vectors are capped at the ``k + 1`` lowest ids, since tie-breaking by id
   means that no query can return the others.
2. A query's most likely buckets yield ``k`` candidates; the farthest is an upper bound on the true ``k``-th distance.
3. The query probes buckets until a neighbor at that distance would be found with probability ``recall``.
   Closer neighbors are more likely to be found, so the recall target holds at any dataset size and density.
4. A query that exceeds the probe limit retries with a larger radius to get a tighter bound. If it still
   exceeds the limit, it falls back to a blockwise brute-force scan of all vectors.

A query vector is shuffled once to each cell it probes, along with the bucket keys to look up there. The task
deduplicates candidates across hash tables and computes each distance once.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    var_pop,
    xxhash64,
)

from blotter.llm.blocks import expand_runs, lengths_to_offsets
from blotter.llm.corpus import get_shuffle_partitions
from blotter.llm.parcels import group_by_destination
from blotter.llm.stable_hashing import HashTables, Probes
from blotter.llm.tiles import split_into_tiles
from blotter.llm.vectors import matrix_to_lists, lists_to_matrix, select_finite_vectors
from blotter.operators.frames import union_parts
from blotter.scratch import Workspace, materialize

_CELL_KEYS = ["length", "cell"]
_CELL_RESULT_SCHEMA = (
    "query_id long, n_compared long, vec_ids array<long>, scores array<double>"
)
_CELL_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": "int64",
        "n_compared": "int64",
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_PROBE_ARROW_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "cell": pa.int64(), "buckets": pa.list_(pa.int32())}
)
_QUERIES_PER_TILE = 1024
# Radii (in slot widths) and recall for the initial distance bound. The larger radius is used only if the bound is too loose.
_FIRST_REACHES = (1 / 8, 1 / 2)
_FIRST_RECALL = 0.5


@dataclass(frozen=True)
class SearchSettings:
    """LSH parameters. About ``bucket_size`` vectors share all of a table's hashes, and ``cell_size`` the leading ones.

    ``tile_size`` caps the number of vectors per index row. It affects performance only, never the result.
    """

    recall: float = 0.97
    tables: int = 8
    bucket_size: int = 32
    cell_size: int = 16_384
    tile_size: int = 4096
    max_probes: int = 20_000
    seed: int = 7


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbors as ``(query_id, rank, vec_id, score, n_compared)``.

    Neighbors are ranked by ``score``, the Euclidean distance, and then by id. ``n_compared`` is the total number
    of distances computed for the query. Both inputs need ``vec_id`` and ``embedding``; other columns are ignored.
    Each vector length is searched separately, as distance is undefined across lengths. A query never matches
    its own id, and returns all other vectors if there are fewer than ``k``. Rows are skipped if the id or
    vector is null, or the vector is all zeros or contains a null or non-finite value. Duplicate ids resolve
    to the lowest vector. An empty input returns no rows.
    """
    with Workspace(vectors.sparkSession, "neighbors") as workspace:
        index = _LshIndex(vectors, k, settings, workspace)
        pending = (
            _select_valid_vectors(queries)
            .filter(col("length").isin(index.lengths))
            .withColumn("bound", lit(math.inf))
        )
        pending, results = workspace.store(pending), []
        for radius in _FIRST_REACHES:
            active = pending.drop("cell", "buckets")
            results.append(
                index.visit(
                    index.probes(active, _FIRST_RECALL, radius).join(active, "vec_id")
                )
            )
            kth_distances = (
                _merge_top_k(results[-1], k)
                .filter(col("rank") == k)
                .selectExpr("query_id AS vec_id", "score")
            )
            bounded = active.join(kth_distances, "vec_id", "left").withColumn(
                "bound", least("bound", "score")
            )
            bounded = workspace.store(bounded.drop("score"))
            probes = index.probes(bounded, settings.recall).join(bounded, "vec_id")
            results.append(index.visit(probes))
            if (pending := probes.filter("cell IS NULL")).isEmpty():
                break
        else:
            results.append(index.visit_all(pending))
        comparison_counts = (
            union_parts(*results)
            .groupBy("query_id")
            .agg(F.sum("n_compared").alias("n_compared"))
        )
        return materialize(
            _merge_top_k(union_parts(*results), k).join(comparison_counts, "query_id"),
            "neighbors",
        )


class _LshIndex:
    """LSH index consisting of the materialized tiles of every cell and the hash tables for each vector length."""

    def __init__(
        self, vectors: DataFrame, k: int, settings: SearchSettings, workspace: Workspace
    ):
        self._k = k
        self._settings = settings
        self._workspace = workspace
        duplicate_rank = row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        vectors = (
            _select_valid_vectors(vectors)
            .withColumn("copy_no", duplicate_rank)
            .filter(col("copy_no") <= k + 1)
            .drop("copy_no")
        )
        vectors = workspace.store(vectors)
        stats = _collect_stats_by_length(vectors)
        sizes = settings.tables, settings.bucket_size, settings.cell_size
        self.lengths = list(stats)
        self._count = sum(count for count, _ in stats.values())
        self._tables_for = lambda length: HashTables.fit(
            length, *stats[length], *sizes, settings.seed
        )
        bucketed = _assign_buckets(vectors, self._tables_for)
        self._tiles = workspace.store(
            split_into_tiles(
                bucketed, _CELL_KEYS, "vec_id", settings.tile_size, workspace
            )
        )
        workspace.release(vectors)

    def probes(
        self, queries: DataFrame, recall: float, radius: float = math.inf
    ) -> DataFrame:
        """Return ``(vec_id, cell, buckets)`` probes for neighbors within each query's ``bound`` and ``radius`` slot widths.

        ``cell`` is null if the target recall cannot be met within the probe limit.
        """
        get_tables = self._tables_for
        max_probes = self._settings.max_probes

        def generate_probes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tables, batch in _split_by_length(batches, get_tables):
                distances = np.minimum(batch["bound"].to_numpy(), radius * tables.width)
                for vec_id, query, distance in zip(
                    batch["vec_id"].to_pylist(),
                    lists_to_matrix(batch["vector"]),
                    distances,
                ):
                    yield _build_probe_batch(
                        vec_id, tables.probes(query, distance, recall, max_probes)
                    )

        # Query rows are small but CPU-heavy, so input size is a poor guide to the parallelism needed.
        repartitioned = queries.repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        )
        return self._workspace.store(
            repartitioned.mapInArrow(
                generate_probes, "vec_id long, cell long, buckets array<int>"
            )
        )

    def visit(self, probes: DataFrame) -> DataFrame:
        """Search the probed cells, returning the candidate count and top ``k`` within the bound per query and tile."""
        return self._visited(probes.filter("cell IS NOT NULL"), self._tiles)

    def visit_all(self, queries: DataFrame) -> DataFrame:
        """Brute-force version of ``visit`` for queries without buckets. Tiles are hash-partitioned into blocks."""
        n_blocks = -(-self._count // self._settings.tile_size)
        replicated = queries.withColumn(
            "cell", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        block_id = pmod(xxhash64("cell", "tile"), lit(n_blocks)).cast("int")
        return self._visited(replicated, self._tiles.withColumn("cell", block_id))

    def _visited(self, probes: DataFrame, index_tiles: DataFrame) -> DataFrame:
        k = self._k
        query_tiles = split_into_tiles(
            probes, _CELL_KEYS, "vec_id", _QUERIES_PER_TILE, self._workspace, "askers"
        )

        def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_tile, index_tile in zip(batch["askers"], batch["members"]):
                    columns = zip(
                        *_rerank_candidates(query_tile.values, index_tile.values, k)
                    )
                    yield pa.record_batch(
                        list(map(list, columns)), schema=_CELL_RESULT_ARROW_SCHEMA
                    )

        tile_pairs = query_tiles.join(index_tiles, _CELL_KEYS).select(
            "askers", "members"
        )
        return self._workspace.store(
            tile_pairs.mapInArrow(search_tiles, _CELL_RESULT_SCHEMA)
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = select_finite_vectors(
        df, required=exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("length", size("vector"))


def _collect_stats_by_length(vectors: DataFrame) -> dict[int, tuple[int, float]]:
    """Collect the vector count and total variance per length. The result size is bounded by the longest vector's length."""
    components = vectors.select("length", posexplode("vector")).groupBy("length", "pos")
    component_stats = components.agg(
        F.count("*").alias("n"), var_pop("col").alias("variance")
    )
    stats = (
        component_stats.groupBy("length").agg(F.max("n"), F.sum("variance")).collect()
    )
    # Floating-point sums depend on summation order, so round the variance to keep the hashes deterministic.
    return {
        length: (count, float(f"{variance:.3g}")) for length, count, variance in stats
    }


def _split_by_length(
    batches: Iterable[pa.RecordBatch], get_tables: Callable[[int], HashTables]
) -> Iterator[tuple[HashTables, pa.RecordBatch]]:
    for batch in batches:
        for length, indices in group_by_destination(batch["length"].to_numpy()):
            yield get_tables(length), batch.take(indices)


def _assign_buckets(
    vectors: DataFrame, get_tables: Callable[[int], HashTables]
) -> DataFrame:
    def add_hash_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables, batch in _split_by_length(batches, get_tables):
            matrix = lists_to_matrix(batch["vector"])
            batch = batch.append_column("cell", pa.array(tables.cells(matrix)))
            yield batch.append_column(
                "buckets", matrix_to_lists(tables.buckets(matrix))
            )

    return vectors.mapInArrow(
        add_hash_keys, f"{vectors.schema.toDDL()}, cell long, buckets array<int>"
    )


def _build_probe_batch(vec_id: int, probes: Probes | None) -> pa.RecordBatch:
    if probes is None:
        return pa.record_batch([[vec_id], [None], [None]], schema=_PROBE_ARROW_SCHEMA)
    bucket_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(probes.counts), probes.buckets[expand_runs(probes.counts)[1]]
    )
    return pa.record_batch(
        [np.full(len(bucket_lists), vec_id), probes.cells, bucket_lists],
        schema=_PROBE_ARROW_SCHEMA,
    )


def _rerank_candidates(
    query_tile: pa.StructArray, index_tile: pa.StructArray, k: int
) -> Iterator[tuple]:
    """For each query, deduplicate the tile's candidates across hash tables and yield the top ``k`` by exact distance."""
    vec_ids = index_tile.field("vec_id").to_numpy()
    vectors = lists_to_matrix(index_tile.field("vector")).astype(np.float64)
    bucket_keys = lists_to_matrix(index_tile.field("buckets"))
    order = np.argsort(bucket_keys.ravel())
    sorted_keys = bucket_keys.ravel()[order]
    key_rows = order // bucket_keys.shape[1]

    query_ids, bounds = (
        query_tile.field(name).to_pylist() for name in ("vec_id", "bound")
    )
    queries = lists_to_matrix(query_tile.field("vector"))
    query_buckets = query_tile.field("buckets").to_numpy(zero_copy_only=False)
    for query_id, bound, query, buckets in zip(
        query_ids, bounds, queries, query_buckets
    ):
        is_candidate = np.full(len(vec_ids), buckets is None)
        if buckets is not None:
            starts = np.searchsorted(sorted_keys, buckets)
            probe_indices, offsets = expand_runs(
                np.searchsorted(sorted_keys, buckets, "right") - starts
            )
            is_candidate[key_rows[starts[probe_indices] + offsets]] = True
        candidates = np.flatnonzero(is_candidate & (vec_ids != query_id))
        differences = vectors[candidates]
        differences -= query
        scores = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        nearest = np.flatnonzero(scores <= bound)
        nearest = nearest[
            np.lexsort((vec_ids[candidates[nearest]], scores[nearest]))[:k]
        ]
        yield query_id, len(candidates), vec_ids[candidates[nearest]], scores[nearest]


def _merge_top_k(results: DataFrame, k: int) -> DataFrame:
    candidates = results.select(
        "query_id", inline(arrays_zip("vec_ids", "scores"))
    ).toDF("query_id", "vec_id", "score")
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
