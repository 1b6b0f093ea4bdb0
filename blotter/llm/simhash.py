"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into segments, and each segment is indexed in a separate table. Two fingerprints
within a small Hamming distance are even closer in at least one segment. A lookup therefore enumerates
a small Hamming ball around each segment, fetches the candidates, and verifies their full distances.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    exists,
    explode,
    expr,
    lit,
    posexplode,
    size,
)
from xxhash import xxh64_intdigest

from blotter.llm.blocks import (
    DocumentBlock,
    split_by_weight,
    expand_runs,
    map_blocks,
    lengths_to_offsets,
)
from blotter.llm.corpus import Corpus
from blotter.llm.tiles import split_into_tiles
from blotter.operators.components import connected_components
from blotter.scratch import Workspace, materialize

_BITS, _HASH_SEED = 64, 42
_TILE_SIZE = 256
_FEW_PAIRS = 64
_PAIRS_AT_ONCE = 1 << 19


class Segment(NamedTuple):
    """The fingerprint bits indexed by one table, and the Hamming radius to search within them."""

    bits: range
    radius: int

    def mask(self) -> int:
        return _to_signed_int64(sum(1 << bit for bit in self.bits))

    def ball(self) -> list[int]:
        bit_subsets = (
            subset
            for n_flips in range(self.radius + 1)
            for subset in combinations(self.bits, n_flips)
        )
        return [
            _to_signed_int64(sum(1 << bit for bit in subset)) for subset in bit_subsets
        ]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, linking fingerprints within Hamming distance ``max_distance``.

    ``component_id`` is the lowest ``doc_id`` in the connected component. Texts with no words, including nulls,
    get fingerprint 0 and are linked like any other. See ``Corpus`` for how null ids, duplicate rows and
    extra columns are handled.
    """
    return _compute_components(Corpus(docs), shingle_words, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the document with the lowest id in each ``near_duplicates`` component."""
    corpus = Corpus(docs)
    representatives = _compute_components(corpus, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    return corpus.output(corpus.rows.join(representatives, "doc_id", "left_semi"))


def compute_fingerprints(corpus: Corpus, shingle_words: int) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, with each bit set if over half of the text's XXH64 shingle hashes set it.

    Lowercasing is ASCII-only. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_block(block: DocumentBlock) -> Iterator[pa.RecordBatch]:
        fingerprints = np.array(
            [_compute_fingerprint(text, shingle_words) for text in block.texts()],
            np.uint64,
        )
        yield pa.record_batch(
            [block.doc_ids, fingerprints.view(np.int64)],
            names=["doc_id", "fingerprint"],
        )

    return map_blocks(corpus.texts, fingerprint_block, "doc_id long, fingerprint long")


def choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segmentation that minimizes expected lookups and false positives among ``n_fingerprints``.

    The sum of ``radius + 1`` over the segments exceeds ``max_distance``, so no segmentation misses a match.
    """

    def build_segments(n_segments: int) -> list[Segment]:
        radius, remainder = divmod(max_distance, n_segments)
        bit_ranges = [
            range(_BITS * i // n_segments, _BITS * (i + 1) // n_segments)
            for i in range(n_segments)
        ]
        return [
            Segment(bits, radius - (i > remainder)) for i, bits in enumerate(bit_ranges)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        lookups = [
            sum(math.comb(len(bits), n_flips) for n_flips in range(radius + 1))
            for bits, radius in segments
        ]
        return sum(
            n_lookups * (1 + n_fingerprints / 2 ** len(bits))
            for n_lookups, (bits, _) in zip(lookups, segments)
        )

    return min(
        map(build_segments, range(1, min(max_distance + 1, _BITS) + 1)),
        key=estimate_cost,
    )


def find_spanning_edges(
    nodes: DataFrame, segments: list[Segment], max_distance: int, workspace: Workspace
) -> DataFrame:
    """For ``(node, fingerprint)`` rows, return edges with the same connectivity as all pairs within ``max_distance``.

    Buckets are joined as tiles of bounded size, and each task emits only a spanning forest of the matching
    pairs it finds, so a dense cluster is never materialized pair by pair.
    """
    masks = array(*[lit(segment.mask()).cast("long") for segment in segments])
    keyed = nodes.select("*", posexplode(masks).alias("segment", "key"))
    keyed = keyed.withColumn("key", col("key").bitwiseAND(col("fingerprint")))
    tiles = workspace.store(
        split_into_tiles(keyed, ["segment", "key"], "node", _TILE_SIZE, workspace)
    )

    flip_masks = array(
        *[
            expr(f"array({', '.join(f'{flip}L' for flip in segment.ball())})")
            for segment in segments
        ]
    )
    probes = tiles.select("*", explode(flip_masks[col("segment")]).alias("flip"))
    probe_key = col("key").bitwiseXOR(col("flip"))
    # Probing is symmetric, so probe only from the higher key to avoid duplicate pairs.
    probes = probes.filter(probe_key <= col("key")).select(
        "segment",
        probe_key.alias("key"),
        "flip",
        col("tile").alias("own_tile"),
        col("members").alias("own"),
    )
    tile_pairs = probes.join(tiles, ["segment", "key"]).filter(
        "flip != 0 OR tile <= own_tile"
    )

    def has_near_match(member: Column) -> Column:
        def is_within_distance(other: Column) -> Column:
            return bit_count(member.fingerprint.bitwiseXOR(other.fingerprint)).between(
                1, max_distance
            )

        return exists("members", is_within_distance)

    # False positives between small buckets dominate the candidates, so filter them out within the join.
    candidates = tile_pairs.filter(
        (size("own") * size("members") > _FEW_PAIRS) | exists("own", has_near_match)
    )
    pairs = candidates.select("own", "members").hint("rebalance")
    return pairs.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, other long",
    )


def _compute_components(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    with Workspace(corpus.spark, "simhash") as workspace:
        fingerprints = workspace.store(compute_fingerprints(corpus, shingle_words))
        nodes = workspace.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        links = find_spanning_edges(
            nodes, choose_segments(corpus.n_docs, max_distance), max_distance, workspace
        )
        roots = nodes.join(connected_components(links), "node", "left")
        labels = roots.select(
            "fingerprint", coalesce("root", "node").alias("component_id")
        )
        return materialize(
            fingerprints.join(labels, "fingerprint")[
                "doc_id", "fingerprint", "component_id"
            ],
            "simhash",
        )


def _to_signed_int64(value: int) -> int:
    return value - (value >> (_BITS - 1) << _BITS)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shingle_size = min(shingle_words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little"), "little"
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = [
            batch[side].value_lengths().to_numpy().astype(np.int64)
            for side in ("own", "members")
        ]
        forest = np.empty((2, 0), np.int64)
        for start, end in split_by_weight(
            tile_sizes[0] * tile_sizes[1], _PAIRS_AT_ONCE
        ):
            left, right = (
                batch[side][start:end].flatten() for side in ("own", "members")
            )
            left_sizes, right_sizes = (sizes[start:end] for sizes in tile_sizes)
            row_idx, pair_idx = expand_runs(left_sizes * right_sizes)
            left_idx, right_idx = np.divmod(pair_idx, right_sizes[row_idx])
            left_idx = left_idx + lengths_to_offsets(left_sizes)[row_idx]
            right_idx = right_idx + lengths_to_offsets(right_sizes)[row_idx]
            diff_bits = (
                left.field("fingerprint").to_numpy()[left_idx]
                ^ right.field("fingerprint").to_numpy()[right_idx]
            )
            is_match = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
            links = [
                left.field("node").to_numpy()[left_idx[is_match]],
                right.field("node").to_numpy()[right_idx[is_match]],
            ]
            forest = _to_star_edges(np.hstack([forest, links]))
        yield pa.record_batch(list(forest), names=["node", "other"])


def _to_star_edges(links: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the lowest node in its connected component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])
