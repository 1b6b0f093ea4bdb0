"""Tests for multi-hop routing to large numbers of shards and its per-block shuffle cost."""

import random
from collections import Counter

import numpy as np
import pytest

from blotter.llm import chunks, packing, substrings, suffix_index
from blotter.llm.blocks import MB, DocumentBlock, lengths_to_offsets
from blotter.llm.routing import Route, Sender
from blotter.llm.suffix_arrays import WindowSpec
from tests.llm.samples import make_texts_with_edge_cases, random_text

GB, TB = 10**9, 10**12

# Operator name -> (bytes of text per shard, function that emits a block's shuffle rows).
FIRST_SHUFFLE_STAGES = {
    "edges": (
        substrings._SHARD_BYTES,
        lambda block, route: substrings._emit_block_edges(block, 20, 64, route),
    ),
    "chunks": (
        chunks._SHARD_BYTES,
        lambda block, route: chunks._build_block_requests(
            block, packing._split_words, route
        ),
    ),
    "suffixes": (
        suffix_index._SHARD_BYTES,
        lambda block, route: suffix_index._emit_block_entries(
            block, WindowSpec(100, 32), route, ()
        ),
    ),
}


@pytest.fixture(scope="module")
def block() -> DocumentBlock:
    rng = random.Random(1)
    texts = [random_text(rng, 500).encode() for _ in range(2 * MB // 3300)]
    return DocumentBlock(
        np.arange(len(texts)),
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
    )


@pytest.mark.parametrize(
    "shards, route",
    [(1, (1, 1)), (1024, (1024, 1)), (1025, (33, 2)), (25_000_000, (293, 3))],
)
def test_route_minimises_hop_count(shards, route):
    assert Route.to(shards) == Route(*route)


def test_many_hops_fixture_forces_three_hops(many_hops):
    n_bytes = sum(
        len((text or "").encode()) for text in make_texts_with_edge_cases().values()
    )
    assert Route.to(n_bytes // chunks._SHARD_BYTES) == Route(3, 3)


def test_routes_each_hash_to_one_shard_and_balances_load_at_every_hop():
    route = Route(4, 3)
    hashes = np.arange(64, dtype=np.uint64)
    assignments = [(route.start(block_id), hashes) for block_id in range(-400, 400)]
    for hop in range(1, 4):
        routed = (
            (dest, keys[indices])
            for sender, keys in assignments
            for dest, indices in sender.dealt(sender.digits(keys))
        )
        assignments = [(Sender(route, hop, dest), keys) for dest, keys in routed]
        loads = Counter(receiver.number for receiver, keys in assignments for _ in keys)
        assert len(loads) == route.shards and max(loads.values()) < 1.5 * 800
    assert len(
        {(receiver.number, int(key)) for receiver, keys in assignments for key in keys}
    ) == len(hashes)


@pytest.mark.parametrize("name", FIRST_SHUFFLE_STAGES)
def test_per_block_shuffle_output_stays_bounded_as_corpus_grows(block, name):
    shard_bytes, emit = FIRST_SHUFFLE_STAGES[name]
    baseline, *scaled_outputs = (
        list(emit(block, Route.to(size // shard_bytes)))
        for size in (GB // 2, 4 * GB, TB, 100 * TB)
    )
    for batches in scaled_outputs:
        assert sum(map(len, batches)) <= 1025
        assert sum(batch.nbytes for batch in batches) < 2 * sum(
            batch.nbytes for batch in baseline
        )
