"""Tests for the vectorised hash functions against the xxhash and zlib reference implementations."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from blotter.llm.byte_hashes import crc32, xxh64


def assert_matches_reference_hashes(values: pa.Array) -> None:
    assert xxh64(values).tolist() == list(map(xxh64_intdigest, values.to_pylist()))
    assert crc32(values).tolist() == list(map(zlib.crc32, values.to_pylist()))


def test_hashes_match_reference_for_mixed_lengths_and_sliced_arrays():
    rng = random.Random(1)
    lengths = [*range(100), 100_000] * 5
    values = pa.array(
        [rng.randbytes(length) for length in rng.sample(lengths, len(lengths))]
    )
    assert_matches_reference_hashes(values)
    assert_matches_reference_hashes(values[17:300])


@pytest.mark.parametrize(
    "values", [[], [b""], [b"", b""], [b"\x00" * 31], [b"\xff" * 32], [b"a", b"a\x00"]]
)
def test_hashes_match_reference_for_empty_and_boundary_inputs(values):
    assert_matches_reference_hashes(pa.array(values, pa.binary()))


@given(st.lists(st.binary(max_size=40), max_size=30))
@settings(deadline=None, derandomize=True, database=None)
def test_hashes_match_reference_for_arbitrary_bytes(values):
    assert_matches_reference_hashes(pa.array(values, pa.binary()))
