import pytest

from blotter.llm import chunks, routing, substrings, suffix_index


@pytest.fixture
def many_hops(monkeypatch):
    """Reduce the block size, shard size and fan-out so that a small corpus is routed like a very large one.

    ``make_texts_with_edge_cases`` then yields dozens of blocks, some far smaller than a single text, routed in three hops.
    """
    monkeypatch.setattr(routing, "_MOST_FAN_OUT", 3)
    for module in (chunks, substrings, suffix_index):
        monkeypatch.setattr(module, "_BLOCK_BYTES", 1000)
        monkeypatch.setattr(module, "_SHARD_BYTES", 8000)
