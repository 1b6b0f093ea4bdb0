"""Encode blocks of text with a ``tokenizers`` definition, caching results to avoid re-encoding repeated words.

A byte-level tokenizer pre-tokenizes text with a fixed regex, and no token crosses the resulting boundaries.
Two kinds of boundary can be detected from the raw bytes: the start of whitespace, and punctuation that follows
an ASCII letter. Text is split into chunks at these boundaries, and each task caches the token IDs per chunk.
"""

import json
import os
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.blocks import (
    MB,
    DocumentBlock,
    buffers_to_binary,
    split_by_weight,
    binary_to_buffers,
    lengths_to_offsets,
)

_SPACES, _MARKS = " \t\n\r", ".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
_BYTES_PER_CALL, _MEMORY_BYTES = 16384, 48 * MB
_ID_DTYPE = np.dtype(np.int32)


class BlockEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    If the tokenizer does not support byte-level splitting, each text is treated as a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _supports_byte_level_split(json.loads(tokenizer_json))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, block: DocumentBlock, end_id: int) -> pa.Array:
        """Return a list of 32-bit token IDs for each document in the block, terminated by ``end_id``."""
        pa.default_memory_pool().release_unused()
        is_boundary = (
            _chunk_boundary_mask(block.data)
            if self._may_cut
            else np.zeros(len(block.data) + 1, bool)
        )
        is_boundary[block.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = buffers_to_binary(block.data, chunk_offsets).dictionary_encode()
        data, offsets = binary_to_buffers(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        doc_offsets = (
            offsets[np.searchsorted(chunk_offsets, block.offsets)] // _ID_DTYPE.itemsize
        )
        ids = np.insert(data[: offsets[-1]].view(_ID_DTYPE), doc_offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            (doc_offsets + np.arange(len(doc_offsets))).astype(np.int32), ids
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token IDs of distinct chunks as bytes, encoding cache misses. The cache is cleared when full."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._known = self._known_ids = pa.array([], pa.binary())
        # Probe with the cached chunks so that the hash table is built from the smaller side.
        matches = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        misses = chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(misses))
        batch_ranges = split_by_weight(
            pc.binary_length(misses).to_numpy(), _BYTES_PER_CALL
        )
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                *(self._asked(misses[start:end]) for start, end in batch_ranges),
            ]
        )
        self._known = pa.concat_arrays([self._known, misses])
        return self._known_ids.take(cache_indices)

    def _asked(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks with the underlying tokenizer, bypassing the cache.

        Tokenizer cost depends more on the number of inputs than on their size, so adjacent chunks are
        concatenated wherever no token could span them. Token byte lengths are then used to split the IDs by chunk.
        """
        data, offsets = binary_to_buffers(chunks)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        text_offsets = (
            offsets[~_chunk_boundary_mask(data)[offsets]] if self._may_cut else offsets
        )
        texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(text_offsets.tolist())
        ]
        ids_per_text = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), _ID_DTYPE)
        if len(texts) == len(chunks):
            id_offsets = lengths_to_offsets(list(map(len, ids_per_text)))
        elif (token_byte_offsets := lengths_to_offsets(self._token_bytes[ids]))[
            -1
        ] == len(data):
            id_offsets = np.searchsorted(token_byte_offsets, offsets)
        else:
            # Some bytes were invalid UTF-8 or had no token, so fall back to encoding each chunk separately.
            return pa.concat_arrays(
                [self._asked(chunks[i : i + 1]) for i in range(len(chunks))]
            )
        return buffers_to_binary(ids.view(np.uint8), id_offsets * _ID_DTYPE.itemsize)


def _supports_byte_level_split(config: dict) -> bool:
    pre_tokenizer = {"use_regex": True, **(config.get("pre_tokenizer") or {})}
    is_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    may_cross_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(_SPACES + _MARKS)
        for token in config.get("added_tokens", ())
    )
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
    )
    return is_byte_level and is_plain_bpe and not may_cross_boundary


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token ID. Byte-level tokens use one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` that is true at ``i`` if no token can span bytes ``i - 1`` and ``i``."""
    raw_bytes = data.tobytes()

    def is_in(values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_non_space = (data > ord(" ")) & (data < 0x80)
    is_non_space[1:] |= (data[1:] >= 0x80) & ~is_in(_UNICODE_SPACE_BYTES)[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & is_in(_SPACES.encode())[1:]
    is_boundary[1:-1] |= is_in(ascii_letters.encode())[:-1] & is_in(_MARKS.encode())[1:]
    return is_boundary
