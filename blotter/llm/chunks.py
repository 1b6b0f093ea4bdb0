"""Tokenize a corpus by encoding each distinct chunk once, for tokenizers whose tokens never cross chunk boundaries.

1. Each block of documents is dictionary-encoded into its distinct chunks and a layout that maps every
   position to a chunk. Both are persisted. A block requests each chunk once, regardless of its frequency.
2. The chunks are hash-partitioned, and each distinct chunk in the corpus is encoded once. Intermediate
   relays deduplicate their senders' requests in the same way and persist their own layouts.
3. The token IDs are sent back along the same route, and the layouts are used to reassemble the documents.
   The layouts account for most of the data, so they are bucketed by sender and never shuffled.

Token IDs are serialized as one binary value per document, containing little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.blocks import (
    MB,
    DocumentBlock,
    buffers_to_binary,
    split_by_weight,
    binary_to_buffers,
    map_blocks,
    lengths_to_offsets,
    span_hashes,
)
from blotter.llm.corpus import Corpus, clamp_bucket_count
from blotter.llm.parcels import pack_arrays, unpack, unpack_arrays
from blotter.llm.routing import Route, Sender
from blotter.scratch import Workspace

ID_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
DECODED_SCHEMA = f"{ENCODED_SCHEMA}, text string"

Splitter = Callable[[DocumentBlock], tuple[pa.Array, np.ndarray]]
# Maps an array of byte strings to a list of token IDs for each.
ChunkEncoder = Callable[[pa.Array], pa.Array]

# Each row contains either a sender's layout or the chunks it sends to one shard.
_REQUEST_SCHEMA = "sender long, layout binary, shard int, parcel binary"
_RESPONSE_SCHEMA = "sender long, shard int, parcel binary"
_REQUEST_ARROW_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "layout": pa.binary(),
        "shard": pa.int32(),
        "parcel": pa.binary(),
    }
)
_BLOCK_BYTES, _SHARD_BYTES = 10 * MB, 16 * MB
_CHUNKS_PER_CALL = 1 << 13
_CHUNKS_AT_ONCE = 1 << 17


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def decode_chunks(chunks: pa.Array) -> list[str]:
    """Decode chunks as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        chunk.decode(errors="replace")
        for chunk in chunks.view(pa.binary()).to_numpy(zero_copy_only=False)
    ]


def to_id_list_array(ids: list[list[int]]) -> pa.Array:
    """Convert lists of token IDs to the Arrow list array that a ``ChunkEncoder`` returns."""
    return pa.array(ids, pa.list_(pa.uint32()))


def encode_by_chunks(
    corpus: Corpus,
    workspace: Workspace,
    splitter: Splitter,
    load_encoder: Callable[[], ChunkEncoder],
    before: Sequence[int] = (),
    after: Sequence[int] = (),
    decode: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Tokenize each document into ``(doc_id, n_tokens, ids)``, prepending ``before`` and appending ``after`` to its IDs.

    ``splitter`` returns a block's chunks in order and the chunk count of each document. If ``decode`` is given,
    the same task also decodes the IDs into a ``text`` column. The result reads from tables in ``workspace``.
    """
    route = Route.to(corpus.shards(_SHARD_BYTES))
    num_buckets = clamp_bucket_count(corpus.spark, route.shards)
    requests_df = map_blocks(
        corpus.texts,
        lambda block: _build_block_requests(block, splitter, route),
        _REQUEST_SCHEMA,
        _BLOCK_BYTES,
    )
    requests_by_hop = [workspace.store_bucketed(requests_df, "sender", num_buckets)]
    for hop in range(1, route.hops):
        requests_df = route.relayed(
            _select_payloads(requests_by_hop[-1]).to(requests_df.schema),
            hop,
            _relay_requests,
        )
        requests_by_hop.append(
            workspace.store_bucketed(requests_df, "sender", num_buckets)
        )

    responses_df = (
        _select_payloads(requests_by_hop[-1])
        .groupBy("shard")
        .applyInArrow(
            lambda group: _build_responses(group, load_encoder), _RESPONSE_SCHEMA
        )
    )
    for requests_df in reversed(requests_by_hop[1:]):
        responses_df = _cogroup_by_sender(
            requests_df, responses_df, _relay_responses, _RESPONSE_SCHEMA
        )

    def assemble_block(layout: pa.Table, responses: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        batches = _assemble_documents(layout, responses, before, after)
        return pa.Table.from_batches(
            batch.append_column("text", decode(batch["ids"])) if decode else batch
            for batch in batches
        )

    return _cogroup_by_sender(
        requests_by_hop[0],
        responses_df,
        assemble_block,
        DECODED_SCHEMA if decode else ENCODED_SCHEMA,
    )


def _select_payloads(requests_df: DataFrame) -> DataFrame:
    return requests_df.select("sender", "shard", "parcel").dropna()


def _cogroup_by_sender(
    requests_df: DataFrame,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    layouts_df = requests_df.select("sender", "layout").dropna()
    return (
        layouts_df.groupBy("sender")
        .cogroup(responses_df.groupBy("sender"))
        .applyInArrow(func, schema)
    )


def _build_block_requests(
    block: DocumentBlock, splitter: Splitter, route: Route
) -> list[pa.RecordBatch]:
    # Python workers are reused across stages, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    sender_id = int(block.doc_ids[0])
    return _build_requests(
        route.start(sender_id), sender_id, block.doc_ids, *splitter(block)
    ).to_batches()


def _relay_requests(relay: Sender, requests: pa.Table) -> pa.Table:
    return _build_requests(
        relay, relay.number, requests["sender"].to_numpy(), *_unpack_requests(requests)
    )


def _build_requests(
    sender: Sender,
    name: int,
    source_ids: np.ndarray,
    chunks: pa.Array,
    counts: np.ndarray,
) -> pa.Table:
    """Deduplicate chunks and return the sender's layout row plus one request row per destination shard.

    ``counts[i]`` consecutive chunks belong to ``source_ids[i]``, which is a document or an upstream sender.
    """
    dict_encoded = chunks.dictionary_encode()
    # Assign the smallest indices to the most frequent chunks so that the layout compresses better.
    frequency_order = np.argsort(
        -np.bincount(dict_encoded.indices.to_numpy()), kind="stable"
    )
    entries = np.argsort(frequency_order).astype(np.int32)[
        dict_encoded.indices.to_numpy()
    ]
    distinct_chunks = dict_encoded.dictionary.take(frequency_order)
    data, offsets = binary_to_buffers(distinct_chunks)
    routing_digits = sender.digits(span_hashes(data, offsets[:-1], offsets[1:]))

    rows = [
        {
            "sender": name,
            "layout": pack_arrays(source_ids, counts, entries, routing_digits),
        }
    ]
    for shard, chunk_indices in sender.dealt(routing_digits):
        data, offsets = binary_to_buffers(distinct_chunks.take(chunk_indices))
        rows.append(
            {
                "sender": name,
                "shard": shard,
                "parcel": pack_arrays(np.diff(offsets), data[: offsets[-1]]),
            }
        )
    return pa.Table.from_pylist(rows, _REQUEST_ARROW_SCHEMA)


def _unpack_requests(requests: pa.Table) -> tuple[pa.Array, np.ndarray]:
    chunk_arrays = [
        buffers_to_binary(data, lengths_to_offsets(lengths))
        for lengths, data in map(unpack, requests["parcel"].to_pylist())
    ]
    return pa.concat_arrays(chunk_arrays), np.array(
        [len(chunks) for chunks in chunk_arrays]
    )


def _build_responses(
    requests: pa.Table, load_encoder: Callable[[], ChunkEncoder]
) -> pa.Table:
    chunks, counts = _unpack_requests(requests)
    dict_encoded = chunks.dictionary_encode()
    id_table = _encode_in_batches(dict_encoded.dictionary, load_encoder())
    return requests.set_column(
        2, "parcel", _pack_responses(id_table, dict_encoded.indices.to_numpy(), counts)
    )


def _relay_responses(layout: pa.Table, responses: pa.Table) -> pa.Table:
    sender_ids, counts, entries, routing_digits = unpack(layout["layout"][0].as_py())
    id_table, table_indices = _unpack_responses(responses, routing_digits)
    relay_ids = np.full(len(sender_ids), layout["sender"][0].as_py(), np.int32)
    columns = [
        sender_ids.astype(np.int64),
        relay_ids,
        _pack_responses(id_table, table_indices[entries], counts),
    ]
    return pa.table(columns, names=["sender", "shard", "parcel"])


def _pack_responses(
    table: pa.Array, entries: np.ndarray, counts: np.ndarray
) -> pa.Array:
    responses = (
        table.take(indices)
        for indices in np.split(entries, lengths_to_offsets(counts)[1:-1])
    )
    return pa.array(
        [
            pack_arrays(ids.value_lengths().to_numpy(), ids.flatten().to_numpy())
            for ids in responses
        ],
        pa.binary(),
    )


def _unpack_responses(
    responses: pa.Table, routing_digits: np.ndarray, *affixes: Sequence[int]
) -> tuple[pa.Array, np.ndarray]:
    """Return a token ID lookup table (the sender's distinct chunks, then ``affixes``) and each chunk's index in it."""
    lengths, ids = unpack_arrays(
        responses.sort_by("shard")["parcel"].to_pylist(), np.int64, ID_DTYPE
    )
    offsets = lengths_to_offsets(
        np.append(lengths, np.array([len(affix) for affix in affixes], np.int64))
    )
    id_table = pa.LargeListArray.from_arrays(
        offsets, np.concatenate([ids, *affixes], dtype=ID_DTYPE, casting="unsafe")
    )
    return id_table, np.argsort(np.argsort(routing_digits, kind="stable"))


def _encode_in_batches(chunks: pa.Array, encoder: ChunkEncoder) -> pa.Array:
    batches = (
        chunks[start : start + _CHUNKS_PER_CALL]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL)
    )
    return pa.concat_arrays([encoder(batch) for batch in batches])


def _assemble_documents(
    layout: pa.Table, responses: pa.Table, before: Sequence[int], after: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    doc_ids, counts, entries, routing_digits = unpack(layout["layout"][0].as_py())
    (id_table, table_indices), doc_starts = _unpack_responses(
        responses, routing_digits, before, after
    ), lengths_to_offsets(counts)
    # Arrow's take() is much faster on binary arrays than on list arrays.
    id_table = buffers_to_binary(
        id_table.values.to_numpy().view(np.uint8),
        id_table.offsets.to_numpy() * ID_DTYPE.itemsize,
    )
    for start, end in split_by_weight(counts, _CHUNKS_AT_ONCE):
        chunk_indices = table_indices[entries[doc_starts[start] : doc_starts[end]]]
        doc_bounds = lengths_to_offsets(counts[start:end])
        affix_indices = np.tile(
            [len(routing_digits), len(routing_digits) + 1], end - start
        )
        data, chunk_offsets = binary_to_buffers(
            id_table.take(
                np.insert(chunk_indices, np.repeat(doc_bounds, 2)[1:-1], affix_indices)
            )
        )
        doc_offsets = chunk_offsets[doc_bounds + 2 * np.arange(len(doc_bounds))]
        n_tokens = np.diff(doc_offsets) // ID_DTYPE.itemsize
        columns = [
            doc_ids[start:end].astype(np.int64),
            n_tokens,
            buffers_to_binary(data, doc_offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids"])
