"""Deduplicate repeated word sequences by compacting a de Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a document is
a walk through that graph. Only edges that occur more than once matter.

1. Group edges by hash. Link each duplicate to an earlier occurrence, its source, whose document id and
   position then identify the edge and its endpoint nodes.
2. Join the links with their successors to find the branching nodes, where a walk joins or diverges from
   its source's walk. Compact the edges between consecutive branching nodes into one path.
3. Read each path once at its source and once at every other occurrence. Remove occurrences whose words match.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    lead,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from blotter.llm.blocks import (
    MB,
    DocumentBlock,
    split_by_weight,
    expand_runs,
    binary_to_buffers,
    map_blocks,
    span_hashes,
)
from blotter.llm.corpus import WORD_PATTERN, Corpus
from blotter.llm.parcels import pack_arrays, unpack_arrays
from blotter.llm.routing import Route, Sender
from blotter.llm.spans import extract_spans, merge_spans, remove_spans, with_spans
from blotter.operators.frames import join_skewed_aggregate
from blotter.scratch import Workspace, materialize

_PLACE = ["doc_id", "position"]
_SOURCE = ["source_id", "source_position"]
_SEGMENT_COLUMNS = [*_PLACE, *_SOURCE, "n_edges"]
_PAYLOAD_SCHEMA = "shard int, edges binary, links binary"
_PAYLOAD_ARROW_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("edges", pa.binary()), ("links", pa.binary())]
)
_BLOCK_BYTES, _SHARD_BYTES = 2 * MB, 6 * MB


def remove_repeated_words(
    docs: DataFrame, window: int = 20, hash_bits: int = 64
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier, ordered by document id and then position.

    Returns the documents with the deduplicated ``text``, the ``removed`` byte spans of the original text, and
    the ``n_removed`` word count. Whitespace around a span is preserved. Windows are matched against the input and
    may overlap their own source. Nothing is removed from null, empty or short texts. See ``Corpus`` for how null
    ids, duplicate rows and extra columns are handled. ``hash_bits`` affects performance only, never the result.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark, "de-bruijn") as workspace:
        links = workspace.store(find_repeated_edges(corpus, window, hash_bits))
        paths = workspace.store(compact_paths(links))
        occurrences = workspace.store(
            links.join(paths, _SOURCE).select(*_SEGMENT_COLUMNS)
        )
        workspace.release(links, paths)
        spans = materialize(
            merge_spans(_verify_repeats(corpus, occurrences, window, workspace)),
            "repeated-words",
        )
    text, removed = col("text"), col("removed")
    word_counts = transform(
        extract_spans(text, removed),
        lambda span_text: regexp_count(span_text, lit(WORD_PATTERN)),
    )
    n_removed = aggregate(
        word_counts, lit(0).cast("long"), lambda total, count: total + count
    )
    return corpus.output(
        with_spans(corpus, spans),
        text=remove_spans(text, removed),
        removed=removed,
        n_removed=n_removed,
    )


def find_repeated_edges(corpus: Corpus, window: int, hash_bits: int = 64) -> DataFrame:
    """Return ``(doc_id, position, source_id, source_position)`` for each edge whose hash occurred earlier.

    Each block links its duplicates to their first local occurrence and forwards only that occurrence. Relays do
    the same, and the final shard links the rest to the first occurrence in the corpus. This avoids skew, since
    a hot edge is never shuffled or joined under a single key.
    """
    route = Route.to(corpus.shards(_SHARD_BYTES))
    payloads = map_blocks(
        corpus.texts,
        lambda block: _emit_block_edges(block, window, hash_bits, route),
        _PAYLOAD_SCHEMA,
        _BLOCK_BYTES,
    )
    by_shard = route.delivered(payloads, _relay_edges).groupBy("shard")
    return by_shard.applyInArrow(
        _build_links, ", ".join(f"{name} long" for name in _PLACE + _SOURCE)
    )


def compact_paths(links: DataFrame) -> DataFrame:
    """Return ``(source_id, source_position, n_edges)`` for each path between consecutive branching nodes."""
    outgoing = links.withColumn("leaves", lit(True))
    shifted_positions = {
        name: col(name) + 1 for name in ("position", "source_position")
    }
    incoming = links.withColumns({**shifted_positions, "arrives": lit(True)})
    nodes = outgoing.join(incoming, _PLACE + _SOURCE, "full")
    branch_nodes = (
        nodes.filter("leaves IS NULL OR arrives IS NULL").select(*_SOURCE).distinct()
    )
    next_position = lead("source_position").over(
        Window.partitionBy("source_id").orderBy("source_position")
    )
    return branch_nodes.withColumn(
        "n_edges", next_position - col("source_position")
    ).filter("n_edges IS NOT NULL")


def _emit_block_edges(
    block: DocumentBlock, window: int, hash_bits: int, route: Route
) -> list[pa.RecordBatch]:
    starts, ends, offsets = block.word_bounds()
    doc_idx, positions = expand_runs(np.maximum(np.diff(offsets) - window + 1, 0))
    window_starts = offsets[doc_idx] + positions
    edges = span_hashes(
        span_hashes(block.data, starts, ends), window_starts, window_starts + window
    ) >> (64 - hash_bits)
    return _deduplicate_and_route(
        route.start(block.doc_ids[0]), edges, block.doc_ids[doc_idx], positions
    ).to_batches()


def _relay_edges(relay: Sender, payloads: pa.Table) -> pa.Table:
    links = payloads.filter(payloads["links"].is_valid()).cast(_PAYLOAD_ARROW_SCHEMA)
    return pa.concat_tables(
        [links, _deduplicate_and_route(relay, *_unpack_edges(payloads))]
    )


def _deduplicate_and_route(
    sender: Sender, edges: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> pa.Table:
    """Emit links for duplicate edges and route the rest, dropping the routing digit from each forwarded hash."""
    dup_idx, source_idx = _find_duplicate_edges(edges, doc_ids, positions)
    links = pack_arrays(
        doc_ids[dup_idx], positions[dup_idx], doc_ids[source_idx], positions[source_idx]
    )
    rows = [{"shard": sender.number, "links": links}]
    edges, doc_ids, positions = (
        np.delete(column, dup_idx) for column in (edges, doc_ids, positions)
    )
    edges, digits = np.divmod(edges, np.uint64(sender.route.fan_out))
    for shard, indices in sender.dealt(digits):
        rows.append(
            {
                "shard": shard,
                "edges": pack_arrays(
                    edges[indices], doc_ids[indices], positions[indices]
                ),
            }
        )
    return pa.Table.from_pylist(rows, _PAYLOAD_ARROW_SCHEMA)


def _unpack_edges(payloads: pa.Table) -> list[np.ndarray]:
    return unpack_arrays(
        payloads["edges"].drop_null().to_pylist(), np.uint64, np.int64, np.int64
    )


def _build_links(payloads: pa.Table) -> pa.Table:
    edges, doc_ids, positions = _unpack_edges(payloads)
    dup_idx, source_idx = _find_duplicate_edges(edges, doc_ids, positions)
    shard_links = (
        doc_ids[dup_idx],
        positions[dup_idx],
        doc_ids[source_idx],
        positions[source_idx],
    )
    upstream_links = unpack_arrays(
        payloads["links"].drop_null().to_pylist(), *[np.int64] * 4
    )
    return pa.table(
        [np.concatenate(parts) for parts in zip(shard_links, upstream_links)],
        names=_PLACE + _SOURCE,
    )


def _find_duplicate_edges(
    edges: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of edges that also occur earlier, and the index of each one's first occurrence."""
    order = np.argsort(edges)
    ties = np.flatnonzero(np.diff(edges[order]) == 0)
    is_repeated = np.zeros(len(edges), bool)
    is_repeated[order[ties]] = is_repeated[order[ties + 1]] = True
    order = np.flatnonzero(is_repeated)
    order = order[np.lexsort((positions[order], doc_ids[order]))]
    _, first_idx, group_ids = np.unique(
        edges[order], return_index=True, return_inverse=True
    )
    source_idx = np.arange(len(edges))
    source_idx[order] = order[first_idx[group_ids]]
    dup_idx = np.flatnonzero(source_idx != np.arange(len(edges)))
    return dup_idx, source_idx[dup_idx]


def _verify_repeats(
    corpus: Corpus, occurrences: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return the byte spans of the occurrences confirmed to repeat earlier words."""
    digests = workspace.store(
        _with_span_digests(
            corpus,
            occurrences.union(_to_source_segments(occurrences).distinct()),
            window,
        )
    )
    is_source = expr("doc_id = source_id AND position = source_position")
    sources = digests.filter(is_source).select(
        *_SOURCE, col("digest").alias("source_digest")
    )
    joined = digests.filter(~is_source).join(sources, _SOURCE)
    spans = joined.filter("digest = source_digest").select("doc_id", "start", "end")
    collisions = workspace.store(
        joined.filter("digest != source_digest").select(*_SEGMENT_COLUMNS)
    )
    return (
        spans
        if collisions.isEmpty()
        else spans.union(
            _resolve_hash_collisions(corpus, collisions, window, workspace)
        )
    )


def _resolve_hash_collisions(
    corpus: Corpus, collisions: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Resolve edge hash collisions by comparing the affected occurrences and their sources window by window.

    This set includes the first occurrence of every window in it, so no duplicate is missed.
    """
    positions = explode(sequence("position", expr("position + n_edges - 1"))).alias(
        "source_position"
    )
    window_starts = (
        collisions.union(_to_source_segments(collisions))
        .select(col("doc_id").alias("source_id"), positions)
        .distinct()
    )
    digests = workspace.store(
        _with_span_digests(
            corpus,
            _to_source_segments(
                window_starts.withColumn("n_edges", lit(1).cast("long"))
            ),
            window,
        )
    )
    first_occurrences = digests.groupBy("digest").agg(
        F.min(struct(*_PLACE)).alias("first")
    )
    return join_skewed_aggregate(digests, first_occurrences, ["digest"]).filter(
        struct(*_PLACE) > col("first")
    )["doc_id", "start", "end"]


def _to_source_segments(segments: DataFrame) -> DataFrame:
    return segments.select(*_SOURCE, *_SOURCE, "n_edges").toDF(*_SEGMENT_COLUMNS)


def _with_span_digests(corpus: Corpus, segments: DataFrame, window: int) -> DataFrame:
    """Add each segment's byte span and a 128-bit digest of its words. A document has at most two segments per word."""

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_weight(
                np.diff(binary_to_buffers(batch["text"])[1]), 2 * MB
            ):
                yield _compute_digests(batch[start:end], window)

    segments_by_doc = segments.groupBy("doc_id").agg(
        collect_list(struct(*_SEGMENT_COLUMNS)).alias("stretches")
    )
    joined = corpus.texts.join(segments_by_doc, "doc_id").select(
        "doc_id", col("text").cast("binary"), "stretches"
    )
    return joined.mapInArrow(
        digest_batches,
        ", ".join(f"{name} long" for name in (*_SEGMENT_COLUMNS, "start", "end"))
        + ", digest binary",
    )


def _compute_digests(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = binary_to_buffers(batch["text"])
    block = DocumentBlock(
        batch["doc_id"].to_numpy(), data[offsets[0] : offsets[-1]], offsets - offsets[0]
    )
    word_starts, word_ends, doc_word_offsets = block.word_bounds()
    segments = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
    doc_idx, _ = expand_runs(batch["stretches"].value_lengths().to_numpy())
    first_word_idx = doc_word_offsets[doc_idx] + segments["position"].to_numpy()
    starts = word_starts[first_word_idx]
    ends = word_ends[first_word_idx + segments["n_edges"].to_numpy() + window - 2]
    text = block.data.tobytes()
    digests = [
        xxh3_128_digest(b" ".join(text[start:end].split()))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    new_columns = [
        starts - block.offsets[doc_idx],
        ends - block.offsets[doc_idx],
        pa.array(digests, pa.binary()),
    ]
    return pa.record_batch(
        [*segments.columns, *new_columns],
        names=[*_SEGMENT_COLUMNS, "start", "end", "digest"],
    )
