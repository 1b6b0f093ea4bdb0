"""Exact substring deduplication using a log-structured index of suffix arrays.

Documents arrive in batches. Each batch gets a suffix array, which is merge-scanned against the
stored levels for long matches and then added to the index. Levels with the same number of batches
are merged like carries in a binary counter (Bentley and Saxe, 1980), so ``n`` batches produce at
most ``log2(n) + 1`` levels, and an entry is rewritten at most ``log2(n)`` times.

All arrays are partitioned into the same shards by the leading bytes of their suffixes. Levels are
bucketed tables, so only the new batch is shuffled. They are stored in a folder with a manifest,
from which any later session can resume.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, percentile_approx
from pyspark.sql.types import StructType

from blotter.llm.blocks import MB, DocumentBlock, map_blocks
from blotter.llm.corpus import Corpus, clamp_bucket_count
from blotter.llm.routing import Route, Sender
from blotter.llm.spans import (
    merge_spans,
    remove_spans,
    align_to_utf8_boundaries,
    with_spans,
)
from blotter.llm.suffix_arrays import (
    Entries,
    WindowSpec,
    isin_sorted,
    iter_anchor_entries,
    iter_anchor_runs,
    hash_rows,
    compute_seed_hashes,
    find_shared_windows,
    argsort_suffixes,
)
from blotter.operators.frames import union_parts
from blotter.scratch import MATERIALIZE_CONF, Workspace, materialize
from blotter.session import overriding
from blotter.sources.parquet import read_bucketed, write_bucketed, read_parquet
from blotter.sources.snapshots import ProgressJournal

# Each row holds either a payload of serialized entries or a duplicate span.
_ROW_SCHEMA = "shard int, entries binary, doc_id long, start long, end long"
_ROW_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "entries": pa.binary(),
        **dict.fromkeys(["doc_id", "start", "end"], "int64"),
    }
)
_SPAN_SCHEMA = "doc_id long, start long, end long"
_NEW_BATCH_LEVEL = -1
_BLOCK_BYTES = 2 * MB
_SHARD_BYTES = 4 * MB
_SHARDS_PER_TASK = 8
_HOT_ENTRIES, _MOST_HOT_SEEDS = 100_000, 1 << 20
# Without this, Spark ignores the bucketing of a table that is scanned below a union.
_BUCKETED_SCAN_CONF = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    batches: int = 4,
    hot_entries: int = _HOT_ENTRIES,
) -> DataFrame:
    """Remove every UTF-8 byte in a ``min_bytes``-long substring that also occurs earlier, by id and then position.

    Returns the documents with the maximal byte spans in ``removed`` and exactly the remaining bytes in
    ``kept``. ``text`` is ``kept`` without the partial characters left where a span splits one. Repeats
    are matched against the original input, may overlap their source and never cross documents. Null,
    empty and short texts are unchanged. See ``Corpus`` for the handling of null ids, duplicate rows and
    extra columns. ``batches`` and ``hot_entries`` affect performance only, never the result.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark, "suffix-index") as workspace:
        hot = hot_seeds(corpus.texts, min_bytes, hot_entries)
        index = SuffixIndex.create(
            corpus.spark,
            workspace.folder(),
            corpus.shards(_SHARD_BYTES),
            min_bytes,
            hot,
        )
        *earlier_batches, last_batch = _split_by_id_range(corpus.texts, batches)
        span_dfs = [
            index.add(f"range-{batch_index}", texts)
            for batch_index, texts in enumerate(earlier_batches)
        ]
        spans = materialize(
            merge_spans(union_parts(*span_dfs, index.search(last_batch, workspace))),
            "repeated-bytes",
        )
    return apply_span_removal(corpus, spans)


def apply_span_removal(corpus: Corpus, spans: DataFrame) -> DataFrame:
    """Build the ``remove_repeated_bytes`` output from spans found by an index and merged with ``merge_spans``."""
    text, removed = col("text"), col("removed")
    kept_bytes = remove_spans(text, removed).cast("binary")
    valid_text = remove_spans(text, align_to_utf8_boundaries(text, removed))
    return corpus.output(
        with_spans(corpus, spans), text=valid_text, kept=kept_bytes, removed=removed
    )


class SuffixIndex:
    """An incremental suffix array index that never rereads earlier texts. ``folder`` contains:

    ``_manifest``   the settings and batch names; writing it commits a batch
    ``level-<n>``   the suffix array of ``n`` batches, active while bit value ``n`` is set in the batch count
    ``repeats``     the duplicate spans found in each batch
    ``hot``         the hot seed hashes

    A new level is written to a folder that is currently inactive, so an interrupted job leaves the index
    unchanged. Assumes a single writer. Each batch is compared with all previously added batches, so
    adding batches in id order gives the same spans as a single run over the whole corpus.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Open an index that ``create`` initialized in ``folder``, in this or any other session."""
        self._spark = spark
        self._folder = folder
        self._manifest = ProgressJournal(spark, f"{folder}/_manifest")
        metadata = self._manifest.latest()
        if metadata is None:
            raise FileNotFoundError(f"No suffix index has been created at {folder}")
        self._settings = metadata["settings"]
        self._layout, self._route = _layout(self._settings["min_bytes"]), Route(
            *self._settings["route"]
        )
        hot = (
            read_parquet(spark, f"{folder}/hot", "seed long")
            .toArrow()["seed"]
            .to_numpy()
        )
        self._hot = spark.sparkContext.broadcast(np.sort(hot))

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        shards: int,
        min_bytes: int = 100,
        hot: Sequence[int] = (),
    ) -> "SuffixIndex":
        """Create an empty index. Choose ``shards`` for about 4 MB of text per shard at the final corpus size."""
        manifest = ProgressJournal(spark, f"{folder}/_manifest")
        route = Route.to(shards)
        layout = _layout(min_bytes)
        if manifest.latest():
            raise ValueError(f"{folder} already holds a suffix index")
        seeds_df = spark.createDataFrame(pa.table({"seed": pa.array(hot, pa.int64())}))
        seeds_df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/hot")
        n_buckets = clamp_bucket_count(spark, route.shards // _SHARDS_PER_TASK)
        settings = {
            "min_bytes": layout.length,
            "route": [route.fan_out, route.hops],
            "buckets": n_buckets,
        }
        manifest.record(settings=settings, batches=[])
        return cls(spark, folder)

    def batches(self) -> list[str]:
        """Return the batch names in insertion order."""
        return self._manifest.latest()["batches"]

    def levels(self) -> list[int]:
        """Return the number of batches in each level, oldest level first."""
        n_batches = len(self.batches())
        return [
            1 << bit
            for bit in reversed(range(n_batches.bit_length()))
            if n_batches >> bit & 1
        ]

    def search(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Return ``(doc_id, start, end)`` spans that duplicate indexed text or an earlier part of these ``Corpus.texts``."""
        with overriding(self._spark, _BUCKETED_SCAN_CONF):
            return workspace.store(_select_spans(self._scan(texts, None)))

    def add(self, name: str, texts: DataFrame) -> DataFrame:
        """Return the same spans as ``search`` and add the texts to the index.

        Idempotent: if ``name`` was already added, the texts are not read and the stored spans are returned.
        """
        batch_names = self.batches()
        if name not in batch_names:
            batch_names.append(name)
            size = len(batch_names) & -len(batch_names)
            with overriding(self._spark, _BUCKETED_SCAN_CONF | MATERIALIZE_CONF):
                merged = self._scan(
                    texts,
                    merge_from=sum(level_size > size for level_size in self.levels()),
                )
                write_bucketed(
                    merged,
                    f"{self._folder}/level-{size}",
                    "shard",
                    self._settings["buckets"],
                )
            _select_spans(self._level(size)).write.mode("overwrite").parquet(
                f"{self._folder}/repeats/batch={len(batch_names) - 1}"
            )
            self._manifest.record(settings=self._settings, batches=batch_names)
        return read_parquet(
            self._spark,
            f"{self._folder}/repeats/batch={batch_names.index(name)}",
            _SPAN_SCHEMA,
        )

    def _level(self, size: int) -> DataFrame:
        path = f"{self._folder}/level-{size}"
        schema = StructType.fromDDL(_ROW_SCHEMA)
        return read_bucketed(
            self._spark, path, schema, "shard", self._settings["buckets"]
        )

    def _scan(self, texts: DataFrame, merge_from: int | None) -> DataFrame:
        layout = self._layout
        route = self._route
        hot = self._hot
        batch = map_blocks(
            texts,
            lambda block: _emit_block_entries(block, layout, route, hot.value),
            _ROW_SCHEMA,
            _BLOCK_BYTES,
        )
        batch = route.delivered(
            batch, lambda sender, rows: _relay_entries(sender, rows, layout, hot.value)
        )
        rows = batch.repartition(self._settings["buckets"], "shard").withColumn(
            "level", lit(_NEW_BATCH_LEVEL)
        )
        for level, size in enumerate(self.levels()):
            rows = rows.union(
                self._level(size)
                .filter("entries IS NOT NULL")
                .withColumn("level", lit(level))
            )
        return rows.groupBy("shard").applyInArrow(
            lambda shard_rows: _merge_scan(shard_rows, layout, merge_from), _ROW_SCHEMA
        )


def hot_seeds(
    texts: DataFrame, min_bytes: int, hot_entries: int = _HOT_ENTRIES
) -> list[int]:
    """Return the hashes of seeds that would send more than ``hot_entries`` entries to a single shard.

    To avoid skew, the index partitions these seeds' windows by their full content, which does not change
    the result. Only the top million are returned, so any seed cut off has under a millionth of all entries.
    """
    layout = _layout(min_bytes)

    def count_seeds(block: DocumentBlock) -> Iterator[pa.RecordBatch]:
        for runs in iter_anchor_runs(block, layout):
            yield pa.record_batch(
                list(np.unique(runs.seeds, return_counts=True)),
                names=["seed", "entries"],
            )

    seed_counts = (
        map_blocks(texts, count_seeds, "seed long, entries long")
        .groupBy("seed")
        .agg(F.sum("entries").alias("entries"))
    )
    with Workspace(texts.sparkSession, "hot-seeds") as workspace:
        hot_df = workspace.store(seed_counts.filter(col("entries") > hot_entries))
        return [
            row.seed
            for row in hot_df.orderBy(desc("entries"), "seed").take(_MOST_HOT_SEEDS)
        ]


def _layout(min_bytes: int) -> WindowSpec:
    if not 0 < min_bytes < 1 << 16:
        raise ValueError("min_bytes must be from 1 to 65535.")
    return WindowSpec(min_bytes, seed=max(1, min_bytes * 8 // 25))


def _split_by_id_range(texts: DataFrame, batches: int) -> list[DataFrame]:
    """Split the texts into one or more ``doc_id`` ranges with roughly equal document counts."""
    quantiles = array(*[lit(i / batches) for i in range(batches)])
    split_points = sorted(
        set(texts.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])
    )[1:]
    doc_id, unbounded = col("doc_id"), lit(True)
    return [
        texts.filter(
            (unbounded if low is None else doc_id >= low)
            & (unbounded if high is None else doc_id < high)
        )
        for low, high in pairwise([None, *split_points, None])
    ]


def _select_spans(rows: DataFrame) -> DataFrame:
    return rows.filter("doc_id IS NOT NULL").select("doc_id", "start", "end")


def _emit_block_entries(
    block: DocumentBlock, layout: WindowSpec, route: Route, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for entries, seed_hashes in iter_anchor_entries(block, layout, hot):
        yield from _deduplicate_and_route(
            route.start(block.doc_ids[0]), entries, seed_hashes, hot
        )


def _relay_entries(
    sender: Sender, rows: pa.Table, layout: WindowSpec, hot: np.ndarray
) -> pa.Table:
    entries = _sort_by_position(
        layout.unpacked(rows["entries"].drop_null().to_pylist())
    )
    return pa.Table.from_batches(
        [
            *_filter_span_batches(rows),
            *_deduplicate_and_route(
                sender, entries, compute_seed_hashes(entries, layout), hot
            ),
        ],
        _ROW_ARROW_SCHEMA,
    )


def _deduplicate_and_route(
    sender: Sender, entries: Entries, seed_hashes: np.ndarray, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route entries, given in text order, to shards. Local duplicates are emitted as spans instead to reduce skew."""
    order, is_duplicate = argsort_suffixes(entries.records)
    spans = _merge_overlapping_spans(entries.take(order[is_duplicate]).spans())
    yield _build_span_batch(spans[:, 0] % sender.route.shards, spans)

    entries, seed_hashes = (
        entries.take(order[~is_duplicate]),
        seed_hashes[order[~is_duplicate]],
    )
    shard_keys = seed_hashes.astype(np.uint64)
    is_hot = isin_sorted(seed_hashes, hot)
    shard_keys[is_hot] = hash_rows(entries.records[is_hot])
    assignments = sender.dealt(sender.digits(shard_keys))
    payload_rows = [
        {"shard": shard, "entries": entries.take(indices).packed()}
        for shard, indices in assignments
    ]
    yield pa.RecordBatch.from_pylist(payload_rows, _ROW_ARROW_SCHEMA)


def _sort_by_position(entries: Entries) -> Entries:
    return entries.take(np.lexsort((entries.positions, entries.doc_ids)))


def _filter_span_batches(rows: pa.Table) -> list[pa.RecordBatch]:
    return (
        rows.filter(rows["doc_id"].is_valid())
        .select(_ROW_ARROW_SCHEMA.names)
        .cast(_ROW_ARROW_SCHEMA)
        .to_batches()
    )


def _merge_scan(rows: pa.Table, layout: WindowSpec, merge_from: int | None) -> pa.Table:
    """Return a shard's duplicate spans and, if ``merge_from`` is set, the batch merged with that level and newer ones."""
    shard = rows["shard"][0].as_py()
    has_entries = rows["entries"].is_valid()
    payload_rows = rows.filter(has_entries)
    payloads_by_level = {}
    for level, payload in zip(
        payload_rows["level"].to_pylist(), payload_rows["entries"].to_pylist()
    ):
        payloads_by_level.setdefault(level, []).append(payload)
    batch = _sort_by_position(
        layout.unpacked(payloads_by_level.pop(_NEW_BATCH_LEVEL, []))
    )
    ranks, _ = argsort_suffixes(batch.records)
    stored_levels = {
        level: layout.unpacked(payloads)
        for level, payloads in payloads_by_level.items()
    }

    # Stored levels come first and have negative ranks, so the earliest of equal entries sorts first.
    sorted_runs = [*stored_levels.values(), batch.take(ranks)]
    ranks = np.concatenate(
        [
            *(
                np.full(len(run.doc_ids), -1 - level)
                for level, run in stored_levels.items()
            ),
            ranks,
        ]
    )
    entries = Entries(*map(np.concatenate, zip(*sorted_runs)))
    order, is_duplicate = argsort_suffixes(entries.records)
    duplicate_spans = entries.take(order[is_duplicate]).spans()
    entries = entries.take(order[~is_duplicate])
    ranks = ranks[order[~is_duplicate]]
    spans = np.concatenate(
        [duplicate_spans, find_shared_windows(entries, ranks, layout)]
    )

    output = [
        *_filter_span_batches(rows),
        _build_span_batch(np.full(len(spans), shard), spans),
    ]
    if merge_from is not None:
        merged = entries.take((ranks >= 0) | (-1 - ranks >= merge_from))
        output.append(
            pa.RecordBatch.from_pylist(
                [{"shard": shard, "entries": merged.packed()}], _ROW_ARROW_SCHEMA
            )
        )
    return pa.Table.from_batches(output, _ROW_ARROW_SCHEMA)


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of consecutive entries."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (spans[1:, 0] != spans[:-1, 0]) | (spans[1:, 1] > spans[:-1, 2])
    return np.column_stack([spans[is_boundary[:-1], :2], spans[is_boundary[1:], 2]])


def _build_span_batch(shards: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [shards.astype(np.int32), pa.nulls(len(spans), pa.binary()), *spans.T],
        schema=_ROW_ARROW_SCHEMA,
    )
