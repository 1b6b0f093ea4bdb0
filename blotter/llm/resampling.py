"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Texts are represented as bags of hashed word n-grams. Each hash bucket gets the log ratio of its frequency
in the target to its frequency in the corpus, and a document's importance weight is the mean log ratio of
its n-grams. Adding Gumbel noise to the weights and taking the top scores samples without replacement.

The texts are scanned twice and never shuffled. Each batch interns its n-grams in a ``GramTable``: the
first pass aggregates the slot counts, and the second looks up each occurrence's log ratio through its slot.
Logarithms are stored as fixed-point integers (thousandths), so sums do not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from blotter.llm.blocks import (
    MB,
    DocumentBlock,
    buffers_to_binary,
    map_partition_blocks,
    lengths_to_offsets,
)
from blotter.llm.corpus import Corpus
from blotter.llm.gram_table import GramTable
from blotter.operators.frames import require_columns
from blotter.operators.numbering import add_global_row_number
from blotter.scratch import Workspace, materialize

_UNITS_PER_NAT = 1000
# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_WORD_BYTES = bytes(np.flatnonzero(~_IS_WORD_BYTE).tolist())
_LOWERCASE_TABLE = bytes(range(256)).lower()
# Small enough for a batch's n-gram table to fit in the CPU cache.
_BLOCK_BYTES = MB // 8


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``max_words`` words, space-joined, ASCII-lowercased and hashed into ``n_buckets`` buckets."""

    max_words: int = 2
    n_buckets: int = 10_000

    def count_for(self, n_words: int) -> int:
        """Return the number of features in a text of ``n_words`` words. The count strictly increases with ``n_words``."""
        return sum(max(0, n_words - shift) for shift in range(self.max_words))

    def interned(self, block: DocumentBlock) -> tuple[GramTable, np.ndarray]:
        """Return the block's interned n-gram table and the document index of each n-gram occurrence."""
        starts, ends, offsets = block.word_bounds(_IS_WORD_BYTE)
        word_bytes = np.frombuffer(
            block.data.tobytes().translate(_LOWERCASE_TABLE, _NON_WORD_BYTES), np.uint8
        )
        words = ngrams = buffers_to_binary(
            word_bytes, lengths_to_offsets(ends - starts)
        )
        doc_indices = np.repeat(np.arange(len(block.doc_ids)), np.diff(offsets))
        ngram_arrays = [words]
        doc_index_arrays = [doc_indices]
        for shift in range(1, self.max_words):
            ngrams = pc.binary_join_element_wise(ngrams[:-1], words[shift:], b" ")
            is_same_doc = doc_indices[:-shift] == doc_indices[shift:]
            ngram_arrays.append(ngrams.filter(is_same_doc))
            doc_index_arrays.append(doc_indices[shift:][is_same_doc])
        return GramTable.of(
            pa.concat_arrays(ngram_arrays), self.n_buckets
        ), np.concatenate(doc_index_arrays)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Return a materialized ``(doc_id, n_features, weight, score, rank)`` table covering every document.

    Samples ``percent`` percent, rounded down, of the documents with at least ``min_words`` words. ``rank``
    numbers the sampled documents from 1 by descending score, then by id, and is null for the rest.
    A null or empty text has no features and a weight of 0. See ``Corpus`` for how null ids, duplicate rows
    and extra columns are handled. The ``text`` of every ``target`` row is counted, including duplicates;
    an empty target is treated as a uniform distribution over the buckets.
    """
    corpus = Corpus(docs, sized=False)
    log_ratios = bucket_log_ratios(
        count_features_per_bucket(corpus.texts, features),
        count_features_per_bucket(_select_texts(target), features),
    )
    with Workspace(corpus.spark, "resampling") as workspace:
        weighted = _compute_importance_weights(corpus.texts, log_ratios, features)
        scored = workspace.store(
            weighted.withColumn("score", col("weight") + _noise(seed))
        )
        is_eligible = col("n_features") >= features.count_for(min_words)
        ranked = add_global_row_number(
            scored.filter(is_eligible), [desc("score"), "doc_id"], "rank", workspace
        )
        sample_size = scored.filter(is_eligible).count() * percent // 100
        all_docs = ranked.unionByName(
            scored.filter(~is_eligible), allowMissingColumns=True
        )
        rank = when(col("rank") <= sample_size, col("rank")).alias("rank")
        return materialize(
            all_docs.select("doc_id", "n_features", "weight", "score", rank), "draw"
        )


def select_sampled_documents(docs: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the documents selected by ``resample``, each with its ``rank``."""
    corpus = Corpus(docs, sized=False)
    return corpus.output(
        corpus.rows.join(rankings.select("doc_id", "rank").dropna(), "doc_id"),
        rank=col("rank"),
    )


def count_features_per_bucket(texts: DataFrame, features: NgramFeatures) -> list[int]:
    """Count the features per bucket over all ``(doc_id, text)`` rows. Each task emits at most one row per bucket."""

    def count_partition(blocks: Iterator[DocumentBlock]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.n_buckets, np.int64)
        for block in blocks:
            features.interned(block)[0].add_counts(totals)
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], names=["bucket", "n"]
        )

    partial_counts = map_partition_blocks(
        texts, count_partition, "bucket long, n long", _BLOCK_BYTES
    )
    bucket_counts = dict(partial_counts.groupBy("bucket").sum("n").collect())
    return [bucket_counts.get(bucket, 0) for bucket in range(features.n_buckets)]


def bucket_log_ratios(source: list[int], target: list[int]) -> np.ndarray:
    """Return each bucket's log ratio of target frequency to source frequency, with add-one (Laplace) smoothing."""
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (n_target + 1) * source_total / ((n_source + 1) * target_total)
        for n_source, n_target in zip(source, target)
    )
    return np.array(
        [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def _select_texts(table: DataFrame) -> DataFrame:
    require_columns(table, ["text"])
    table = table.toDF(*[name if name == "text" else "_" for name in table.columns])
    return table.select(lit(0).alias("doc_id"), col("text").cast("string")).dropna()


def _compute_importance_weights(
    texts: DataFrame, log_ratios: np.ndarray, features: NgramFeatures
) -> DataFrame:
    def compute_weights(blocks: Iterator[DocumentBlock]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            ngram_table, doc_indices = features.interned(block)
            totals = np.zeros(len(block.doc_ids), np.int64)
            counts = np.bincount(doc_indices, minlength=len(block.doc_ids))
            np.add.at(totals, doc_indices, ngram_table.gather(log_ratios))
            columns = [block.doc_ids, counts, totals // np.maximum(counts, 1)]
            yield pa.record_batch(columns, names=["doc_id", "n_features", "weight"])

    return map_partition_blocks(
        texts,
        compute_weights,
        "doc_id long, n_features long, weight long",
        _BLOCK_BYTES,
    )


def _noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the seed and document id, so that task retries are deterministic."""
    hash_prefix = substring(
        sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256), 1, 8
    )
    uniform = (conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_UNITS_PER_NAT * log(-log(uniform)))
