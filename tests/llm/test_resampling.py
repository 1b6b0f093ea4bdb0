"""Tests for importance resampling against a pure-Python reference that counts every feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from blotter.llm import queries, resampling
from blotter.llm.corpus import Corpus
from blotter.llm.gram_table import GramTable, intern_ngrams
from blotter.llm.resampling import NgramFeatures, select_sampled_documents, resample
from tests.llm.samples import (
    create_docs_df,
    make_texts_with_edge_cases,
    random_text,
    load_texts,
)


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_resample(
    texts: dict,
    target: list,
    percent: int = 25,
    features: NgramFeatures = NgramFeatures(),
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = reference_words(text)
        sizes = range(1, features.max_words + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.n_buckets
            for ngram in ngrams
        ]

    doc_buckets = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    source_counts = Counter(chain(*doc_buckets.values()))
    target_counts = Counter(chain(*map(hash_ngrams, target)))
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    weights = {
        doc_id: sum(map(log_ratios.get, buckets)) // max(1, len(buckets))
        for doc_id, buckets in doc_buckets.items()
    }

    def score(doc_id: int) -> int:
        id_hash = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        return weights[doc_id] + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )

    ranked = sorted(
        (-score(doc_id), doc_id)
        for doc_id, text in texts.items()
        if len(reference_words(text)) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(ranked[: percent * len(ranked) // 100], 1)
    }
    return sorted(
        (
            doc_id,
            len(doc_buckets[doc_id]),
            weights[doc_id],
            score(doc_id),
            ranks.get(doc_id),
        )
        for doc_id in texts
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("hashed", [hash, len, lambda ngram: -1])
def test_assigns_one_slot_per_distinct_ngram_despite_hash_collisions(hashed):
    ngrams = [word.encode() for word in random_text(random.Random(1), 300).split()] + [
        b"",
        b"a\x00",
        b"a",
    ]
    slots, index_by_slot = intern_ngrams(
        pa.array(ngrams),
        np.array([hashed(ngram) % 2**64 for ngram in ngrams], np.uint64),
    )
    assert [ngrams[i] for i in index_by_slot[slots]] == ngrams
    assert len(set(slots.tolist())) == len(set(ngrams)) == (index_by_slot >= 0).sum()


def test_gram_table_stores_buckets_and_counts():
    ngrams = [b"a b", b"c", b"a b"]
    table = GramTable.of(pa.array(ngrams), 97)
    totals = np.zeros(97, np.int64)
    table.add_counts(totals)
    buckets = [zlib.crc32(ngram) % 97 for ngram in ngrams]
    assert table.gather(np.arange(97)).tolist() == buckets and table.counts[
        table.slots
    ].tolist() == [2, 1, 2]
    assert totals.tolist() == np.bincount(buckets, minlength=97).tolist()


@pytest.mark.parametrize(
    "percent, features",
    [(25, NgramFeatures()), (100, NgramFeatures(3, 53)), (0, NgramFeatures(1, 1))],
)
def test_resample_matches_reference_on_edge_cases_and_text_exceeding_block_size(
    spark, settings, percent, features
):
    settings(adaptive_coalescePartitions_enabled="false")
    texts = make_texts_with_edge_cases() | {
        7: random_text(random.Random(2), 40_000),
        8: "a-b " * 10,
        9: "a_b " * 9 + "c",
    }
    target = [None, "", "LA la, É é", "LA la, É é", texts[7][:900]]
    target_df = spark.createDataFrame(
        [(text, "x", "y") for text in target], "text string, TEXT string, doc_id string"
    )
    sample_df = resample(
        create_docs_df(spark, texts), target_df, percent, features=features
    )
    assert collect_sorted_rows(sample_df) == reference_resample(
        texts, target, percent, features
    )


def test_breaks_score_ties_by_lowest_doc_id_with_empty_target(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_noise", lambda seed: lit(0))
    sample_df = resample(
        create_docs_df(spark, dict.fromkeys(range(-4, 7), "word " * 20)),
        create_docs_df(spark, {}),
    )
    assert {row.doc_id: row.rank for row in sample_df.collect() if row.rank} == {
        -4: 1,
        -3: 2,
    }


def test_documents_similar_to_target_are_sampled_more_often(spark):
    rng = random.Random(3)
    topics = [random_text(rng, 60).split() for _ in range(4)]
    texts = {
        doc_id: " ".join(rng.choices(topics[doc_id % 4], k=50)) for doc_id in range(400)
    }
    docs = create_docs_df(spark, texts)
    target_df = create_docs_df(spark, {0: " ".join(rng.choices(topics[0], k=20_000))})
    sampled_rows = select_sampled_documents(docs, resample(docs, target_df)).collect()
    assert sorted(row.rank for row in sampled_rows) == list(range(1, 101))
    assert (
        all(row.text == texts[row.doc_id] for row in sampled_rows)
        and sum(row.doc_id % 4 == 0 for row in sampled_rows) > 75
    )


def test_unsized_corpus_does_not_read_text_column(spark):
    unreadable_df = spark.range(5).selectExpr(
        "id AS doc_id", "IF(id < 0, '', raise_error('read')) AS text"
    )
    assert Corpus(unreadable_df, sized=False).n_docs == 5


def test_importance_sample_query_matches_reference(spark, data_dir):
    target = pq.read_table(Path(data_dir, "benchmark.parquet"))["text"].to_pylist()
    sample_df = queries.importance_sample(spark, data_dir)
    assert collect_sorted_rows(sample_df) == reference_resample(
        load_texts(data_dir), target
    )
    assert sample_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
