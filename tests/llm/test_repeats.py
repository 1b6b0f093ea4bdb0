"""Tests for word-level and byte-level substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from blotter.llm import queries, suffix_arrays
from blotter.llm.corpus import Corpus
from blotter.llm.spans import merge_spans
from blotter.llm.substrings import (
    compact_paths,
    remove_repeated_words,
    find_repeated_edges,
)
from blotter.llm.suffix_index import (
    SuffixIndex,
    hot_seeds,
    remove_repeated_bytes,
    apply_span_removal,
)
from blotter.operators.frames import union_parts
from blotter.sources.snapshots import ProgressJournal
from tests.llm.samples import (
    collect_by_doc_id,
    create_docs_df,
    make_texts_with_edge_cases,
    random_text,
    make_texts_with_duplicates,
    split_words,
    load_texts,
)


def reference_repeat_masks(
    sequences: dict[int, tuple | bytes], window: int
) -> dict[int, np.ndarray]:
    seen, masks = set(), {}
    for doc_id, items in sorted(sequences.items()):
        masks[doc_id] = np.zeros(len(items), bool)
        for start in range(len(items) - window + 1):
            if items[start : start + window] in seen:
                masks[doc_id][start : start + window] = True
            seen.add(items[start : start + window])
    return masks


def reference_deduplicate_words(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list[str], int]]:
    words = {doc_id: tuple(split_words(text or "")) for doc_id, text in texts.items()}
    return {
        doc_id: (
            [
                word
                for word, is_duplicate in zip(words[doc_id], mask)
                if not is_duplicate
            ],
            mask.sum(),
        )
        for doc_id, mask in reference_repeat_masks(words, window).items()
    }


def reference_deduplicate_bytes(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[bytes, list[dict]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            np.frombuffer(encoded[doc_id], np.uint8)[~mask].tobytes(),
            [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\x01+", mask.tobytes())
            ],
        )
        for doc_id, mask in reference_repeat_masks(encoded, window).items()
    }


@pytest.mark.parametrize("window, hash_bits", [(20, 64), (1, 64), (5, 7)])
def test_removes_repeated_words_despite_hash_collisions(spark, window, hash_bits):
    texts = make_texts_with_edge_cases(window)
    rows = collect_by_doc_id(
        remove_repeated_words(create_docs_df(spark, texts), window, hash_bits)
    )
    actual = {
        doc_id: (split_words(row["text"]), row["n_removed"])
        for doc_id, row in rows.items()
    }
    assert actual == reference_deduplicate_words(texts, window)


def test_preserves_whitespace_around_removed_span(spark):
    rows = collect_by_doc_id(
        remove_repeated_words(
            create_docs_df(spark, {1: "a b c", 2: "é\n a\tb  c \nz"}), 3
        )
    )
    assert [rows[doc_id]["text"] for doc_id in (1, 2)] == ["a b c", "é\n  \nz"]
    assert rows[2]["removed"] == [{"start": 4, "end": 10}]


def test_compact_paths_splits_at_branch_points(spark):
    texts = {1: "a b c d e f g", 2: "a b c d e f g", 3: "x c d e y"}
    edges_df = find_repeated_edges(Corpus(create_docs_df(spark, texts).coalesce(1)), 2)
    assert sorted(map(tuple, compact_paths(edges_df).collect())) == [
        (1, 0, 2),
        (1, 2, 2),
        (1, 4, 2),
    ]


@pytest.mark.parametrize(
    "window, batches, hot_entries",
    [(100, 4, 10**5), (12, 7, 10**5), (40, 1, 1), (1, 2, 10**5)],
)
def test_removes_repeated_bytes_regardless_of_batching(
    spark, window, batches, hot_entries
):
    texts = make_texts_with_edge_cases(window)
    rows = collect_by_doc_id(
        remove_repeated_bytes(
            create_docs_df(spark, texts), window, batches, hot_entries
        )
    )
    assert {
        doc_id: (row["kept"], row["removed"]) for doc_id, row in rows.items()
    } == reference_deduplicate_bytes(texts, window)


def test_deduplicates_hot_passage_spread_across_shards(spark):
    rng = random.Random(3)
    passage = random_text(rng, 25)
    texts = {
        doc_id: f"{random_text(rng, 12)} {passage} {random_text(rng, 12)}"
        for doc_id in range(600)
    }
    assert hot_seeds(create_docs_df(spark, texts), 100, hot_entries=150)
    rows = collect_by_doc_id(
        remove_repeated_bytes(create_docs_df(spark, texts), batches=2, hot_entries=150)
    )
    assert {
        doc_id: (row["kept"], row["removed"]) for doc_id, row in rows.items()
    } == reference_deduplicate_bytes(texts, 100)


def test_byte_dedup_matches_reference_when_texts_exceed_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_WINDOWS_AT_ONCE", 333)
    monkeypatch.setattr(suffix_arrays, "_ENTRIES_AT_ONCE", 50)
    texts = make_texts_with_duplicates(5)
    rows = collect_by_doc_id(
        remove_repeated_bytes(create_docs_df(spark, texts), batches=1)
    )
    assert {
        doc_id: (row["kept"], row["removed"]) for doc_id, row in rows.items()
    } == reference_deduplicate_bytes(texts, 100)


def test_drops_partially_removed_multibyte_characters_from_text(spark):
    rows = collect_by_doc_id(
        remove_repeated_bytes(
            create_docs_df(spark, {1: "©abcdè", 2: "xéabcdé�"}), 4, batches=1
        )
    )
    assert rows[2]["kept"] == b"x\xc3\xa9" + "�".encode()
    assert rows[2]["text"] == "x�"


def test_index_merges_levels_of_equal_size(spark, tmp_path):
    index = SuffixIndex.create(spark, str(tmp_path), shards=4, min_bytes=5)
    level_sizes = []
    for doc_id in range(5):
        spans_df = index.add(
            str(doc_id), create_docs_df(spark, {doc_id: f"{doc_id}hello{doc_id}"})
        )
        assert {tuple(row) for row in spans_df.collect()} == (
            {(doc_id, 1, 6)} if doc_id else set()
        )
        level_sizes.append(index.levels())
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]


def test_index_resumes_in_new_session_after_failure_and_matches_full_run(
    spark, tmp_path, monkeypatch
):
    texts = make_texts_with_duplicates(6)
    index_dir = str(tmp_path)
    daily_batches = [
        dict(sorted(texts.items())[start : start + 15]) for start in range(0, 60, 15)
    ]
    index = SuffixIndex.create(
        spark,
        index_dir,
        shards=5,
        hot=hot_seeds(create_docs_df(spark, daily_batches[0]), 100, hot_entries=2),
    )
    for day in range(3):
        index.add(f"day {day}", create_docs_df(spark, daily_batches[day]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ProgressJournal, "record", lambda *_, **kwargs: 1 / 0)
        index.add("day 3", create_docs_df(spark, daily_batches[3]))

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    reopened = SuffixIndex(session, index_dir)
    assert reopened.batches() == ["day 0", "day 1", "day 2"]
    spans_df = union_parts(
        *[
            reopened.add(f"day {day}", create_docs_df(session, daily_batches[day]))
            for day in range(4)
        ]
    )
    rows = collect_by_doc_id(
        apply_span_removal(
            Corpus(create_docs_df(session, texts)), merge_spans(spans_df)
        )
    )
    assert {
        doc_id: (row["kept"], row["removed"]) for doc_id, row in rows.items()
    } == reference_deduplicate_bytes(texts, 100)
    with pytest.raises(ValueError, match="already holds"):
        SuffixIndex.create(session, index_dir, shards=5)
    with pytest.raises(FileNotFoundError):
        SuffixIndex(session, f"{index_dir}/elsewhere")


@pytest.mark.parametrize("window, hash_bits", [(20, 64), (5, 7)])
def test_removes_repeated_words_across_blocks_with_multi_hop_shuffle(
    spark, many_hops, window, hash_bits
):
    texts = make_texts_with_edge_cases(window)
    rows = collect_by_doc_id(
        remove_repeated_words(create_docs_df(spark, texts), window, hash_bits)
    )
    actual = {
        doc_id: (split_words(row["text"]), row["n_removed"])
        for doc_id, row in rows.items()
    }
    assert actual == reference_deduplicate_words(texts, window)


def test_removes_repeated_bytes_across_blocks_with_multi_hop_shuffle(spark, many_hops):
    texts = make_texts_with_edge_cases(2)
    rows = collect_by_doc_id(
        remove_repeated_bytes(create_docs_df(spark, texts), batches=2, hot_entries=6)
    )
    assert {
        doc_id: (row["kept"], row["removed"]) for doc_id, row in rows.items()
    } == reference_deduplicate_bytes(texts, 100)


def test_substring_dedup_query_matches_reference(spark, data_dir):
    expected = {
        doc_id: (
            len(kept_words) + n_removed,
            n_removed,
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (kept_words, n_removed) in reference_deduplicate_words(
            load_texts(data_dir), 20
        ).items()
    }
    assert {
        doc_id: tuple(rest)
        for doc_id, *rest in queries.substring_dedup(spark, data_dir).collect()
    } == expected


def test_suffix_array_dedup_query_matches_reference(spark, data_dir):
    texts = load_texts(data_dir)
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    expected = {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in reference_deduplicate_bytes(
            texts, 100
        ).items()
    }
    assert {
        doc_id: tuple(rest)
        for doc_id, *rest in queries.suffix_array_dedup(spark, data_dir).collect()
    } == expected
