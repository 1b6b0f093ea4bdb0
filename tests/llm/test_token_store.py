"""Test the ORC token store against the reference tokenizer applied to full documents."""

import json
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from blotter.llm import byte_pairs, queries
from blotter.llm.blocks import DocumentBlock, lengths_to_offsets
from blotter.llm.chunks import resolve_tokenizer_path
from blotter.llm.token_store import OrcLayout, TokenStore, with_checksums, write_tokens
from tests.llm.samples import (
    create_docs_df,
    make_texts_with_edge_cases,
    random_text,
    load_texts,
)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def striped(spark, tokenizer, tmp_path_factory) -> Path:
    """Write short documents with even IDs to a store of multi-stripe ORC files and return its path."""
    store_dir = tmp_path_factory.mktemp("striped")
    n_docs = 6000 * spark.sparkContext.defaultParallelism
    docs_df = spark.range(n_docs).selectExpr(
        "2 * id AS doc_id", "concat_ws(' ', id % 89, id % 97, id % 101) AS text"
    )
    write_tokens(
        docs_df,
        tokenizer,
        0,
        str(store_dir),
        OrcLayout(stripe_bytes=1024, bloom_false_positives=1e-6),
    )
    return store_dir


def reference_token_stream(
    texts: dict[int, str | None], tokenizer_path: str
) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = []
    start = 0
    for doc_id in sorted(texts):
        ids = [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            0,
        ]
        rows.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return rows


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the number of rows output by its ORC scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "orc" in leaves.apply(i).nodeName()
    ]
    return scans[0].metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "changes", [{}, {"add_prefix_space": True}, {"use_regex": False}]
)
def test_chunked_encoding_matches_reference_with_limited_memory(
    tokenizer, monkeypatch, changes
):
    monkeypatch.setattr(byte_pairs, "_MEMORY_BYTES", 200_000)
    config = json.loads(Path(tokenizer).read_text("utf-8"))
    config["pre_tokenizer"] |= changes
    encoder = byte_pairs.BlockEncoder(json.dumps(config))
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    fragments = [
        *whitespace,
        *" " * 20,
        *"\n" * 8,
        *"aZé7.,!?')日😀\x00\x7f©",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ] * 2
    rng = random.Random(4)
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)
        ]
        data = [text.encode() for text in texts]
        block = DocumentBlock(
            np.arange(600),
            np.frombuffer(b"".join(data), np.uint8),
            lengths_to_offsets(list(map(len, data))),
        )
        expected = [
            [*encoding.ids, 5]
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert encoder.encode(block, 5).to_pylist() == expected


def test_invalid_utf8_is_encoded_as_replacement_characters(tokenizer):
    # The input is intentionally invalid UTF-8.
    text = b"one \xff two\xc3 three"
    encoder = byte_pairs.BlockEncoder(Path(tokenizer).read_text("utf-8"))
    block = DocumentBlock(
        np.zeros(1), np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    assert (
        encoder.encode(block, 0)[0].as_py()
        == reference_token_stream({0: text.decode(errors="replace")}, tokenizer)[0][-1]
    )


def test_edge_case_texts_are_stored_in_id_order_across_blocks_and_files(
    spark, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr("blotter.llm.token_store._BLOCK_BYTES", 2000)
    texts = make_texts_with_edge_cases()
    store = write_tokens(create_docs_df(spark, texts), tokenizer, 0, str(tmp_path))
    expected = reference_token_stream(texts, tokenizer)
    assert sorted(map(tuple, store.documents().collect())) == expected
    orc_rows = [
        row
        for path in sorted(tmp_path.glob("tokens/*.orc"))
        for row in orc.read_table(path).to_pylist()
    ]
    assert [(row["doc_id"], row["ids"]) for row in orc_rows] == [
        (doc_id, ids) for doc_id, *_, ids in expected
    ]


def test_reads_arbitrary_token_ranges(spark, tokenizer, tmp_path):
    texts = {doc_id: random_text(random.Random(doc_id), 9) for doc_id in range(40)}
    store = write_tokens(create_docs_df(spark, texts), tokenizer, 0, str(tmp_path))
    stream = [
        token for *_, ids in reference_token_stream(texts, tokenizer) for token in ids
    ]
    for start, end in [
        (0, 1),
        (33, 500),
        (70, 70),
        (len(stream) - 3, 10**12),
        (10**6, 10**7),
    ]:
        rows = sorted(store.stretch(start, end).collect())
        assert [token for row in rows for token in row.ids] == stream[start:end]
        assert all(stream[row.start :][: len(row.ids)] == row.ids for row in rows)


def test_orc_files_have_stripes_run_length_encoding_and_doc_id_bloom_filter(
    spark, striped
):
    path = max(striped.glob("tokens/*.orc"), key=lambda file: file.stat().st_size)
    jvm = spark.sparkContext._jvm
    assert orc.ORCFile(path).nstripes > 1 and orc.ORCFile(path).row_index_stride == 1000
    orc_file_cls = jvm.org.apache.orc.OrcFile
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    reader = orc_file_cls.createReader(
        jvm.org.apache.hadoop.fs.Path(str(path)),
        orc_file_cls.readerOptions(hadoop_conf),
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getKind().toString(), stream.getColumn())
        for stream in footer.getStreamsList()
    }
    assert {("ROW_INDEX", 1), ("BLOOM_FILTER_UTF8", 1)} <= streams
    assert {
        encoding.getKind().toString() for encoding in list(footer.getColumnsList())[1:]
    } == {"DIRECT_V2"}


def test_stripes_of_one_file_are_read_by_multiple_tasks(spark, striped, settings):
    settings(files_maxPartitionBytes="8k", files_openCostInBytes="8k")
    store = TokenStore(spark, str(striped))
    task_counts = (
        store.documents()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(task_counts) >= 2 * store.manifest.count()
    assert (
        sum(row["count"] for row in task_counts)
        == 6000 * spark.sparkContext.defaultParallelism
    )


def test_lookup_scans_one_row_group_and_none_for_missing_id(spark, striped, settings):
    settings(adaptive_enabled="false")
    store = TokenStore(spark, str(striped))
    assert [row.doc_id for row in store.documents([4242, 4243]).collect()] == [4242]
    assert 0 < count_scanned_rows(store.documents([4242])) <= 1000
    assert count_scanned_rows(store.documents([4243])) == 0
    assert (
        count_scanned_rows(store.stretch(0, 10))
        == store.manifest.orderBy("part").first().n_docs
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tokenizer, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))
    assert (
        with_checksums(
            write_tokens(
                create_docs_df(spark, {}), tokenizer, 0, str(tmp_path)
            ).documents()
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(create_docs_df(spark, {1: "a"}), tokenizer, 0, str(tmp_path))


def test_stored_tokens_query_matches_reference(spark, data_dir, tokenizer):
    stream = reference_token_stream(load_texts(data_dir), tokenizer)
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *metadata, ids in stream
    ]
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, data_dir).collect())) == expected
    )
