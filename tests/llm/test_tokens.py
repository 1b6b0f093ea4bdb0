"""Test token encoding, packing and counting against reference tokenizers applied to full documents."""

import hashlib
import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blotter.llm import packing, queries, sentence_pieces
from blotter.llm.chunks import resolve_tokenizer_path
from blotter.llm.parcels import pack_arrays, unpack_arrays
from blotter.llm.storage import FileSystemSpec, resolve_filesystem
from blotter.llm.token_counts import count_tokens, choose_task_count, read_token_files
from blotter.llm.word_ends import WordEncoder
from blotter.session import overriding
from blotter.sources.files import HadoopFileSystem
from tests.llm.samples import (
    collect_by_doc_id,
    create_docs_df,
    make_texts_with_edge_cases,
    load_texts,
)


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def model() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


def test_pack_and_unpack_arrays_round_trip():
    arrays = [
        np.array([-5, 0, 2**62]),
        np.array([2**64 - 1], np.uint64),
        np.empty(0, np.int32),
        np.arange(70_000),
    ]
    unpacked = unpack_arrays(
        [pack_arrays(*arrays)] * 2, *[array.dtype for array in arrays]
    )
    assert [array.tolist() for array in unpacked] == [
        array.tolist() * 2 for array in arrays
    ]


def test_encode_and_decode_match_sentencepiece(spark, model):
    texts = make_texts_with_edge_cases()
    processor = SentencePieceProcessor(model_file=model)
    rows = collect_by_doc_id(
        sentence_pieces.decode(
            sentence_pieces.encode(create_docs_df(spark, texts), model), model
        )
    )
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert list(rows[doc_id].values()) == [
            doc_id,
            len(ids),
            token_ids_to_bytes(ids),
            processor.decode(ids),
        ]


def test_encode_matches_sentencepiece_with_multi_hop_shuffle(spark, model, many_hops):
    texts = make_texts_with_edge_cases()
    processor = SentencePieceProcessor(model_file=model)
    rows = collect_by_doc_id(
        sentence_pieces.encode(create_docs_df(spark, texts), model, add_eos=False)
    )
    expected = {
        doc_id: token_ids_to_bytes(processor.encode(text or "", add_bos=True))
        for doc_id, text in texts.items()
    }
    assert {doc_id: row["ids"] for doc_id, row in rows.items()} == expected


def test_empty_text_has_no_tokens_without_bos_and_eos(spark, model):
    encoded_df = sentence_pieces.encode(
        create_docs_df(spark, {1: None, 2: ""}), model, add_bos=False, add_eos=False
    )
    assert [(row.n_tokens, row.ids) for row in encoded_df.collect()] == [(0, b"")] * 2
    null_ids_df = spark.createDataFrame(
        [(1, None, "other")], "doc_id long, ids binary, text string"
    )
    assert sentence_pieces.decode(null_ids_df, model).first().text == ""


def test_round_trip_query_matches_reference(spark, data_dir, model):
    processor = SentencePieceProcessor(model_file=model)
    expected = {}
    for doc_id, text in load_texts(data_dir).items():
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids_to_bytes(ids), processor.decode(ids).encode())
        ]
        expected[doc_id] = [len(ids), *digests]
    assert {
        doc_id: rest
        for doc_id, *rest in queries.sentencepiece_round_trip(spark, data_dir).collect()
    } == expected


def assert_packed(
    sequences: list[dict],
    texts: dict[int, str | None],
    tokenizer_path: str,
    max_length: int,
) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    sequences_by_doc = defaultdict(list)
    for seq in sorted(sequences, key=lambda seq: seq["start"]):
        sequences_by_doc[seq["doc_id"]].append(seq)
    assert sequences_by_doc.keys() == texts.keys()
    assert len({seq["sequence_id"] for seq in sequences}) == len(sequences)
    for doc_id, doc_sequences in sequences_by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        n_full, remainder = divmod(len(ids), max_length)
        lengths = [max_length] * n_full + [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
        assert [seq["length"] for seq in doc_sequences] == lengths
        assert [seq["start"] for seq in doc_sequences] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        for seq in doc_sequences:
            expected = token_ids_to_bytes(ids[seq["start"] :][: seq["length"]])
            assert (seq["doc_tokens"], seq["ids_crc32"]) == (
                len(ids),
                zlib.crc32(expected),
            )
            assert seq.get("ids", expected) == expected


@pytest.mark.parametrize("max_length", [1, 64])
def test_documents_are_split_into_power_of_two_sequences(
    spark, word_tokenizer, max_length
):
    texts = {
        doc_id: text
        for doc_id, text in make_texts_with_edge_cases().items()
        if max_length > 1 or len(text or "") < 100
    }
    sequences = (
        packing.pack_documents(
            create_docs_df(spark, texts), word_tokenizer, 2, max_length
        )
        .toArrow()
        .to_pylist()
    )
    assert_packed(sequences, texts, word_tokenizer, max_length)
    for length in {seq["length"] for seq in sequences}:
        bucket = sorted(
            (seq["slot"], seq["batch"]) for seq in sequences if seq["length"] == length
        )
        assert bucket == [
            (slot, slot * length // max_length) for slot in range(len(bucket))
        ]


def test_packing_matches_reference_with_multi_hop_shuffle(
    spark, word_tokenizer, many_hops
):
    sequences = (
        packing.pack_documents(
            create_docs_df(spark, make_texts_with_edge_cases()), word_tokenizer, 2
        )
        .toArrow()
        .to_pylist()
    )
    assert_packed(sequences, make_texts_with_edge_cases(), word_tokenizer, 4096)


def test_splitting_punctuation_from_words_preserves_token_ids(spark, word_tokenizer):
    rng = random.Random(1)
    fragments = [*"    aZéİΣ7日..,!?:'", "\u0301", "'s", "the", "<|endoftext|>"]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(12)))
        for doc_id in range(3000)
    }
    sequences = (
        packing.pack_documents(create_docs_df(spark, texts), word_tokenizer, 2)
        .toArrow()
        .to_pylist()
    )
    assert_packed(sequences, texts, word_tokenizer, 4096)


@pytest.mark.parametrize(
    "variant",
    ["as it is", "keeps case", "has a word as an added token", "splits capitals"],
)
def test_batch_encoding_matches_per_word_encoding(word_tokenizer, variant):
    config = json.loads(Path(word_tokenizer).read_text("utf-8"))
    if variant in ("keeps case", "splits capitals"):
        config["normalizer"] = None
    if variant == "splits capitals":
        config["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {
            "Regex": r"[A-Z]?[a-z]+|\S"
        }
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.add_tokens(["theth"] * (variant == "has a word as an added token"))

    # Synthetic test data: the last two fragments are intentionally invalid UTF-8.
    fragments = [
        text.encode() for text in [*"aaZZJéİΣ7日.'\u030c\u00a0", "the", "<|endoftext|>"]
    ] + [b"\xff", b"\xc3"]
    rng = random.Random(3)
    prefixes = [b"", b" ", b"\n\t"]
    words = [
        rng.choice(prefixes) + b"".join(rng.choices(fragments, k=rng.randrange(5)))
        for _ in range(5000)
    ]
    expected = [
        tokenizer.encode(word.decode(errors="replace"), add_special_tokens=False).ids
        for word in words
    ]
    encoder = WordEncoder(tokenizer.to_str())
    assert encoder(pa.array(words)[7:]).to_pylist() == expected[7:]
    assert [encoder(pa.array([word])).to_pylist() for word in words[:50]] == [
        [ids] for ids in expected[:50]
    ]


def test_packing_query_matches_reference(spark, data_dir, word_tokenizer):
    sequences = queries.packed_sequences(spark, data_dir).toArrow().to_pylist()
    assert_packed(sequences, load_texts(data_dir), word_tokenizer, 4096)
    assert {seq["offset"] for seq in sequences} == {0}


def test_rejects_unsupported_tokenizer_and_invalid_max_length(spark):
    with pytest.raises(ValueError, match="white space"):
        packing.tokenize(
            create_docs_df(spark, {1: "a"}),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            2,
        )
    with pytest.raises(ValueError, match="power of two"):
        packing.split_into_sequences(spark.range(1), 100)


@pytest.mark.parametrize("ranged", [True, False])
@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_token_counts_do_not_depend_on_block_size(
    spark, tmp_path, id_type, block_tokens, ranged
):
    # 2304 (0x0900) has the EOS ID as its high byte, so a byte-level search would find a false match.
    files = {
        "a b%20.bin": [1, 2304, 0, 9, 9, *[5] * 40, 9, 3, 3],
        "none.bin": [4] * 15,
        "ends": [9],
        "empty": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x09" * (name == "none.bin")
        )
    files_df = read_token_files(spark, str(tmp_path))
    invalid_df = spark.createDataFrame(
        [(None, 4, b"1234"), ("gone", None, None)], files_df.schema.toNullable()
    )
    dirty_df = files_df.union(files_df).union(invalid_df)
    rows = count_tokens(
        dirty_df.selectExpr("*", "1 AS start"), 9, id_type, block_tokens, ranged
    ).collect()
    assert sorted((path.rpartition("/")[2][:3], *rest) for path, *rest in rows) == [
        ("a b", 0, 0, 4, True),
        ("a b", 1, 4, 1, True),
        ("a b", 2, 5, 41, True),
        ("a b", 3, 46, 2, False),
        ("end", 0, 0, 1, True),
        ("non", 0, 0, 15, False),
    ]


def test_empty_directory_yields_no_documents(spark, tmp_path):
    assert count_tokens(read_token_files(spark, str(tmp_path)), 9).count() == 0


def test_counts_tokens_on_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "part.bin").write_bytes(np.array([1, 9, 2, 3, 9], "<u2").tobytes())
    with overriding(
        spark, {"fs.viewfs.mounttable.tokens.link./data": tmp_path.as_uri()}
    ):
        rows = count_tokens(
            read_token_files(spark, "viewfs://tokens/data"), 9, block_tokens=3
        ).collect()
    assert sorted((row.path, row.n_tokens) for row in rows) == [
        ("viewfs://tokens/data/part.bin", n) for n in (2, 3)
    ]


def test_resolves_filesystem_from_hadoop_scheme_and_config(spark):
    # All names and credentials below are dummy values.
    hadoop_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.corpus.access.key": "own",
        "fs.s3a.secret.key": "hidden",
        "fs.s3a.endpoint": "storage.invalid:9000",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.bucket.guarded.assumed.role.arn": "role",
        "fs.azure.account.key.team.dfs.core.windows.net": "key",
    }
    with overriding(spark, hadoop_conf):
        get_setting = HadoopFileSystem(spark).setting
    s3_spec = resolve_filesystem("s3a://corpus", get_setting)
    options = {
        "access_key": "own",
        "secret_key": "hidden",
        "endpoint_override": "storage.invalid:9000",
    }
    assert s3_spec == FileSystemSpec(
        "S3FileSystem", "corpus", {**options, "region": "eu-west-1"}
    )
    assert s3_spec.connect().region == "eu-west-1" and "hidden" not in repr(s3_spec)
    azure_spec = FileSystemSpec(
        "AzureFileSystem", "corpus", {"account_name": "team", "account_key": "key"}
    )
    assert (
        resolve_filesystem("abfss://corpus@team.dfs.core.windows.net", get_setting)
        == azure_spec
    )
    assert resolve_filesystem("gs://corpus", get_setting) == FileSystemSpec(
        "GcsFileSystem", "corpus"
    )
    assert (
        resolve_filesystem("hdfs://names:8020", get_setting).options["host"]
        == "hdfs://names:8020"
    )
    assert not any(
        resolve_filesystem(root, get_setting)
        for root in ("s3a://guarded", "abfs://a@b.dfs.core.windows.net", "x://y")
    )


def test_task_count_scales_with_block_count():
    assert [
        choose_task_count(n_blocks, cores=6) for n_blocks in (0, 4, 40, 8_000_000)
    ] == [1, 4, 6, 1_000_000]
