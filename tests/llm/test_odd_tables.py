"""Contract tests for how every document operator and pipeline stage handles edge-case input tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from blotter.llm import queries
from blotter.llm.chunks import resolve_tokenizer_path
from blotter.llm.licenses import scan_licenses
from blotter.llm.line_templates import drop_template_lines
from blotter.llm.packing import pack_documents
from blotter.llm.quality import judge_quality
from blotter.llm.resampling import resample
from blotter.llm.sentence_pieces import encode
from blotter.llm.simhash import drop_near_duplicates, near_duplicates
from blotter.llm.substrings import remove_repeated_words
from blotter.llm.suffix_index import remove_repeated_bytes
from blotter.llm.token_store import write_tokens
from blotter.scratch import make_scratch_path
from tests.llm.samples import ODD_TEXTS, SCHEMA, collect_by_doc_id, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMN_NAMES = (
    "TEXT _0 removed kept rule text_key fingerprint shard start a.b twice twice".split()
)

OPERATORS = {
    "sentence_pieces": lambda docs: encode(
        docs, resolve_tokenizer_path(queries.PIECE_MODEL)
    ),
    "repeated_words": remove_repeated_words,
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path(queries.WORD_TOKENIZER), 2
    ),
    "repeated_bytes": lambda docs: remove_repeated_bytes(docs, batches=2),
    "template_lines": drop_template_lines,
    "quality": judge_quality,
    "licenses": scan_licenses,
    "near_duplicates": near_duplicates,
    "drop_near_duplicates": drop_near_duplicates,
    "resampling": lambda docs: resample(
        docs, docs.sparkSession.sql("SELECT 'an ba' AS text"), 50
    ),
    "token_store": lambda docs: write_tokens(
        docs,
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        0,
        make_scratch_path(docs.sparkSession, "store"),
    ).documents(),
}


def run_concurrently(operator, dfs) -> list[list[dict]]:
    def run_and_collect(docs) -> list[dict]:
        result = operator(docs)
        return sorted(
            (dict(zip(result.columns, row)) for row in result.collect()), key=str
        )

    with ThreadPoolExecutor() as pool:
        return list(pool.map(run_and_collect, dfs))


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_null_ids_duplicates_conflicting_columns_and_empty_input(
    spark, name
):
    text = random_text(random.Random(1), 40)
    clean_rows = [(1, text), (2, text), (3, ""), (4, f"also {text[::-1]}")]
    dirty_rows = [
        *clean_rows[:2],
        (1, text),
        (3, None),
        clean_rows[3],
        (4, "later in order"),
        (None, text),
        (None, None),
    ]
    dirty_df = spark.createDataFrame(dirty_rows, SCHEMA).selectExpr(
        "*", *[f"'x' AS `{column}`" for column in CONFLICTING_COLUMN_NAMES]
    )
    dfs = [
        spark.createDataFrame(clean_rows, SCHEMA),
        dirty_df,
        spark.createDataFrame([], SCHEMA),
    ]
    expected, actual, empty_result = run_concurrently(OPERATORS[name], dfs)
    assert sorted(
        str({column: row[column] for column in expected[0]}) for row in actual
    ) == sorted(map(str, expected))
    assert empty_result == []


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_dirty_and_empty_input(spark, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*ODD_TEXTS, random_text(random.Random(2), 50)])
    ]
    docs = spark.createDataFrame([*rows, *rows, (None,) * 5], DOCUMENTS_SCHEMA)
    dirty_df = docs.selectExpr(
        "*", *[f"'x' AS `{column}`" for column in CONFLICTING_COLUMN_NAMES]
    )
    actual, empty_result = run_concurrently(
        lambda df: stage(spark, df, ""), [dirty_df, docs.limit(0)]
    )
    assert empty_result == [] and len(ODD_TEXTS) in {
        row["doc_id"] for row in actual
    } <= set(range(len(rows)))
    assert list(actual[0]) == docs.columns or stage is corpus_pipeline.pack_sequences


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(3)
    passage, texts = random_text(rng, 60), {
        doc_id: random_text(rng, 300) for doc_id in range(12)
    }
    expected_texts = dict(texts)
    texts[3], expected_texts[3] = [f"{texts[3]} {passage}"] * 2
    texts[7], expected_texts[7] = f"{texts[7]}.{passage}", f"{texts[7]}."
    texts = {
        doc_id: f"{text}\nRead {doc_id} more comments" for doc_id, text in texts.items()
    }
    texts |= {20: "too short", 21: texts[5].replace("a", "A")}
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_df = OPERATORS["packing"](
        spark.createDataFrame(list(expected_texts.items()), SCHEMA)
    )
    assert sorted(packed_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_dedup_stage_recomputes_n_chars_and_drops_only_short_fragments(spark):
    passage = random_text(random.Random(4), 40)
    min_length_text = "é " * 20
    long_word = random_text(random.Random(5), 60).replace(" ", "")
    texts = [
        passage,
        min_length_text + passage,
        min_length_text[2:].upper() + passage,
        f"{long_word}.{passage}",
        "short but whole",
    ]
    docs = spark.createDataFrame(
        [(doc_id, text, "fr", "b", 0) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    rows = collect_by_doc_id(corpus_pipeline.suffix_array_dedup(spark, docs, ""))
    assert rows[1] == {
        "doc_id": 1,
        "text": min_length_text,
        "lang": "fr",
        "source": "b",
        "n_chars": 40,
    }
    assert sorted(rows) == [0, 1, 3, 4]
