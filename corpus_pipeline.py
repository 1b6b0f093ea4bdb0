"""Turn raw documents into training sequences: quality filtering, three deduplication stages, and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return the document columns. In every stage, null text is treated as empty, rows with a null
ID are dropped, rows sharing an ID count as one document, and empty input produces empty output. Texts
are never truncated, and ties between documents are broken by lowest ID. Columns outside the document
schema are ignored and dropped, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, octet_length, size

from blotter.llm import line_templates, packing, quality, queries, simhash, suffix_index
from blotter.llm.chunks import resolve_tokenizer_path
from blotter.llm.corpus import words
from blotter.llm.spans import total_bytes
from blotter.queries.tables import table
from blotter.scratch import Workspace, materialize

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return _select_document_columns(quality.judge_quality(docs).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines. All documents are kept, as are lines shared only by duplicate documents."""
    return _recompute_n_chars(line_templates.drop_template_lines(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return _select_document_columns(
        simhash.drop_near_duplicates(
            docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
        )
    )


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of long repeated substrings, then drop documents left too short.

    A document is dropped if it lost most of its bytes and has fewer than ``quality.MIN_WORDS`` words left.
    """
    deduplicated_df = suffix_index.remove_repeated_bytes(
        _select_document_columns(docs), queries.REPEATED_BYTES
    )
    is_mostly_removed = total_bytes(col("removed")) > octet_length("text")
    return _recompute_n_chars(
        deduplicated_df.filter(
            ~(is_mostly_removed & (size(words("text")) < quality.MIN_WORDS))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences, each emitted as a single chunk at offset 0."""
    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    sequences_df = packing.pack_documents(
        docs, tokenizer_path, queries.END_ID, queries.SEQUENCE_TOKENS
    )
    return sequences_df.withColumn("offset", lit(0).cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        docs = workspace.store(
            first_stage(spark, table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs, previous_docs = workspace.store(stage(spark, docs, sf_dir)), docs
            workspace.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), "sequences")


def _select_document_columns(df: DataFrame) -> DataFrame:
    """Select the document columns present in ``df`` and drop all others."""
    names = [name if name in _COLUMNS else "_" for name in df.columns]
    return df.toDF(*names).select(*[name for name in names if name != "_"])


def _recompute_n_chars(df: DataFrame) -> DataFrame:
    docs = _select_document_columns(df)
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
