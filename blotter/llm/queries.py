"""Queries that run the operators with production parameters on the ``documents``, ``benchmark`` and ``embeddings`` tables.

Texts and token ids are returned as digests so that results can be compared across runs or systems.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from blotter.llm import (
    licenses,
    line_templates,
    neighbors,
    packing,
    quality,
    resampling,
    sentence_pieces,
    simhash,
    token_store,
    vector_codes,
)
from blotter.llm.chunks import resolve_tokenizer_path
from blotter.llm.corpus import words
from blotter.llm.spans import total_bytes
from blotter.llm.substrings import remove_repeated_words
from blotter.llm.suffix_index import remove_repeated_bytes
from blotter.queries.tables import table
from blotter.scratch import make_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID, SEQUENCE_TOKENS = 2, 4096
BYTE_TOKENIZER = "byte_bpe_50k.json"
STORED_END_ID = 0
REPEATED_WORDS, REPEATED_BYTES = 20, 100
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with BOS and EOS ids, then decode it again."""
    decoded = sentence_pieces.encode(
        documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL), round_trip=True
    )
    digests = [
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 20 words and return each document's word counts and a digest of the remainder."""
    deduplicated = remove_repeated_words(
        documents(spark, data_dir), REPEATED_WORDS
    ).withColumn("kept", words("text"))
    n_words = (size("kept") + col("n_removed")).alias("n_words")
    return deduplicated.select(
        "doc_id",
        n_words,
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences of at most 4096 tokens. Each span is a whole sequence, so its offset is 0."""
    sequences = packing.pack_documents(
        documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
    )
    offset = lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes and return each document's byte counts and a digest of the remainder."""
    deduplicated = remove_repeated_bytes(documents(spark, data_dir), REPEATED_BYTES)
    n_removed = total_bytes(col("removed"))
    return deduplicated.select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and return each document's remaining text and the removed line numbers."""
    deduplicated = line_templates.drop_template_lines(documents(spark, data_dir))
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of each vector whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbors.nearest_neighbors(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it passes all rules."""
    evaluated = quality.judge_quality(documents(spark, data_dir), report=BASE_METRICS)
    metrics = {name: col(name) for name in BASE_METRICS}
    base_failed = reduce(or_, (rule.rejects(metrics) for rule in quality.BASE_RULES))
    return evaluated.select(
        "doc_id", *BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose text appears in each document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(
        documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 16-byte code and quantization error, its label's total error, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(
        table(spark, data_dir, "embeddings")
    )
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    code = lower(F.hex("code")).alias("code")
    return vector_codes.with_label_errors(codes).select(
        "vec_id", code, "error", "label_error", digest
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC files, then read back each document's position, length and checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    output_dir = make_scratch_path(spark, "token-store")
    store = token_store.write_tokens(
        documents(spark, data_dir), tokenizer_path, STORED_END_ID, output_dir
    )
    return token_store.with_checksums(store.documents())


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by similarity to the benchmark texts, and rank those selected in the 25% sample."""
    return resampling.resample(
        documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )
