"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into sequences whose lengths follow the binary decomposition of its token count,
so no sequence crosses a document boundary or needs padding. Sequences of the same length form
a bucket, from which batches with a fixed number of tokens are sampled.
"""

from functools import partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat,
    crc32,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from blotter.llm.blocks import DocumentBlock, buffers_to_binary
from blotter.llm.chunks import ID_DTYPE, ChunkEncoder, encode_by_chunks
from blotter.llm.corpus import Corpus
from blotter.llm.word_ends import WHITESPACE, WordEncoder
from blotter.scratch import Workspace, materialize

_TOKENS_PER_LANE, _FEWEST_LANES = 1 << 22, 256
_WHITESPACE_TEST_TEXT = " A  word's\tend.\n\nNext 12 "
_PUNCTUATION = ".,;:!?"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result with ``split_into_sequences``.

    A null or empty text produces one sequence containing only the end id. See ``Corpus`` for how
    null ids, duplicate rows and extra columns are handled.
    """
    return split_into_sequences(tokenize(docs, tokenizer_path, end_id), max_length)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` file and return a materialized ``(doc_id, n_tokens, ids)`` table.

    The tokenizer must discard whitespace, so that each word is encoded independently. Raises ``ValueError`` otherwise.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    encoder = WordEncoder(tokenizer_json)

    def is_split_invariant(text: str, *parts: str) -> bool:
        text_ids, *ids_per_part = encoder.one_by_one(
            pa.array([text, *parts])
        ).to_pylist()
        return text_ids == [token for part_ids in ids_per_part for token in part_ids]

    if not is_split_invariant(_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split()):
        raise ValueError("The tokenizer's ids depend on the white space between words.")
    # Splitting off punctuation that the tokenizer separates anyway reduces the number of distinct words by a quarter.
    marks = "".join(
        mark
        for mark in _PUNCTUATION
        if all(is_split_invariant(char + mark, char, mark) for char in ascii_letters)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoder_cache = []

    def get_cached_encoder() -> ChunkEncoder:
        if not encoder_cache:
            encoder_cache.append(WordEncoder(tokenizer_broadcast.value))
        return encoder_cache[0]

    with Workspace(docs.sparkSession, "words") as workspace:
        encoded = encode_by_chunks(
            Corpus(docs),
            workspace,
            partial(_split_words, marks=marks),
            get_cached_encoder,
            after=[end_id],
        )
        return materialize(encoded, "tokens")


def split_into_sequences(tokens: DataFrame, max_length: int = 4096) -> DataFrame:
    """Split ``(doc_id, n_tokens, ids)`` into one row per sequence. Materialize the input, as it is scanned three times.

    ``start`` and ``length`` locate the sequence within its document's ``doc_tokens`` ids, with the longest
    sequences first. ``slot`` is the zero-based index within the bucket, in a deterministic pseudorandom order.
    ``batch`` groups sequences so that every batch except a bucket's last has ``max_length`` tokens.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two.")
    total_tokens = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    spans = tokens.select(
        "doc_id",
        "n_tokens",
        "ids",
        inline(_sequence_spans(col("n_tokens"), max_length)),
    )
    bytes_per_id = ID_DTYPE.itemsize
    ids = substring(
        "ids",
        (col("start") * bytes_per_id + 1).cast("int"),
        (col("length") * bytes_per_id).cast("int"),
    )
    sequences = spans.select(
        "doc_id",
        "start",
        "length",
        col("n_tokens").alias("doc_tokens"),
        ids.alias("ids"),
    )
    with_slots = _assign_slots(
        sequences.withColumn("ids_crc32", crc32("ids")),
        max(_FEWEST_LANES, total_tokens // _TOKENS_PER_LANE),
    )
    sequence_id = col("slot") * max_length.bit_length() + bit_count(col("length") - 1)
    batch = expr(f"slot * length DIV {max_length}")
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32", "slot"]
    return with_slots.select(
        sequence_id.alias("sequence_id"), *columns, batch.alias("batch")
    )


def _sequence_spans(n_tokens: Column, max_length: int) -> Column:
    def make_span(start: Column, length: Column) -> Column:
        return struct(
            start.cast("long").alias("start"), length.cast("long").alias("length")
        )

    starts = F.filter(
        sequence(lit(0), n_tokens, lit(max_length)),
        lambda start: start + max_length <= n_tokens,
    )
    powers = array(*[lit(1 << bit) for bit in range(max_length.bit_length() - 1)]).cast(
        "array<long>"
    )
    remainder_lengths = F.filter(powers, lambda power: n_tokens.bitwiseAND(power) != 0)
    return concat(
        transform(starts, lambda start: make_span(start, lit(max_length))),
        transform(
            remainder_lengths,
            lambda power: make_span(n_tokens - n_tokens % (2 * power), power),
        ),
    )


def _assign_slots(sequences: DataFrame, n_lanes: int) -> DataFrame:
    """Number each bucket's sequences using hash partitions (lanes) and cumulative offsets; a bucket is too large for one task."""
    shuffle_key = xxhash64("doc_id", "start")
    sequences = sequences.withColumn("lane", pmod(shuffle_key, lit(n_lanes)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    lane_offsets = (
        sequences.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("first"))
    )
    index_in_lane = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy(shuffle_key, "doc_id", "start")
        )
        - 1
    )
    return sequences.join(lane_offsets, ["length", "lane"]).withColumn(
        "slot", col("first") + index_in_lane
    )


def _split_words(block: DocumentBlock, marks: str = "") -> tuple[pa.Array, np.ndarray]:
    """Split a block into words with their leading whitespace. Also split off ``marks`` between an ASCII letter and whitespace."""
    space = 1
    mark = 2
    letter = 3
    class_table = np.zeros(256, np.uint8)
    for char_class, characters in (
        (space, WHITESPACE),
        (mark, marks),
        (letter, ascii_letters),
    ):
        class_table[list(characters.encode())] = char_class
    byte_classes = np.frombuffer(
        block.data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    is_space = byte_classes == space
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[1:-2] |= (
        (byte_classes[:-2] == letter) & (byte_classes[1:-1] == mark) & is_space[2:]
    )
    is_boundary[block.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return buffers_to_binary(block.data, boundaries), np.diff(
        np.searchsorted(boundaries, block.offsets)
    )
