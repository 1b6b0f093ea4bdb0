"""SentencePiece encoding and decoding, with output identical to the library's.

The model marks whitespace with ``▁``. If no piece contains that marker after another character,
pieces never cross word boundaries, so each distinct word only needs to be tokenized once.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from blotter.llm.blocks import DocumentBlock, buffers_to_binary, lengths_to_offsets
from blotter.llm.chunks import (
    DECODED_SCHEMA,
    ID_DTYPE,
    ChunkEncoder,
    decode_chunks,
    encode_by_chunks,
    to_id_list_array,
)
from blotter.llm.corpus import Corpus
from blotter.scratch import Workspace

_SPACE_MARKER = "▁"


def encode(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = True,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document into ``(doc_id, n_tokens, ids)``, with ``ids`` packed as little-endian uint32.

    Null or empty text yields only the BOS and EOS ids. See ``Corpus`` for how null ids, duplicate rows and
    extra columns are handled. Raises ``ValueError`` if the model allows pieces to cross word boundaries.
    ``round_trip`` is equivalent to calling ``decode`` on the result, but uses one fewer Python worker per task.
    """
    model_proto = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    _validate_word_boundaries(processor)
    model_bc = docs.sparkSession.sparkContext.broadcast(model_proto)
    return encode_by_chunks(
        Corpus(docs),
        Workspace(docs.sparkSession, "marked-words"),
        lambda block: _split_marked_words(
            block, SentencePieceProcessor(model_proto=model_bc.value)
        ),
        lambda: _make_chunk_encoder(SentencePieceProcessor(model_proto=model_bc.value)),
        before=[processor.bos_id()] * add_bos,
        after=[processor.eos_id()] * add_eos,
        decode=(
            (
                lambda ids: _decode_ids(
                    ids, SentencePieceProcessor(model_proto=model_bc.value)
                )
            )
            if round_trip
            else None
        ),
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, n_tokens, ids, text)``. Null ``ids`` decode to empty text."""
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_bc.value)
        return (
            batch.append_column("text", _decode_ids(batch["ids"], processor))
            for batch in batches
        )

    ids = coalesce("ids", lit(b""))
    n_tokens = (octet_length(ids) / ID_DTYPE.itemsize).cast("long")
    tokens_df = encoded.select(
        col("doc_id").cast("long"), n_tokens.alias("n_tokens"), ids.alias("ids")
    )
    return tokens_df.mapInArrow(decode_batches, DECODED_SCHEMA)


def _decode_ids(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    texts = (
        processor.decode(np.frombuffer(packed_ids.as_py(), ID_DTYPE).tolist())
        for packed_ids in ids
    )
    return pa.array(texts, pa.string(), size=len(ids))


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
        raise ValueError("The model has pieces that cross white space.")
    if processor.normalize("a b") != f"{_SPACE_MARKER}a{_SPACE_MARKER}b":
        raise ValueError(
            "The model does not start every word with a white-space marker."
        )


def _split_marked_words(
    block: DocumentBlock, processor: SentencePieceProcessor
) -> tuple[pa.Array, np.ndarray]:
    """Split normalized texts into words, returning the words and the word count per document.

    Each word keeps all its leading markers, since a run of markers can be a piece. Markers are stored as spaces.
    """
    normalized = (
        processor.normalize(text.decode(errors="replace")) for text in block.texts()
    )
    texts = [text.replace(_SPACE_MARKER, " ").encode() for text in normalized]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    is_marker = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return buffers_to_binary(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _make_chunk_encoder(processor: SentencePieceProcessor) -> ChunkEncoder:
    # SentencePiece prepends a word's first marker itself, except when the input is empty.
    marker_only_ids = [processor.piece_to_id(_SPACE_MARKER)]

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        id_lists = processor.encode(
            [chunk[1:] for chunk in decode_chunks(chunks)], num_threads=1
        )
        return to_id_list_array([ids or marker_only_ids for ids in id_lists])

    return encode_chunks
