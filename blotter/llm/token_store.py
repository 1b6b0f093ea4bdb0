"""Store token ids in ORC files that support parallel scans and selective lookups.

A store is a single stream of ids in ascending ``doc_id`` order, split into parts at document boundaries.

``tokens``       one ORC file per part, with one row per document: its ``ids`` and their ``offset`` in the part
``manifest``     one row per part: its document range and its ``start`` offset in the stream
``_store.json``  the tokenizer name and the end id; written last as the commit marker

All columns are integers, which ORC run-length encodes. Each file consists of stripes, and Spark assigns
the stripes of a large file to different tasks. Within a stripe, the row index stores the min and max
``doc_id`` of each row group, and a Bloom filter rules out absent ids within that range.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from blotter.llm.blocks import MB, DocumentBlock, map_partition_blocks
from blotter.llm.byte_pairs import BlockEncoder
from blotter.llm.corpus import Corpus
from blotter.sources.files import HadoopFileSystem, escape_glob_path

_ROW_SCHEMA = "doc_id long, part long, offset long, n_tokens long, ids array<int>"
_BLOCK_BYTES = 8 * MB
_METADATA_FILE = "_store.json"


@dataclass(frozen=True)
class OrcLayout:
    """ORC write settings: target input text per file, stripe size, row index stride and Bloom filter error rate."""

    text_bytes_per_file: int = 128 * MB
    stripe_bytes: int = 16 * MB
    index_rows: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": "zstd",
            # This format version uses RLE v2, which supports delta encoding and bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            # Rows are large, so check the stripe size after every row batch.
            "orc.rows.between.memory.checks": 1,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


class TokenStore:
    """Reader for the token store in ``folder``. Raises ``FileNotFoundError`` if the write did not complete."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = HadoopFileSystem(spark).read_note(f"{folder}/{_METADATA_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"No token store has been completed at {folder}")
        self.end_id = metadata["end_id"]
        self.manifest = spark.read.parquet(escape_glob_path(f"{folder}/manifest"))
        self._rows = _read_token_rows(spark, folder)

    def documents(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for the given or all documents; ``start`` is the global token offset.

        Filters on ``doc_id`` are pushed down to the files, whose statistics and Bloom filters skip most rows.
        """
        rows = (
            self._rows
            if doc_ids is None
            else self._rows.filter(col("doc_id").isin(list(doc_ids)))
        )
        joined = rows.join(self.manifest.select("part", "start"), "part")
        return joined.select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return ``(doc_id, start, ids)`` for the token range ``[start, end)``, with one row per overlapping document.

        The manifest maps the token range to a ``doc_id`` range, so only the overlapping parts are decoded.
        """
        low = greatest("start", lit(start))
        high = least(expr("start + n_tokens"), lit(end))
        first_doc_id, last_doc_id = (
            self.manifest.filter(low < high)
            .agg(F.min("part"), F.max("last_doc_id"))
            .first()
        )
        overlapping_docs = self.documents().filter(
            col("doc_id").between(lit(first_doc_id), lit(last_doc_id)) & (low < high)
        )
        ids = F.slice(
            "ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
        )
        return overlapping_docs.select("doc_id", low, ids).toDF(
            "doc_id", "start", "ids"
        )


def write_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    folder: str,
    layout: OrcLayout = OrcLayout(),
) -> TokenStore:
    """Encode each document with a ``tokenizers`` file, append ``end_id``, and write the ids to a new ``folder``.

    A null or empty text is encoded as just the end id, and each text is one row regardless of length. See
    ``Corpus`` for the handling of null ids, duplicate rows and extra columns. Empty input produces an empty
    store. Fails if the folder already contains tokens. Texts are shuffled once; token ids are never shuffled.
    """
    corpus = Corpus(docs)
    sc = corpus.spark.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text("utf-8"))
    n_files = max(
        sc.defaultParallelism, math.ceil(corpus.n_bytes / layout.text_bytes_per_file)
    )
    sorted_texts = corpus.texts.repartitionByRange(
        n_files, "doc_id"
    ).sortWithinPartitions("doc_id")
    rows = map_partition_blocks(
        sorted_texts,
        lambda blocks: _encode_partition(blocks, tokenizer_json.value, end_id),
        _ROW_SCHEMA,
        _BLOCK_BYTES,
    )
    rows.write.options(**layout.options()).orc(f"{folder}/tokens")

    # Column pruning skips the token ids, and the unpartitioned window sees only one row per file.
    aggregations = [
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    ]
    parts = _read_token_rows(corpus.spark, folder).groupBy("part").agg(*aggregations)
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts.withColumn("start", start).write.parquet(f"{folder}/manifest")
    HadoopFileSystem(corpus.spark).write_note(
        f"{folder}/{_METADATA_FILE}",
        {"tokenizer": Path(tokenizer_path).name, "end_id": end_id},
    )
    return TokenStore(corpus.spark, folder)


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` in ``TokenStore.documents`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy().astype("<i4", copy=False),
                batch["ids"].offsets.to_pylist(),
            )
            checksums = pa.array(
                [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
                pa.int64(),
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    return documents.mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _read_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_ROW_SCHEMA).orc(escape_glob_path(f"{folder}/tokens"))


def _encode_partition(
    blocks: Iterator[DocumentBlock], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition. ``part`` is its first ``doc_id``, and ``offset`` is relative to the start of the part."""
    encoder, part, tokens_written = None, None, 0
    for block in blocks:
        if encoder is None:
            encoder = BlockEncoder(tokenizer_json)
            part = block.doc_ids[0]
        ids = encoder.encode(block, end_id)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        columns = [
            block.doc_ids,
            np.full(len(ids), part),
            tokens_written + offsets[:-1],
            np.diff(offsets),
            ids,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "part", "offset", "n_tokens", "ids"]
        )
        tokens_written += offsets[-1]
