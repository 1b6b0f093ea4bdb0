"""Count tokens per document in flat, unindexed token files.

These files contain only token ids, with an end-of-document id after each document. They are read in
blocks, and each block is scanned for that id with one vectorised comparison. A prefix scan over the
blocks then gives each block the start offset of its first document and the number of preceding documents.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    size,
    substring,
    when,
)

from blotter.llm.blocks import MB
from blotter.llm.storage import ROOT_PATTERN, FileSystemSpec, resolve_filesystem
from blotter.operators.frames import require_columns
from blotter.scratch import materialize
from blotter.sources.files import HadoopFileSystem

# Scans one block. Arguments: file path, block start in tokens, the file's token count and the block's bytes.
BlockScanner = Callable[[str, int, int, bytes], pa.RecordBatch]

_BLOCK_COLUMNS = ["path", "block_start", "n_tokens"]
_SCAN_SCHEMA = (
    "path string, block_start long, is_last boolean, block_end long, ends array<long>"
)
_BLOCKS_PER_TASK = 8


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, length, content)`` for each file in a folder. Content is only read if that column is used."""
    return (
        spark.read.format("binaryFile").load(folder).select("path", "length", "content")
    )


def count_tokens(
    files: DataFrame,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 8 * MB,
    use_range_reads: bool = True,
) -> DataFrame:
    """Return ``(path, document, start, n_tokens, terminated)`` for each document in the ``read_token_files`` output.

    ``document`` is a zero-based index within each file, ``start`` is a token offset, and ``n_tokens``
    includes the end id, so an empty document has 1. Tokens after a file's last end id form a final
    document with ``terminated`` false; trailing bytes shorter than one id are ignored. Empty files and rows
    with a null path or length produce no documents. Duplicate files count once, and extra columns are ignored.

    Each task reads only the byte ranges of its blocks, using the session's storage settings, so there is no
    file size limit. If only Spark can access a file, or ``use_range_reads`` is false, the ``content`` column
    is split into blocks instead; Spark then loads the whole file into memory and rejects files over 2 GB.
    """
    spark = files.sparkSession
    bytes_per_token = np.dtype(id_type).itemsize
    files = files.toDF(
        *[
            name if name in ("path", "length", "content") else "_"
            for name in files.columns
        ]
    ).drop("_")
    files = files.withColumns(
        {
            "root": regexp_extract("path", ROOT_PATTERN, 0),
            "n_tokens": expr(f"length DIV {bytes_per_token}"),
        }
    )
    files = files.filter("path IS NOT NULL AND n_tokens > 0")
    block_starts = explode(sequence(lit(0), col("n_tokens") - 1, lit(block_tokens)))

    def scan_block(path: str, start: int, n_tokens: int, data: bytes) -> pa.RecordBatch:
        end = min(start + block_tokens, n_tokens)
        doc_ends = (
            np.flatnonzero(np.frombuffer(data, id_type, end - start) == end_id)
            + start
            + 1
        )
        row = [
            [path],
            [start],
            [end == n_tokens],
            [end],
            pa.array([doc_ends], pa.list_(pa.int64())),
        ]
        return pa.record_batch(
            row, names=["path", "block_start", "is_last", "block_end", "ends"]
        )

    # Safe to collect: there is one root per file system or bucket, regardless of the number of files.
    blocks_per_root = dict(
        files.groupBy("root").agg(F.sum(ceil(col("n_tokens") / block_tokens))).collect()
    )
    fs_specs = {
        root: spec
        for root in blocks_per_root
        if use_range_reads
        and (spec := resolve_filesystem(root, HadoopFileSystem(spark).setting))
    }
    is_range_readable = col("root").isin(list(fs_specs))
    file_sizes = (
        files.filter(is_range_readable)
        .groupBy("root", "path")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    n_tasks = choose_task_count(
        sum(blocks_per_root[root] for root in fs_specs),
        spark.sparkContext.defaultParallelism,
    )
    blocks = file_sizes.withColumn("block_start", block_starts).repartition(
        n_tasks, "path", "block_start"
    )
    block_scans = _scan_with_range_reads(
        blocks, fs_specs, bytes_per_token, block_tokens, scan_block
    )
    if len(fs_specs) < len(blocks_per_root):
        require_columns(files, ["content"])
        blocks = files.filter(~is_range_readable).withColumn(
            "block_start", block_starts
        )
        block_scans = block_scans.union(
            _scan_file_contents(blocks, bytes_per_token, block_tokens, scan_block)
        )
    return _merge_block_scans(materialize(block_scans, "separators"))


def choose_task_count(n_blocks: int, cores: int) -> int:
    """Return one task per ``_BLOCKS_PER_TASK`` blocks, but at least one per core if there are enough blocks."""
    return max(1, min(n_blocks, cores), n_blocks // _BLOCKS_PER_TASK)


def _scan_with_range_reads(
    blocks: DataFrame,
    fs_specs: dict[str, FileSystemSpec],
    bytes_per_token: int,
    block_tokens: int,
    scan_block: BlockScanner,
) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = {root: spec.connect() for root, spec in fs_specs.items()}
        for batch in batches:
            for root, path, start, n_tokens in zip(*batch.to_pydict().values()):
                with filesystems[root].open_input_file(
                    fs_specs[root].prefix + path.removeprefix(root)
                ) as file:
                    data = file.read_at(
                        min(block_tokens, n_tokens - start) * bytes_per_token,
                        start * bytes_per_token,
                    )
                yield scan_block(path, start, n_tokens, data)

    return blocks.select("root", *_BLOCK_COLUMNS).mapInArrow(
        scan_partition, _SCAN_SCHEMA
    )


def _scan_file_contents(
    blocks: DataFrame, bytes_per_token: int, block_tokens: int, scan_block: BlockScanner
) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(scan_block, *batch.to_pydict().values())

    data = substring(
        "content",
        (col("block_start") * bytes_per_token + 1).cast("int"),
        lit(block_tokens * bytes_per_token),
    )
    return (
        blocks.select(*_BLOCK_COLUMNS, data.alias("data"))
        .dropna()
        .mapInArrow(scan_partition, _SCAN_SCHEMA)
        .distinct()
    )


def _merge_block_scans(block_scans: DataFrame) -> DataFrame:
    """Build one row per document. The prefix scan reads only two values per block, so the separators stay distributed."""
    summaries = block_scans.select(
        "path",
        "block_start",
        size("ends").alias("found"),
        array_max("ends").alias("last"),
    )
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = summaries.select(
        "path",
        "block_start",
        coalesce(F.sum("found").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_blocks), lit(0)).alias("open_since"),
    )
    # Tokens after a block's last separator form their own document only in the last block of a file.
    bounds = arrays_zip(
        array_prepend("ends", col("open_since")).alias("start"),
        array_append("ends", when(col("is_last"), col("block_end"))).alias("end"),
    )
    blocks = block_scans.join(block_offsets, ["path", "block_start"])
    blocks = blocks.select(
        "path", "documents_before", size("ends").alias("found"), bounds.alias("bounds")
    )
    documents = blocks.select(
        "path", "documents_before", "found", posexplode("bounds").alias("place", "own")
    )
    return documents.filter("own.end > own.start").select(
        "path",
        (col("documents_before") + col("place")).alias("document"),
        col("own.start").alias("start"),
        (col("own.end") - col("own.start")).alias("n_tokens"),
        (col("place") < col("found")).alias("terminated"),
    )
