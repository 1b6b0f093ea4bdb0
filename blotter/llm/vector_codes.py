"""Product quantization (Jégou et al., 2011) in exact integer arithmetic, using one byte per subvector.

1. Components are converted to fixed-point integers, and each vector is split into equal-width subvectors.
2. Spark counts and sorts the distinct subvectors at each position, so each task holds a range of one
   lexicographic trie. Even a subvector shared by a third of the vectors is just one heavily weighted leaf.
3. Each k-means iteration traverses those tries and assigns every leaf to its nearest centroid. Only
   the weighted sums per centroid are shuffled and collected.
4. Vectors are encoded without a shuffle, using a trie of the distinct subvectors in each batch.

Integer sums are exact, so results do not depend on row order or partitioning.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from blotter.llm.blocks import buffers_to_binary, binary_to_buffers
from blotter.llm.part_trie import PartTrie
from blotter.llm.vectors import matrix_to_lists, lists_to_matrix, select_finite_vectors
from blotter.operators.frames import join_skewed_aggregate
from blotter.scratch import Workspace, materialize
from blotter.sources.files import HadoopFileSystem

_MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) by subvector, centroid and component. ``x`` is stored as ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components in order, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a single JSON file, which is required to decode stored codes."""
        payload = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        HadoopFileSystem(spark).write_note(path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load codebooks written by ``save``. Raises ``FileNotFoundError`` if the file is missing or truncated."""
        payload = HadoopFileSystem(spark).read_note(path)
        if payload is None:
            raise FileNotFoundError(f"No codebooks have been saved at {path}")
        return cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new vectors like ``compress_vectors``, but without retraining, so existing codes stay compatible.

        Shorter vectors are zero-padded. Raises ``ValueError`` if a vector is longer than the codebooks
        support or too large for exact distances, or if there are vectors but the codebooks are empty.
        """
        n_parts, n_entries, width = self.entries.shape
        with Workspace(vectors.sparkSession, "further-vectors") as workspace:
            valid_df = workspace.store(select_finite_vectors(vectors, "label"))
            if _subvector_width(valid_df, n_parts, self.scale) > width:
                raise ValueError(
                    f"These codebooks are for vectors of at most {n_parts * width} components."
                )
            if not n_entries and not valid_df.isEmpty():
                raise ValueError("These codebooks were trained on no vectors.")
            fixed_point_df = valid_df.withColumn(
                "vector", _to_fixed_point(n_parts * width, self.scale)
            )
            return materialize(
                _encode_vectors(fixed_point_df, self.entries), "vector-codes"
            )

    def decode(self, codes: DataFrame) -> DataFrame:
        """Reconstruct ``(vec_id, embedding)`` from each ``code``, dropping rows with a null code."""
        centroids, scale = self.entries, self.scale

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                data, offsets = binary_to_buffers(batch["code"])
                subvectors = centroids[
                    np.arange(len(centroids)),
                    data[offsets[0] : offsets[-1]].reshape(len(batch), -1),
                ]
                # Values were rounded down, so dequantize each to the midpoint of its interval.
                vectors = matrix_to_lists(
                    (subvectors.reshape(len(batch), -1) + 0.5) / scale
                )
                yield pa.record_batch(
                    [batch["vec_id"], vectors], names=["vec_id", "embedding"]
                )

        valid_df = codes.select(col("vec_id").cast("long"), "code").filter(
            "code IS NOT NULL"
        )
        return valid_df.mapInArrow(
            decode_batches, "vec_id long, embedding array<double>"
        )


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all vectors and return a materialized ``(vec_id, label, code, error)`` table with them.

    ``code`` holds the index of each subvector's nearest centroid (the lowest on ties), and ``error`` the
    sum of the squared distances. Centroids are initialized from the vectors with the ``n_entries`` lowest
    ids, or from all vectors if there are fewer. Each iteration moves a centroid to the mean of its
    subvectors, rounded down; centroids of empty clusters are unchanged.

    Rows are dropped if the id or ``embedding`` is null, or the embedding has a null or non-finite value.
    Duplicate ids are resolved by keeping the lowest vector and label. Vectors are zero-padded to the
    maximum length, rounded up to a multiple of ``n_parts``. ``label`` may be null or missing, and other
    columns are ignored. Empty input yields no rows and empty codebooks. Raises ``ValueError`` if
    components are large enough for the sums to overflow 64 bits.
    """
    if n_parts < 1 or not 0 < n_entries <= _MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"There must be at least one part, and from 1 to {_MAX_CODEBOOK_SIZE} entries."
        )
    with Workspace(vectors.sparkSession, "vector-parts") as workspace:
        valid_df = workspace.store(select_finite_vectors(vectors, "label"))
        width = _subvector_width(valid_df, n_parts, scale)
        fixed_point_df = valid_df.withColumn(
            "vector", _to_fixed_point(n_parts * width, scale)
        )
        seeds = [
            row.vector
            for row in fixed_point_df.orderBy("vec_id").select("vector").take(n_entries)
        ]
        centroids = (
            np.array(seeds, np.int64).reshape(-1, n_parts, width).transpose(1, 0, 2)
        )
        if seeds and rounds:
            subvectors_df = workspace.store(
                distinct_subvectors(fixed_point_df, n_parts, width)
            )
            for _ in range(rounds):
                centroids = _update_centroids(centroids, subvectors_df)
        return materialize(
            _encode_vectors(fixed_point_df, centroids), "vector-codes"
        ), Codebooks(centroids, scale)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` per label. Null labels form a single group."""
    # Wrapping the join key in a struct makes a plain equi-join null-safe.
    keyed_df = codes.withColumn("label_key", struct("label"))
    totals_df = keyed_df.groupBy("label_key").agg(F.sum("error").alias("label_error"))
    return join_skewed_aggregate(keyed_df, totals_df, ["label_key"]).drop("label_key")


def distinct_subvectors(
    fixed_point_df: DataFrame, n_parts: int, width: int
) -> DataFrame:
    """Count the distinct subvectors of the integer ``vector`` column, as sorted ``(position, part, weight)`` rows."""
    subvectors = array(
        *[F.slice("vector", position * width + 1, width) for position in range(n_parts)]
    )
    exploded_df = fixed_point_df.select(
        posexplode(subvectors).alias("position", "part")
    )
    return (
        exploded_df.groupBy("position", "part")
        .agg(F.count("*").alias("weight"))
        .orderBy("position", "part")
    )


def _subvector_width(valid_df: DataFrame, n_parts: int, scale: int) -> int:
    magnitude = greatest(array_max("vector"), -array_min("vector"))
    count, max_length, max_magnitude = valid_df.agg(
        F.count("*"), F.max(size("vector")), F.max(magnitude)
    ).first()
    width = max(1, math.ceil((max_length or 0) / n_parts))
    bound = (max_magnitude or 0.0) * scale + 1
    if max(count, 4 * bound * n_parts * width) * bound >= 2**63:
        raise ValueError(
            f"A component of {max_magnitude} is too large for exact sums at a scale of {scale}."
        )
    return width


def _to_fixed_point(length: int, scale: int) -> Column:
    scaled = transform("vector", lambda value: floor(value.cast("double") * scale))
    return concat(scaled, array_repeat(lit(0).cast("long"), length - size("vector")))


def _update_centroids(centroids: np.ndarray, subvectors_df: DataFrame) -> np.ndarray:
    """Run one k-means iteration. Collects one row per non-empty cluster, regardless of the number of vectors."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(centroids.shape[:2], np.int64)
        sums = np.zeros_like(centroids)
        for batch in filter(len, batches):
            positions = batch["position"].to_numpy()
            weights = batch["weight"].to_numpy()
            subvectors = lists_to_matrix(batch["part"])
            for position in np.unique(positions):
                mask = positions == position
                batch_counts, batch_sums = PartTrie.of(subvectors[mask]).weighted_sums(
                    centroids[position], weights[mask]
                )
                counts[position] += batch_counts
                sums[position] += batch_sums
        non_empty = np.nonzero(counts)
        yield pa.record_batch(
            [*non_empty, counts[non_empty], matrix_to_lists(sums[non_empty])],
            names=["position", "entry", "n", "sums"],
        )

    partial_sums_df = subvectors_df.mapInArrow(
        compute_partial_sums, "position long, entry long, n long, sums array<long>"
    )
    totals = array(*[F.sum(col("sums")[i]) for i in range(centroids.shape[2])])
    updated_centroids = centroids.copy()
    for position, centroid_idx, count, sums in (
        partial_sums_df.groupBy("position", "entry").agg(F.sum("n"), totals).collect()
    ):
        updated_centroids[position, centroid_idx] = np.array(sums) // count
    return updated_centroids


def _encode_vectors(fixed_point_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    n_parts = len(centroids)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            subvectors = lists_to_matrix(batch["vector"]).reshape(
                len(batch), n_parts, -1
            )
            codes = np.empty((len(batch), n_parts), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            for position, codebook in enumerate(centroids):
                trie = PartTrie.of(subvectors[:, position])
                nearest, distances = trie.nearest(codebook)
                codes[:, position] = nearest[trie.leaf_of]
                errors += distances[trie.leaf_of]
            packed = buffers_to_binary(
                codes.ravel(), np.arange(len(batch) + 1) * n_parts
            )
            yield batch.drop_columns("vector").append_column(
                "code", packed
            ).append_column("error", pa.array(errors))

    return fixed_point_df.mapInArrow(
        encode_batches,
        f"{fixed_point_df.drop('vector').schema.toDDL()}, code binary, error long",
    )
