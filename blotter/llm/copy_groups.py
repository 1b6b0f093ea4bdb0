"""Group exact and near-duplicate texts so that document counts can treat each group as one document.

Uses only built-in Spark functions. A text's MinHash sketch is the minimum hash of its five-word shingles
in each of 64 bins (Li et al., "One Permutation Hashing", 2012). Each hash has an origin: the lowest
``doc_id`` whose sketch contains it. Duplicates of an article resolve to the same origin regardless of
how many there are, so no pairwise comparison is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    get,
    greatest,
    isnotnull,
    lit,
    nullif,
    pmod,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from blotter.llm.corpus import collapse_whitespace
from blotter.operators.frames import join_skewed_aggregate
from blotter.scratch import Workspace

_SHINGLE_WORDS, _BINS = 5, 64


def group_near_duplicates(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each ``(doc_id, text)`` row to a near-duplicate group and return ``(doc_id, group)``.

    If more than half of a text's sketch originates in earlier texts, its group is the most frequent of
    those origins, with ties broken by highest id. Otherwise it forms its own group. The threshold is low
    enough that a near-duplicate with similarity 0.8 is missed with probability below one in a million.
    """
    sketches = workspace.store(_compute_sketches(texts))
    origins = (
        sketches.groupBy("hash")
        .agg(F.min("doc_id").alias("origin"), count("*").alias("n"))
        .filter("n > 1")
    )
    with_origins = join_skewed_aggregate(
        sketches, workspace.store(origins.drop("n")), ["hash"], "left"
    )
    origin_counts = with_origins.groupBy(
        "doc_id", nullif("origin", "doc_id").alias("origin")
    ).count()

    has_earlier_origin = isnotnull("origin")
    is_duplicate = 2 * F.sum(when(has_earlier_origin, col("count"))) > F.sum("count")
    top_origin = F.max(when(has_earlier_origin, struct("count", "origin")))["origin"]
    return origin_counts.groupBy("doc_id").agg(
        when(is_duplicate, top_origin).otherwise(col("doc_id")).alias("group")
    )


def _compute_sketches(texts: DataFrame) -> DataFrame:
    """Return each text's sketch as ``(doc_id, hash)`` rows. A text shorter than a shingle counts as one shingle."""
    tokenized = texts.select(
        "doc_id",
        split(trim(collapse_whitespace(col("text"), "\t\n\v\f\r")), " ").alias("words"),
    )
    starts = sequence(lit(0), greatest(size("words") - _SHINGLE_WORDS, lit(0)))
    shingle_hash = xxhash64(
        *[get("words", col("start") + offset) for offset in range(_SHINGLE_WORDS)]
    )
    hashes = tokenized.select("*", explode_outer(starts).alias("start")).select(
        "doc_id", shingle_hash.alias("hash")
    )
    min_hashes = hashes.groupBy("doc_id", pmod("hash", lit(_BINS))).agg(
        F.min("hash").alias("hash")
    )
    return min_hashes.select("doc_id", "hash")
