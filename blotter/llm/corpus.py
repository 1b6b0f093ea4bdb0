"""Normalized document input for the operators, and column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from blotter.operators.frames import get_first_row_per_key, require_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Corpus:
    """Normalized documents with an integer ``doc_id`` and a ``text``, plus their size statistics.

    - Null text is treated as an empty string. Text is never truncated.
    - Empty input produces an empty result with the usual schema.
    - Rows with a null id are dropped.
    - Rows are deduplicated by id, keeping the row whose text sorts first. Ties are broken by a
      hash of the other columns.
    - Other columns may have any name. ``rows`` stores them under positional aliases, and ``output``
      restores their names. A result column replaces an input column of the same name.

    Computing the size scans all texts. Callers that do not partition by size can pass ``sized=False``,
    in which case only the ids are read and ``n_bytes`` is 0.
    """

    def __init__(self, docs: DataFrame, sized: bool = True):
        require_columns(docs, ["doc_id", "text"])
        self.spark = docs.sparkSession
        aliases = [
            name if name in ("doc_id", "text") else f"_{index}"
            for index, name in enumerate(docs.columns)
        ]
        self._names = dict(zip(aliases, docs.columns))
        normalized_cols = {
            "doc_id": col("doc_id").cast("long"),
            "text": coalesce(col("text").cast("string"), lit("")),
        }
        rows = (
            docs.toDF(*aliases)
            .withColumns(normalized_cols)
            .filter("doc_id IS NOT NULL")
        )

        text_bytes = octet_length("text") if sized else lit(0)
        doc_stats = rows.groupBy("doc_id").agg(
            count("*").alias("rows"), F.max(text_bytes).alias("bytes")
        )
        self.n_docs, n_bytes, max_rows_per_id = doc_stats.agg(
            count("*"), F.sum("bytes"), F.max("rows")
        ).first()
        self.n_bytes = n_bytes or 0
        if self.n_docs and max_rows_per_id > 1:
            rows = get_first_row_per_key(
                rows, ["doc_id"], ["text", xxhash64(to_json(struct(*aliases)))]
            )
        self.rows = rows
        self.texts = rows.select("doc_id", "text")

    def shards(self, bytes_per_shard: int) -> int:
        """Return the number of shards for work whose memory use is proportional to the text size."""
        return max(
            get_shuffle_partitions(self.spark), -(-self.n_bytes // bytes_per_shard)
        )

    def output(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input column names and order on a DataFrame derived from ``rows``, and set the result columns."""
        replaced_names = {name.lower() for name in results} - {"text"}
        output_names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in replaced_names
        }
        output_names |= {name: name for name in results}
        # Rename after the select, or Spark could resolve a column inside a lambda to the result of the same name.
        return rows.select(
            *[results.get(alias, col(alias)) for alias in output_names]
        ).toDF(*output_names.values())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clamp_bucket_count(spark: SparkSession, requested: int) -> int:
    """Clamp the requested bucket count between the shuffle partition count and Spark's bucket limit."""
    return min(
        max(requested, get_shuffle_partitions(spark)),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def collapse_whitespace(text: Column, whitespace_chars: str) -> Column:
    """Collapse each run of spaces and ``whitespace_chars`` into a single space. Most texts skip the regex."""
    for char in whitespace_chars:
        text = replace(text, lit(char), lit(" "))
    return let(
        text,
        lambda value: when(
            value.contains("  "), regexp_replace(value, " {2,}", " ")
        ).otherwise(value),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions in the body read it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]
