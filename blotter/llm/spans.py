"""Helpers for merging, extracting and removing byte spans. A span is a zero-based, half-open ``(start, end)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from blotter.llm.corpus import Corpus, let

_SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc_id, start, end)`` rows into a sorted ``removed`` array per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs = flagged.withColumn(
        "run",
        count_if("opens").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    bounds = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return bounds.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )


def with_spans(corpus: Corpus, merged_spans: DataFrame) -> DataFrame:
    """Left join the ``removed`` spans onto the corpus rows, defaulting to an empty array."""
    joined = corpus.rows.join(merged_spans, "doc_id", "left")
    return joined.withColumn(
        "removed", coalesce("removed", array().cast(_SPAN_ARRAY_TYPE))
    )


def total_bytes(spans: Column) -> Column:
    """Return the total length of the spans in bytes."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring covered by each span."""
    return let(
        text.cast("binary"),
        lambda data: transform(
            spans, lambda span: _slice_bytes(data, span.start, span.end)
        ),
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the text as a string with the given byte spans removed. The spans must be sorted."""

    def concat_gaps(data: Column, doc_spans: Column) -> Column:
        starts = array_prepend(doc_spans["end"], 0)
        ends = array_append(doc_spans["start"], octet_length(data))
        return array_join(
            zip_with(starts, ends, lambda start, end: _slice_bytes(data, start, end)),
            "",
        )

    return let(
        spans,
        lambda doc_spans: let(
            text.cast("binary"), lambda data: concat_gaps(data, doc_spans)
        ),
    )


def align_to_utf8_boundaries(text: Column, spans: Column) -> Column:
    """Widen any span that would split a UTF-8 character."""

    def find_boundary(data: Column, offset: Column, step: int) -> Column:
        def is_continuation_byte(position: Column) -> Column:
            return substring(data, (position + 1).cast("int"), 1).between(
                b"\x80", b"\xbf"
            )

        candidates = [offset + step * distance for distance in range(3)]
        return coalesce(
            *[
                when(~is_continuation_byte(position), position)
                for position in candidates
            ],
            offset + step * 3
        )

    def widen(data: Column, span: Column) -> Column:
        return struct(
            find_boundary(data, span.start, -1).alias("start"),
            find_boundary(data, span.end, 1).alias("end"),
        )

    return let(
        text.cast("binary"),
        lambda data: transform(spans, lambda span: widen(data, span)),
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(
        data, (start + 1).cast("int"), greatest(end - start, lit(0)).cast("int")
    ).cast("string")
