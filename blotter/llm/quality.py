"""Document quality filtering as a short-circuiting rule cascade, using only built-in Spark functions.

A document is rejected if it fails any rule, so rule order affects only the cost of filtering.
Each rule is timed on a sample, and rules are ordered greedily by how many of the remaining sample
documents they reject per second. Evaluation stops at the first rule that rejects a document.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.llm.corpus import WORD_PATTERN, Corpus, let, words
from blotter.scratch import Workspace

MIN_WORDS = 20

_REPEAT_WINDOW = 8


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    starts = sequence(lit(1), size(tokens) - _REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(tokens, start, _REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    # Fast path: most texts have no duplicate n-grams, which distinct hashes confirm without a sort.
    n_distinct = size(
        array_distinct(transform(starts, lambda start: xxhash64(get_ngram(start))))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            array_join(get_ngram(start), " ").alias("words"), start.alias("start")
        ),
    )
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(
        (size(tokens) <= _REPEAT_WINDOW) | (n_distinct == size(starts)), 0
    ).otherwise(exact_count)


# Each metric takes the text and its words. Line metrics ignore blank lines.
METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, tokens: size(tokens),
    "word_chars": lambda text, tokens: length(array_join(tokens, "")),
    "n_symbols": lambda text, tokens: _count(text, r"[#*$%&|<>]"),
    "n_lines": lambda text, tokens: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, tokens: let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": lambda text, tokens: _count_repeated_words(tokens),
    "n_echo_words": lambda text, tokens: size(
        F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
    ),
    "n_letterless_words": lambda text, tokens: _count(
        text, r"(?<!\S)[^\s\p{L}]++(?!\S)"
    ),
    "n_ellipsis_lines": lambda text, tokens: _count(
        text, r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)"
    ),
}


@dataclass
class DocumentMetrics:
    """A document's metrics, keyed by name. Metrics not precomputed in ``known`` are computed on demand."""

    text: Column
    tokens: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Column:
        return (
            self.known[name]
            if name in self.known
            else METRICS[name](self.text, self.tokens).cast("long")
        )


class Rule(NamedTuple):
    name: str
    rejects: Callable[[DocumentMetrics], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < MIN_WORDS),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
# Based on Rae et al., "Scaling Language Models" (2021), relaxed to allow for non-English text.
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: let(
            m["word_chars"], lambda n: ~n.between(2 * m["n_words"], 15 * m["n_words"])
        ),
    ),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("echoed_words", lambda m: 100 * m["n_echo_words"] > 30 * m["n_words"]),
    Rule(
        "few_words_with_letters",
        lambda m: 100 * m["n_letterless_words"] > 40 * m["n_words"],
    ),
    Rule(
        "trailing_ellipses",
        lambda m: let(
            m["n_ellipsis_lines"], lambda n: (n > 2) & (100 * n > 50 * m["n_lines"])
        ),
    ),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Apply the quality rules, adding the metrics listed in ``report`` and the ``kept`` and ``rejected_by`` columns.

    ``rejected_by`` is the first failing rule in the order chosen by this run's timings; ``kept`` does not
    depend on that order. A null or empty text has no words and is rejected as too short. See ``Corpus``
    for how null ids, duplicate rows and extra columns are handled.
    """
    corpus = Corpus(docs)
    ordered_rules = order_rules_by_efficiency(
        rules, *estimate_rules(corpus, rules, sample_size)
    )

    def evaluate_document(tokens: Column) -> Column:
        def apply_rules(precomputed: Column) -> Column:
            metrics = DocumentMetrics(
                col("text"),
                tokens,
                {name: precomputed[i] for i, name in enumerate(report)},
            )
            failures = [
                when(rule.rejects(metrics), rule.name) for rule in ordered_rules
            ]
            return struct(
                precomputed.alias("known"),
                coalesce(*failures, lit(None).cast("string")).alias("rule"),
            )

        return let(
            array(*[DocumentMetrics(col("text"), tokens)[name] for name in report]),
            apply_rules,
        )

    # Wrap the expression in a generator so it is evaluated once; predicate pushdown would otherwise copy it into filters.
    evaluated = corpus.rows.select(
        "*", inline(array(let(words("text"), evaluate_document)))
    )
    metric_columns = {name: col("known")[i] for i, name in enumerate(report)}
    return corpus.output(
        evaluated, **metric_columns, kept=col("rule").isNull(), rejected_by=col("rule")
    )


def estimate_rules(
    corpus: Corpus, rules: Sequence[Rule], sample_size: int
) -> tuple[dict[str, float], Counter]:
    """Profile the rules on about ``sample_size`` documents, returning seconds per rule and counts per set of failed rules."""
    sample_modulus = max(1, corpus.n_docs // sample_size)
    sample = corpus.texts.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    with Workspace(corpus.spark, "rule-sample") as workspace:
        sample = workspace.store(
            sample.select("doc_id", "text", words("text").alias("tokens")).hint(
                "rebalance"
            )
        )

        def profile_rule(
            predicate: Callable[[DocumentMetrics], Column],
        ) -> tuple[float, set[int]]:
            rejected_df = sample.filter(
                predicate(DocumentMetrics(col("text"), col("tokens")))
            ).select("doc_id")
            start_time = time.perf_counter()
            ids = {row.doc_id for row in rejected_df.collect()}
            return time.perf_counter() - start_time, ids

        profiles = {rule.name: profile_rule(rule.rejects) for rule in rules}
    # Every timing includes job startup and the sample scan, which account for most of the fastest rule's time.
    overhead = 0.9 * min((seconds for seconds, _ in profiles.values()), default=0)
    rejected_ids = set().union(*(ids for _, ids in profiles.values()))
    failure_counts = Counter(
        frozenset(name for name, (_, ids) in profiles.items() if doc_id in ids)
        for doc_id in rejected_ids
    )
    return {
        name: seconds - overhead for name, (seconds, _) in profiles.items()
    }, failure_counts


def order_rules_by_efficiency(
    rules: Sequence[Rule], costs: Mapping[str, float], failure_counts: Counter
) -> list[Rule]:
    """Order rules greedily by additional rejections per unit cost, breaking ties by lowest cost."""
    remaining, ordered = list(rules), []

    def score_rule(rule: Rule) -> tuple[float, float]:
        selected_names = {selected.name for selected in ordered}
        n_rejected = sum(
            count
            for names, count in failure_counts.items()
            if rule.name in names and not names & selected_names
        )
        return n_rejected / costs[rule.name], -costs[rule.name]

    while remaining:
        ordered.append(max(remaining, key=score_rule))
        remaining.remove(ordered[-1])
    return ordered
