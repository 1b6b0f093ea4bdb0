"""Tests for quality metrics and filter rules against a pure-Python reference implementation."""

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import raise_error

from blotter.llm import queries
from blotter.llm.quality import RULES, Rule, order_rules_by_efficiency, judge_quality
from tests.llm.samples import (
    collect_by_doc_id,
    create_docs_df,
    plan_uses_python,
    make_texts_with_edge_cases,
    random_text,
    split_words,
    load_texts,
)


def reference_metrics(text: str) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(8)
            }
        ),
    }


def reference_passes_quality_filter(text: str) -> bool:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    metrics = reference_metrics(text)
    n_ellipsis_lines = sum(
        line.rstrip(" \t\r").endswith(("...", "…")) for line in lines
    )
    return (
        len(words) >= 20
        and 100 * metrics["n_repeat_words"] <= 30 * len(words)
        and 2 * len(words) <= metrics["word_chars"] <= 15 * len(words)
        and 4 * metrics["n_symbols"] <= len(words)
        and 2 * metrics["n_dup_lines"] <= len(lines)
        and 100 * sum(left == right for left, right in pairwise(words))
        <= 30 * len(words)
        and 100 * sum(not any(map(str.isalpha, word)) for word in words)
        <= 40 * len(words)
        and (n_ellipsis_lines <= 2 or 2 * n_ellipsis_lines <= len(lines))
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    texts = make_texts_with_edge_cases()
    rows = collect_by_doc_id(
        judge_quality(create_docs_df(spark, texts), report=queries.BASE_METRICS)
    )
    actual = {
        doc_id: {name: row[name] for name in queries.BASE_METRICS}
        for doc_id, row in rows.items()
    }
    assert actual == {
        doc_id: reference_metrics(text or "") for doc_id, text in texts.items()
    }
    assert all(
        rows[doc_id]["kept"] == reference_passes_quality_filter(text or "")
        for doc_id, text in texts.items()
    )


def test_quality_query_matches_reference(spark, data_dir):
    result_df = queries.quality_verdicts(spark, data_dir)
    rows = collect_by_doc_id(result_df)
    for doc_id, text in load_texts(data_dir).items():
        expected = reference_metrics(text or "")
        base_failed = (
            expected["n_words"] < 20
            or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
        )
        passes_filter = reference_passes_quality_filter(text or "")
        assert rows[doc_id] == {
            "doc_id": doc_id,
            **expected,
            "base_failed": base_failed,
            "kept": passes_filter,
        }
    assert sum(row["kept"] for row in rows.values()) > 0.8 * len(rows)
    assert not plan_uses_python(result_df)


def test_each_rule_rejects_matching_low_quality_text(spark):
    rng = random.Random(0)
    # Synthetic texts, keyed by the only rule each one fails.
    texts = {
        None: random_text(rng, 200),
        "too_short": random_text(rng, 19),
        "repeated_windows": f"{random_text(rng, 30)} " * 2,
        "odd_word_length": " ".join(
            random_text(rng, 9).replace(" ", "") for _ in range(30)
        ),
        "many_symbols": random_text(rng, 50).replace(" ", "## "),
        "duplicate_lines": "\n".join([random_text(rng, 60), *["again"] * 5]),
        "echoed_words": " ".join(f"{random_text(rng, 1)} " * 3 for _ in range(20)),
        "few_words_with_letters": " ".join(str(rng.random())[:6] for _ in range(50)),
        "trailing_ellipses": "\n".join(f"{random_text(rng, 9)}..." for _ in range(5)),
    }
    rows = collect_by_doc_id(
        judge_quality(create_docs_df(spark, dict(enumerate(texts.values()))))
    )
    assert [
        (rows[doc_id]["rejected_by"], rows[doc_id]["kept"]) for doc_id in sorted(rows)
    ] == [(name, not name) for name in texts]
    assert set(texts) - {None} == {rule.name for rule in RULES}


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "shadowed", "idle", "cheap", "lazy")]
    costs = {"dear": 10, "shadowed": 2, "idle": 1.5, "cheap": 1, "lazy": 3}
    failures = Counter({frozenset({"cheap", "shadowed"}): 30, frozenset({"dear"}): 100})
    ordered_rules = order_rules_by_efficiency(rules, costs, failures)
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "dear",
        "idle",
        "shadowed",
        "lazy",
    ]


def test_rule_evaluation_short_circuits_after_rejection(spark, monkeypatch):
    monkeypatch.setattr(
        "blotter.llm.quality.estimate_rules",
        lambda *_: ({"first": 1, "trap": 2}, Counter()),
    )
    raising_rule = Rule("trap", lambda m: raise_error(m.text).cast("boolean"))
    result_df = judge_quality(
        create_docs_df(spark, {1: "a"}),
        [raising_rule, Rule("first", lambda m: m["n_words"] < 5)],
    )
    assert result_df.first().rejected_by == "first"
