"""Tests for line template removal, using synthetic cases and a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from blotter.llm import queries
from blotter.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_templates,
)
from blotter.scratch import materialize
from tests.llm.samples import (
    ODD_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    plan_uses_python,
    random_text,
    split_words,
    load_texts,
)


def make_boilerplate_corpus() -> dict[int, str | None]:
    rng = random.Random(2)
    texts = {
        doc_id: "\n".join(
            [
                f"Posted by {random_text(rng, 1)}{'x' * doc_id} on {doc_id}/3/2020",
                random_text(rng, 12),
                "",
                " Share  this page" if doc_id < 5 else "Share this page",
                "Seen by nine only" if doc_id < 9 else random_text(rng, 6),
                f"The start {random_text(rng, 4)}",
            ]
        )
        for doc_id in range(10)
    }
    return (
        texts
        | dict.fromkeys(range(20, 40), random_text(rng, 30))
        | {50: "Share this page\nShare this page"}
    )


def test_drops_only_recurring_template_lines(spark):
    texts = make_boilerplate_corpus() | dict(enumerate(ODD_TEXTS, start=100))
    cleaned_df = drop_template_lines(create_docs_df(spark, texts))
    for doc_id, row in collect_by_doc_id(cleaned_df).items():
        expected_removed = [0, 3] if doc_id < 10 else [0, 1] if doc_id == 50 else []
        lines = [
            line
            for i, line in enumerate((texts[doc_id] or "").split("\n"))
            if i not in expected_removed
        ]
        assert (row["removed_lines"], row["text"]) == (
            expected_removed,
            "\n".join(lines),
        )
    assert not plan_uses_python(cleaned_df)


def test_replaces_variable_fields_with_wildcards(spark):
    templates_df = find_recurring_templates(
        create_docs_df(spark, make_boilerplate_corpus()), TemplateTree(min_documents=9)
    )
    assert dict(templates_df.collect()) == {
        "Posted by <*> on <*>": 10,
        "Share this page": 11,
        "Seen by nine only": 9,
    }


def make_bylines(count: int, suffix: str) -> list[str]:
    """Generate synthetic, digit-free bylines, each naming one of 1,000 authors and one of 100 sections."""
    rng = random.Random(suffix)
    names = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    return [
        f"Posted by {rng.choice(names)} in {rng.choice(names[:100])} {suffix}"
        for _ in range(count)
    ]


def prepend_random_text(lines: list[str]) -> dict[int, str]:
    rng = random.Random(5)
    return {
        doc_id: f"{random_text(rng, 12)}\n{line}" for doc_id, line in enumerate(lines)
    }


@pytest.mark.parametrize("n_docs", [500, 20_000])
def test_detects_two_field_template_at_any_corpus_size(spark, n_docs):
    texts = prepend_random_text(make_bylines(n_docs, "and open for comments"))
    rows = collect_by_doc_id(drop_template_lines(create_docs_df(spark, texts)))
    assert Counter(tuple(row["removed_lines"]) for row in rows.values()) == {
        (1,): n_docs
    }
    assert all(
        rows[doc_id]["text"] == text.split("\n")[0] for doc_id, text in texts.items()
    )
    templates_df = find_recurring_templates(create_docs_df(spark, texts))
    assert dict(templates_df.collect()) == {
        "Posted by <*> in <*> and open for comments": n_docs
    }


def test_detects_rare_template_sharing_fields_with_common_template(spark):
    common = make_bylines(20_000, "and open for comments")
    rare = make_bylines(10, "but closed to replies")
    below_threshold = make_bylines(9, "then moved without notice")
    rows = collect_by_doc_id(
        drop_template_lines(
            create_docs_df(spark, prepend_random_text(below_threshold + rare + common))
        )
    )
    assert [
        doc_id for doc_id in sorted(rows) if rows[doc_id]["removed_lines"] != [1]
    ] == list(range(9))
    assert not any(rows[doc_id]["removed_lines"] for doc_id in range(9))


def test_detects_template_among_prose_with_same_prefix(spark):
    rng = random.Random(6)
    prose_lines = [f"Posted by {random_text(rng, 7)}" for _ in range(20_000)]
    lines = [
        f"Posted by {random_text(rng, 1)} in {random_text(rng, 1)} and open for comments"
        for _ in range(400)
    ]
    rows = collect_by_doc_id(
        drop_template_lines(
            create_docs_df(spark, prepend_random_text(lines + prose_lines))
        )
    )
    removed = {
        doc_id: row["removed_lines"]
        for doc_id, row in rows.items()
        if row["removed_lines"]
    }
    assert removed == dict.fromkeys(range(400), [1])


def removed_lines(spark, texts: dict[int, str]) -> dict[int, list[int]]:
    return {
        doc_id: row["removed_lines"]
        for doc_id, row in collect_by_doc_id(
            drop_template_lines(create_docs_df(spark, texts))
        ).items()
    }


def test_keeps_lines_sharing_only_masked_tokens_and_drops_short_byline(spark):
    rng = random.Random(7)

    def random_ideographs(count: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(count))

    def random_numbers(separator: str) -> str:
        return separator.join(str(rng.randrange(10**4)) for _ in range(4))

    # Synthetic data. Only the last three lines are boilerplate.
    line_factories = [
        lambda: f"{random_ideographs(4)}2020{random_ideographs(3)}",
        lambda: f"Note that {random_ideographs(30)}7{random_ideographs(30)}",
        lambda: f"Note that {random_ideographs(60)}",
        lambda: random_numbers(" "),
        lambda: f"| {random_numbers(' | ')} |",
        lambda: f"Total {random_numbers(' ')}",
        lambda: f"Posted by {random_text(rng, 2).replace(' ', '')}",
        lambda: "版权所有2024",
        lambda: f"Source: https://example.org/{random_text(rng, 20).replace(' ', '-')}",
    ]
    texts = {
        doc_id: "\n".join(make_line() for make_line in line_factories)
        for doc_id in range(200)
    }
    assert (
        removed_lines(spark, texts)
        == dict.fromkeys(texts, [6, 7, 8])
        == reference_removed_lines(texts)
    )


@pytest.mark.parametrize("edits", [1, 6])
def test_drops_boilerplate_but_keeps_body_of_near_duplicates(spark, edits):
    rng = random.Random(edits)
    article = "\n".join(random_text(rng, 25) for _ in range(12))
    bodies = [random_text(rng, 30) for _ in range(9)]
    for _ in range(2000):
        words = article.split(" ")
        for _ in range(edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [random_text(rng, 1)]
        bodies.append(" ".join(words))
    texts = {doc_id: f"Share this page\n{body}" for doc_id, body in enumerate(bodies)}
    assert removed_lines(spark, texts) == dict.fromkeys(texts, [0])


def test_pipeline_keeps_one_copy_of_duplicated_article_and_no_fragments(spark):
    rng, texts = random.Random(8), {}
    articles = {
        n_copies: "\n".join(random_text(rng, 25) for _ in range(12))
        for n_copies in (9, 10, 200)
    }
    for n_copies, article in articles.items():
        texts |= {
            1000 * n_copies + i: f"{article}\n{random_text(rng, 3)}"
            for i in range(n_copies)
        }
    docs = create_docs_df(spark, texts)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), "stage")
    assert dict(docs.collect()) == {
        1000 * n_copies: texts[1000 * n_copies] for n_copies in articles
    }


def plain_slots(line: str) -> list[tuple]:
    """Return ``(leaf, position, token)`` for each unmasked token in the line."""
    words = split_words(line)
    tokens = [
        "<*>" if "://" in word or set(word) & set("0123456789@") else word
        for word in words
    ]
    leaf = (len(tokens), *tokens[:2])
    has_few_words = 3 * sum(any(map(str.isalpha, token)) for token in tokens) < len(
        tokens
    )
    if has_few_words or any(
        len(word.encode()) > 64 and "://" not in word for word in words
    ):
        leaf, tokens = tuple(words), words
    return [(leaf, pos, token) for pos, token in enumerate(tokens) if token != "<*>"]


def reference_groups(texts: dict[int, str]) -> dict[int, int]:
    first_doc_by_hash, groups = {}, {}
    for doc_id in sorted(texts):
        words, sketch = split_words(texts[doc_id]), {}
        for start in range(max(1, len(words) - 4)):
            shingle_hash = 42
            for word in words[start : start + 5]:
                shingle_hash = xxh64_intdigest(word.encode(), shingle_hash)
            sketch[shingle_hash % 64] = min(
                shingle_hash - (shingle_hash >> 63 << 64),
                sketch.get(shingle_hash % 64, 2**63),
            )
        votes = Counter(
            first_doc_by_hash.setdefault(min_hash, doc_id)
            for min_hash in sketch.values()
        )
        is_near_duplicate = 2 * votes.pop(doc_id, 0) < len(sketch)
        groups[doc_id] = (
            max((count, source_id) for source_id, count in votes.items())[1]
            if is_near_duplicate
            else doc_id
        )
    return groups


def reference_removed_lines(texts: dict[int, str | None]) -> dict[int, list[int]]:
    first_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    parsed = {
        text: list(map(plain_slots, text.split("\n"))) for text in first_id_by_text
    }
    support = Counter(
        slot for lines in parsed.values() for line in lines for slot in line
    )
    cardinality = Counter(slot[:2] for slot, count in support.items() if count >= 10)

    def candidate_templates(line: list[tuple]) -> set[tuple]:
        frequent = [slot for slot in line if support[slot] >= 10]
        size = len(line)
        candidates = set()
        valid_sizes = [
            n
            for n in range(1, len(frequent) + 1)
            if n / size >= 0.7 or 2 <= n == size - 1
        ]
        for rank in (
            (lambda slot: -support[slot], lambda slot: cardinality[slot[:2]])
            if valid_sizes
            else ()
        ):
            cutoff = sorted(map(rank, frequent))[valid_sizes[0] - 1]
            candidates.add(tuple(slot for slot in frequent if rank(slot) <= cutoff))
        return candidates

    line_templates = {
        text: list(map(candidate_templates, lines)) for text, lines in parsed.items()
    }
    docs_by_template = defaultdict(set)
    for text, lines in line_templates.items():
        for template in set().union(*lines):
            docs_by_template[template].add(first_id_by_text[text])
    common = {
        template: doc_ids
        for template, doc_ids in docs_by_template.items()
        if len(doc_ids) >= 10
    }
    groups = reference_groups(
        {doc_id: texts[doc_id] for doc_ids in common.values() for doc_id in doc_ids}
    )
    recurring = {
        template
        for template, doc_ids in common.items()
        if len(set(map(groups.get, doc_ids))) >= 10
    }
    removed = {
        text: [i for i, templates in enumerate(lines) if templates & recurring]
        for text, lines in line_templates.items()
    }
    return {doc_id: removed[text or ""] for doc_id, text in texts.items()}


def test_line_dedup_query_matches_reference(spark, large_data_dir):
    expected = reference_removed_lines(load_texts(large_data_dir))
    assert (
        dict(
            queries.line_dedup(spark, large_data_dir)
            .select("doc_id", "removed_lines")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
