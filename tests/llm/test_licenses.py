"""Tests for license scanning, using standard notices and a brute-force containment reference."""

import random
from collections import defaultdict

import pytest
import regex

from blotter.llm import licenses, queries
from blotter.llm.license_templates import TEMPLATES, read_templates
from blotter.llm.licenses import required_band_count, scan_licenses
from tests.llm.samples import (
    ODD_TEXTS,
    collect_by_doc_id,
    create_docs_df,
    random_text,
    load_texts,
)

FULL_LICENSE_TEXTS = {name: text for name, text in TEMPLATES if len(text) > 600}
GPL_HEADER_TEMPLATE = """/* This program is free software; you can redistribute it and/or modify it under the terms of the
 * GNU {0} as published by the Free Software Foundation; either version {1} of the License, or (at your option)
 * any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
 * without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}
 * for more details. You should have received a copy of the GNU {0} along with this program. */"""
GPL_2, GPL_3 = (
    GPL_HEADER_TEMPLATE.format("General Public License", version) for version in "23"
)
EXPECTED_LICENSES_BY_NOTICE = {
    GPL_2: ["GPL-2.0"],
    GPL_3: ["GPL-3.0"],
    GPL_2.partition("; either")[0]: ["GPL"],
    f"{GPL_3}\n{GPL_2}": ["GPL-2.0", "GPL-3.0"],
    GPL_HEADER_TEMPLATE.format("Lesser General Public License", "2.1"): ["LGPL-2.1"],
    GPL_HEADER_TEMPLATE.format("Lesser General Public License", "3"): ["LGPL-3.0"],
    GPL_HEADER_TEMPLATE.format("Affero General Public License", "3"): ["AGPL-3.0"],
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "// SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
        "CC-BY-NC-SA-4.0"
    ],
    "Licensed under CC\u00a0BY\u2011NC\u2011SA\u20094.0": ["CC-BY-NC-SA-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["CC-BY-SA-3.0"],
    "“All rights reserved”": ["All-Rights-Reserved"],
    "😀All rights reserved。": ["All-Rights-Reserved"],
    "éAll rights reserved": [],
    # The copyright holder is fictional.
    "Copyright 2020 Ana Example. "
    + FULL_LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Ana Example Ltd"
    ): ["BSD-3-Clause"],
    FULL_LICENSE_TEXTS["GPL-3.0"][:-3000]: ["GPL-3.0"],
    FULL_LICENSE_TEXTS["GPL-3.0"].partition("END OF TERMS")[0]: ["GPL-3.0"],
    FULL_LICENSE_TEXTS["AGPL-3.0"].partition("END OF TERMS")[0]: ["AGPL-3.0"],
    FULL_LICENSE_TEXTS["GPL-3.0"].partition("The precise terms")[2]: ["GPL-3.0"],
    FULL_LICENSE_TEXTS["AGPL-3.0"].partition("The precise terms")[2]: ["AGPL-3.0"],
    FULL_LICENSE_TEXTS["GPL-3.0"]
    + FULL_LICENSE_TEXTS["AGPL-3.0"]: ["AGPL-3.0", "GPL-3.0"],
    FULL_LICENSE_TEXTS["MIT"] + FULL_LICENSE_TEXTS["Apache-2.0"]: ["Apache-2.0", "MIT"],
}


def reference_words(text: str) -> list[regex.Match]:
    return list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text))


def reference_shingles(words: list[regex.Match], size: int) -> list[tuple]:
    lowered = [word[0].encode().lower() for word in words]
    return [tuple(lowered[i : i + size]) for i in range(len(words) - size + 1)]


def reference_matches(texts: dict[int, str | None]) -> dict[int, list[dict]]:
    """Find license matches without hashing, by computing each template's containment at every candidate offset."""
    templates_by_shingle = defaultdict(list)
    for name, text in TEMPLATES:
        shingles = reference_shingles(
            reference_words(text), min(5, len(reference_words(text)))
        )
        for shingle in (distinct := set(shingles)):
            templates_by_shingle[shingle].append((name, distinct, len(shingles)))
    sizes = set(map(len, templates_by_shingle))

    def find_matches(text: str) -> list[dict]:
        words = reference_words(text)
        candidates = []
        covered = set()
        best = {}
        for size in sizes:
            shingles = reference_shingles(words, size)
            for first, shingle in enumerate(shingles):
                for name, template_shingles, length in templates_by_shingle.get(
                    shingle, ()
                ):
                    window = shingles[first : first + length]
                    if 5 * (
                        overlap := len(template_shingles.intersection(window))
                    ) >= 4 * len(template_shingles):
                        end = (
                            first
                            + max(
                                i
                                for i, other in enumerate(window)
                                if other in template_shingles
                            )
                            + size
                        )
                        candidates.append(
                            (
                                len(template_shingles) - 2 * overlap - size,
                                first,
                                name,
                                end,
                                overlap / len(template_shingles),
                            )
                        )
        for _, first, name, end, containment in sorted(candidates):
            if covered.isdisjoint(range(first, end)):
                covered.update(range(first, end))
                start, stop = (
                    len(text[:offset].encode())
                    for offset in (words[first].start(), words[end - 1].end())
                )
                best.setdefault(
                    name,
                    {
                        "license": name,
                        "containment": containment,
                        "start": start,
                        "end": stop,
                    },
                )
        return [best[name] for name in sorted(best)]

    return {doc_id: find_matches(text or "") for doc_id, text in texts.items()}


def collect_column_by_doc_id(df, column: str) -> dict:
    return {doc_id: row[column] for doc_id, row in collect_by_doc_id(df).items()}


def test_detects_expected_licenses_for_each_notice(spark):
    actual = collect_column_by_doc_id(
        scan_licenses(
            create_docs_df(spark, dict(enumerate(EXPECTED_LICENSES_BY_NOTICE)))
        ),
        "licenses",
    )
    assert actual == dict(enumerate(EXPECTED_LICENSES_BY_NOTICE.values()))


def test_detects_every_template_at_any_offset_without_false_positives(spark):
    rng, texts, expected = random.Random(4), {}, {}
    for name, template in TEMPLATES:
        for n_prefix_words in (0, 1, 2, 3, 7, 29, 64, 131):
            prefix, (first, *_, last) = (
                f"{random_text(rng, n_prefix_words)} ",
                reference_words(template),
            )
            reformatted = (
                template[first.start() : last.end()].upper().replace(" ", "\n * ")
            )
            start = len(prefix.encode())
            end = len((prefix + reformatted).encode())
            expected[len(texts)] = [
                {"license": name, "containment": 1.0, "start": start, "end": end}
            ]
            texts[len(texts)] = (
                f"{prefix}{reformatted} {random_text(rng, n_prefix_words % 5)}"
            )
    assert (
        collect_column_by_doc_id(scan_licenses(create_docs_df(spark, texts)), "matches")
        == expected
    )


def test_edited_and_concatenated_notices_match_reference_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(licenses, "_BLOCK_BYTES", 2000)
    rng = random.Random(6)
    short_templates = [text for _, text in TEMPLATES if len(text) < 2000]

    def apply_random_edit(text: str) -> str:
        words = text.split()
        pos = rng.randrange(len(text.split()))
        words[pos : pos + rng.randrange(3)] = [random_text(rng, rng.randrange(3))]
        return " ".join(words)

    def concat_notices(count: int) -> str:
        return " ".join(
            map(
                apply_random_edit,
                rng.choices(short_templates, list(map(len, short_templates)), k=count),
            )
        )

    texts = {doc_id: concat_notices(rng.randint(1, 5)) for doc_id in range(150)} | {
        -1: concat_notices(60)
    }
    assert collect_column_by_doc_id(
        scan_licenses(create_docs_df(spark, texts)), "matches"
    ) == reference_matches(texts)


def test_only_texts_meeting_containment_threshold_match(spark, tmp_path):
    words = random_text(random.Random(5), 54).split()
    (tmp_path / "Own.txt").write_text(" ".join(words), "utf-8")
    texts = {
        1: " ".join(words[:44]),
        2: " ".join(words[:43]),
        3: " ".join(words[::-1]),
        4: "all rights",
        5: "reserved",
    }
    texts |= dict(enumerate(ODD_TEXTS, start=10))
    rows = collect_by_doc_id(
        scan_licenses(
            create_docs_df(spark, texts).coalesce(1),
            [*read_templates(tmp_path), *TEMPLATES],
        )
    )
    assert {doc_id: row["licenses"] for doc_id, row in rows.items()} == {
        doc_id: ["Own"] * (doc_id == 1) for doc_id in texts
    }
    assert rows[1]["matches"] == [
        {
            "license": "Own",
            "containment": 0.8,
            "start": 0,
            "end": len(texts[1].encode()),
        }
    ]


@pytest.mark.parametrize(
    "n_shingles, window, similarity", [(1, 2, 1 / 2), (50, 128, 40 / 138)]
)
def test_band_count_is_minimal_for_worst_case_similarity(
    n_shingles, window, similarity
):
    bands = required_band_count(n_shingles, window, 0.8, 1e-4)
    assert (1 - similarity) ** bands <= 1e-4 < (1 - similarity) ** (bands - 1)


def test_license_scan_query_matches_reference(spark, data_dir):
    expected = reference_matches(load_texts(data_dir))
    assert (
        collect_column_by_doc_id(queries.license_scan(spark, data_dir), "matches")
        == expected
    )
    names = {match["license"] for matches in expected.values() for match in matches}
    assert names == {
        "All-Rights-Reserved",
        "Apache-2.0",
        "CC-BY-NC-4.0",
        "GPL-3.0",
        "MIT",
    }
