"""Detect license texts in documents using MinHash LSH over sliding windows.

1. Templates are grouped by size. Each group's windows are two strides long and advance by one stride,
   so any span as long as one of its templates fits entirely within a window. This gives a lower bound
   on the Jaccard similarity between a template and a window that contains it, which determines the
   number of bands needed for a given collision probability.
2. Each candidate is verified against the actual words, for every template-length span in the window.
3. Related licenses share most of their wording, and full texts quote the notices of other licenses.
   Overlapping matches are therefore resolved greedily, keeping the best-scoring match.
"""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.blocks import (
    MB,
    DocumentBlock,
    expand_runs,
    map_blocks,
    lengths_to_offsets,
    span_hashes,
)
from blotter.llm.corpus import Corpus
from blotter.llm.license_templates import TEMPLATES

# Words are runs of letters, digits and marks in any script. Only A to Z are lowercased.
# Every character beyond the first two Unicode planes is treated as a letter.
_IS_WORD_CODEPOINT = np.array(
    [unicodedata.category(chr(codepoint))[0] in "LMN" for codepoint in range(0x20000)]
    + [True]
)
_IS_WORD_BYTE = np.concatenate([_IS_WORD_CODEPOINT[:128], np.ones(128, bool)])
_BLOCK_BYTES, _FILTER_BITS = MB // 2, 16
_RESULT_SCHEMA = (
    "doc_id long, licenses array<string>, "
    "matches array<struct<license string, containment double, start long, end long>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Template(NamedTuple):
    """A shingled license. ``length`` counts shingles including duplicates; a match requires ``needed`` distinct ones."""

    license: str
    shingles: frozenset[tuple[bytes, ...]]
    length: int
    needed: int


class Match(NamedTuple):
    """A template match spanning the word indices from ``first`` to ``end`` (exclusive).

    ``loss`` is missing shingles minus matched shingles minus the shingle size. The last term lets a
    complete match of a longer template win even when both templates are a single shingle.
    """

    loss: int
    first: int
    license: str
    end: int
    containment: float


class TemplateGroup(NamedTuple):
    """Templates with the same shingle size and window size, and one lookup table per LSH band."""

    shingle_words: int
    stride: int
    fewest_shingles: int
    multipliers: np.ndarray
    tables: list[dict[int, list[Template]]]


class Words(NamedTuple):
    """The lowercased words of a document block."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: DocumentBlock) -> "Words":
        block = block._replace(data=_mask_non_word_chars(block.data))
        text, (starts, ends, offsets) = block.data.tobytes().lower(), block.word_bounds(
            _IS_WORD_BYTE
        )
        return cls(
            text,
            starts,
            ends,
            offsets,
            span_hashes(np.frombuffer(text, np.uint8), starts, ends),
        )

    def shingles(self, first: int, stop: int, size: int) -> list[tuple[bytes, ...]]:
        tokens = [
            self.text[start:end]
            for start, end in zip(
                self.starts[first:stop].tolist(), self.ends[first:stop].tolist()
            )
        ]
        return list(zip(*(tokens[offset:] for offset in range(size))))

    def shingle_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles of all documents as odd 32-bit hashes, and the shingle count per document."""
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        doc_indices, positions = expand_runs(counts)
        first = self.offsets[doc_indices] + positions
        return (
            span_hashes(self.hashes, first, first + size).astype(np.uint32) | 1,
            counts,
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = 5,
    containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Match ``(license, text)`` templates and return ``(doc_id, licenses, matches)`` for every document.

    A template matches when a span of the same length contains at least ``containment`` of its shingles;
    templates shorter than a shingle must match in full. The false negative rate is at most ``miss_probability``.
    Overlapping matches are ranked by matched minus missing words, with ties broken by position and
    then by license name. Each notice therefore yields one license, and a variant without its own
    template is reported as the most similar license, with a containment below 1.

    ``matches`` holds the best match for each license and its byte range. Matching ignores case, punctuation
    and whitespace differences. Null or empty texts have no licenses. See ``Corpus`` for how null ids,
    duplicate rows and other columns are handled.
    """
    groups = _build_template_groups(
        templates, shingle_words, containment, miss_probability
    )
    return map_blocks(
        Corpus(docs).texts,
        lambda block: _scan(block, groups),
        _RESULT_SCHEMA,
        _BLOCK_BYTES,
    )


def required_band_count(
    n_shingles: int, window_size: int, containment: float, miss_probability: float
) -> int:
    """Return the number of single-MinHash bands needed for a template to collide with a window containing it."""
    min_overlap = _min_matching_shingles(n_shingles, containment)
    similarity = min_overlap / (window_size + n_shingles - min_overlap)
    return math.ceil(math.log(miss_probability) / math.log1p(-similarity))


def _min_matching_shingles(n_shingles: int, containment: float) -> int:
    return max(1, math.ceil(containment * n_shingles - 1e-9))


def _mask_non_word_chars(data: np.ndarray) -> np.ndarray:
    """Replace every byte of each non-ASCII, non-word character in UTF-8 data with a space."""
    lead_indices = np.flatnonzero(data >= 0xC0)
    padded = np.pad(data, (0, 3))
    byte_lengths = (
        2 + (data[lead_indices] >= 0xE0).astype(np.int32) + (data[lead_indices] >= 0xF0)
    )
    codepoints = data[lead_indices] & (0x7F >> byte_lengths)
    for offset in (1, 2, 3):
        codepoints = np.where(
            offset < byte_lengths,
            codepoints << 6 | padded[lead_indices + offset] & 0x3F,
            codepoints,
        )
    is_separator = ~_IS_WORD_CODEPOINT[
        np.minimum(codepoints, len(_IS_WORD_CODEPOINT) - 1)
    ]
    char_indices, byte_offsets = expand_runs(byte_lengths[is_separator])
    padded[lead_indices[is_separator][char_indices] + byte_offsets] = ord(" ")
    return padded[: len(data)]


def _build_template_groups(
    templates: Sequence[tuple[str, str]],
    shingle_words: int,
    containment: float,
    miss_probability: float,
) -> list[TemplateGroup]:
    members_by_group = defaultdict(list)
    for license_name, text in templates:
        data = np.frombuffer(text.encode(), np.uint8)
        words = Words.of(DocumentBlock(np.zeros(1), data, np.array([0, len(data)])))
        size = min(shingle_words, len(words.starts))
        if not size:
            raise ValueError(f"A template of {license_name} has no words.")
        (hashes, _), shingles = words.shingle_hashes(size), frozenset(
            words.shingles(0, len(words.starts), size)
        )
        template = Template(
            license_name,
            shingles,
            len(hashes),
            _min_matching_shingles(len(shingles), containment),
        )
        members_by_group[size, 1 << (len(hashes) - 1).bit_length()].append(
            (template, hashes)
        )

    groups = []
    for (size, stride), members in sorted(members_by_group.items()):
        n_bands = max(
            required_band_count(
                len(template.shingles), 2 * stride, containment, miss_probability
            )
            for template, _ in members
        )
        multipliers = (
            np.random.default_rng(stride).integers(
                1 << 32, size=n_bands, dtype=np.uint32
            )
            | 1
        )
        tables = [{} for _ in multipliers]
        for template, hashes in members:
            for table, min_hash in zip(
                tables, np.multiply.outer(multipliers, hashes).min(axis=1).tolist()
            ):
                table.setdefault(min_hash, []).append(template)
        groups.append(
            TemplateGroup(
                size,
                stride,
                min(template.needed for template, _ in members),
                multipliers,
                tables,
            )
        )
    return groups


def _scan(
    block: DocumentBlock, groups: list[TemplateGroup]
) -> Iterator[pa.RecordBatch]:
    words = Words.of(block)
    matches_by_doc = defaultdict(list)
    hashes_by_size = {
        size: words.shingle_hashes(size)
        for size in {group.shingle_words for group in groups}
    }
    for group in groups:
        for (doc_index, position), templates in _find_lsh_candidates(
            *hashes_by_size[group.shingle_words], group
        ).items():
            matches_by_doc[doc_index] += _verify_candidates(
                words, doc_index, position, group, templates
            )

    best_matches = [[] for _ in block.doc_ids]
    for doc_index, doc_matches in matches_by_doc.items():
        for match in _select_best_matches(doc_matches):
            start = words.starts[match.first] - block.offsets[doc_index]
            end = words.ends[match.end - 1] - block.offsets[doc_index]
            best_matches[doc_index].append(
                (match.license, match.containment, start, end)
            )
    license_names = pa.array(
        [[name for name, *_ in doc_matches] for doc_matches in best_matches],
        pa.list_(pa.string()),
    )
    columns = [
        block.doc_ids,
        license_names,
        pa.array(best_matches, pa.list_(_MATCH_TYPE)),
    ]
    yield pa.record_batch(columns, names=["doc_id", "licenses", "matches"])


def _find_lsh_candidates(
    hashes: np.ndarray, counts: np.ndarray, group: TemplateGroup
) -> dict[tuple[int, int], set[Template]]:
    """Return the templates that collide with each window in any band, keyed by (document index, first shingle)."""
    doc_indices, stride_indices = expand_runs(
        np.where(counts >= group.fewest_shingles, -(-counts // group.stride), 0)
    )
    positions = stride_indices * group.stride
    offsets = lengths_to_offsets(counts)
    # One column per stride. Each document's last stride is padded with its last shingle.
    stride_hashes = hashes[
        np.minimum(
            offsets[doc_indices] + positions + np.arange(group.stride)[:, None],
            offsets[doc_indices + 1] - 1,
        )
    ]
    if group.stride > len(doc_indices):
        stride_hashes = np.asfortranarray(stride_hashes)
    last_strides = np.flatnonzero(positions + group.stride >= counts[doc_indices])

    candidates = defaultdict(set)
    for multiplier, table in (
        zip(group.multipliers, group.tables) if len(doc_indices) else ()
    ):
        stride_mins = (stride_hashes * multiplier).min(axis=0)
        window_mins = stride_mins.copy()
        np.minimum(stride_mins[:-1], stride_mins[1:], out=window_mins[:-1])
        window_mins[last_strides] = stride_mins[last_strides]
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[np.fromiter(table, np.uint32).astype(np.uint16)] = True
        hits = np.flatnonzero(prefilter.take(window_mins.astype(np.uint16)))
        for hit, min_hash in zip(hits.tolist(), window_mins[hits].tolist()):
            if min_hash in table:
                candidates[int(doc_indices[hit]), int(positions[hit])].update(
                    table[min_hash]
                )
    return candidates


def _verify_candidates(
    words: Words,
    doc_index: int,
    place: int,
    group: TemplateGroup,
    templates: Iterable[Template],
) -> Iterator[Match]:
    """Yield the matches whose first matching shingle is in the first stride of the window starting at ``place``."""
    window_start = int(words.offsets[doc_index]) + place
    size = group.shingle_words
    window = words.shingles(
        window_start,
        min(window_start + 2 * group.stride + size - 1, words.offsets[doc_index + 1]),
        size,
    )
    window_shingles = set(window)
    for template in templates:
        if len(template.shingles & window_shingles) < template.needed:
            continue
        hits = [
            index
            for index, shingle in enumerate(window)
            if shingle in template.shingles
        ]
        span_counts = Counter()
        next_hit = 0
        for first in hits:
            while next_hit < len(hits) and hits[next_hit] < first + template.length:
                span_counts[window[hits[next_hit]]] += 1
                next_hit += 1
            if first < group.stride and len(span_counts) >= template.needed:
                total = len(template.shingles)
                end = window_start + hits[next_hit - 1] + size
                yield Match(
                    total - 2 * len(span_counts) - size,
                    window_start + first,
                    template.license,
                    end,
                    len(span_counts) / total,
                )
            span_counts[window[first]] -= 1
            if not span_counts[window[first]]:
                del span_counts[window[first]]


def _select_best_matches(matches: list[Match]) -> list[Match]:
    """Greedily select non-overlapping matches and return the best one per license, sorted by license name."""
    best_by_license = {}
    covered = bytearray(max((match.end for match in matches), default=0))
    for match in sorted(matches):
        if covered.find(1, match.first, match.end) < 0:
            covered[match.first : match.end] = b"\x01" * (match.end - match.first)
            best_by_license.setdefault(match.license, match)
    return [best_by_license[name] for name in sorted(best_by_license)]
