"""Detection of licence texts and notices in documents.

Words are case-insensitive alphanumeric runs, so comment markers and line breaks are ignored. Templates are
winnowed into an inverted index; see Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003). Fingerprints that
match a document at similar offsets form a candidate, which is verified by a banded local alignment around those
offsets to determine its template coverage and span.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, lit, struct, transform

from tillroll.llm.arrays import (
    HashIndex,
    to_list_array,
    get_parent_indices,
    find_runs,
    to_struct_array,
)
from tillroll.llm.license_templates import TEMPLATES, LicenseTemplate
from tillroll.llm.texts import (
    Words,
    make_batched_text_udf,
    hash_shingles,
    sanitize_text,
)

# Select one fingerprint per window of three word trigrams, so any shared run of five words contains one.
_NGRAM_SIZE = 3
_WINNOW_WINDOW = 3
# A candidate must match this fraction of a template's fingerprints, scaled by `min_coverage`.
_MIN_VOTE_RATIO = 0.25
# Maximum number of words by which an alignment may deviate from its fingerprint offsets.
_ALIGNMENT_BAND = 4
_MATCH, _MISS = 2, -1


class Alignment(NamedTuple):
    """A local alignment. `matched` is a bitmask over template words; `first` and `last` are positions in the text."""

    score: int
    matched: int
    first: int
    last: int


def winnow(hashes: np.ndarray, window: int = _WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of each window's rightmost minimum hash. Shorter inputs form a single window."""
    window = min(window, len(hashes))
    offsets_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(1)
    return np.unique(np.arange(window - 1, len(hashes)) - offsets_from_right)


def align(template: Sequence[int], text: Sequence[int], band: range) -> Alignment:
    """Return the best local alignment whose offsets (text position minus template position) lie within `band`."""
    empty_cell = best = (0, 0, 0, 0)
    prev_row = [empty_cell] * (len(band) + 1)
    for template_pos, word in enumerate(template):
        row, left = [], empty_cell
        for column, offset in enumerate(band):
            text_pos = template_pos + offset
            score, matched, first, last = prev_row[column]
            if 0 <= text_pos < len(text) and text[text_pos] == word:
                left = (
                    score + _MATCH,
                    matched | 1 << template_pos,
                    first if score else text_pos,
                    text_pos,
                )
                best = left if left[0] > best[0] else best
            else:
                score, matched, first, last = max(
                    prev_row[column], prev_row[column + 1], left
                )
                left = (
                    (score + _MISS, matched, first, last)
                    if score + _MISS > 0
                    else empty_cell
                )
            row.append(left)
        prev_row = [*row, empty_cell]
    return Alignment(*best)


def _hash_words(text: str) -> np.ndarray:
    return Words.without_punctuation(pa.array([text])).hashes()


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        template_hashes = [_hash_words(template.text) for template in templates]
        if min(map(len, template_hashes), default=0) < _NGRAM_SIZE:
            raise ValueError(
                f"there must be templates, each of at least {_NGRAM_SIZE} words"
            )
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._words = [words.tolist() for words in template_hashes]
        self._keywords = [
            set(_hash_words(template.keywords).tolist()) for template in templates
        ]
        ngram_hashes = [
            hash_shingles(words, _NGRAM_SIZE)[: 1 - _NGRAM_SIZE]
            for words in template_hashes
        ]
        fingerprint_positions = list(map(winnow, ngram_hashes))
        self._index = HashIndex(
            np.concatenate(
                [
                    hashes[positions]
                    for hashes, positions in zip(ngram_hashes, fingerprint_positions)
                ]
            )
        )
        self._places = np.concatenate(fingerprint_positions)
        self._templates = get_parent_indices(
            np.array(list(map(len, fingerprint_positions)))
        )
        self._votes_needed = [
            len(positions) * min_coverage * _MIN_VOTE_RATIO
            for positions in fingerprint_positions
        ]

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, range]]:
        """Yield (text id, template id, alignment band) wherever enough fingerprints match at similar offsets."""
        hits, entries = self._index.find(hash_shingles(hashes, _NGRAM_SIZE))
        text_ids = words.text_of(hits)
        template_ids = self._templates[entries]
        offsets = hits - self._places[entries]
        order = np.lexsort((offsets, template_ids, text_ids))
        order = order[hits[order] + _NGRAM_SIZE <= words.offsets[text_ids[order] + 1]]
        for start, count in zip(*find_runs(text_ids[order], template_ids[order])):
            votes = offsets[order[start : start + count]].tolist()
            template_id = template_ids[order[start]]
            first = 0
            while first < count:
                end = bisect_right(
                    votes, votes[first] + len(self._words[template_id]) // 3
                )
                if end - first >= self._votes_needed[template_id]:
                    margin = min(_ALIGNMENT_BAND, len(self._words[template_id]) // 3)
                    yield text_ids[order[start]], template_id, range(
                        votes[first] - margin, votes[end - 1] + margin + 1
                    )
                first = end

    def _verified(
        self, template_id: int, text: list[int], band: range
    ) -> Alignment | None:
        template_words = self._words[template_id]
        keywords = self._keywords[template_id]
        text_words = set(text)
        if (
            not keywords <= text_words
            or sum(word in text_words for word in template_words) / len(template_words)
            < self._min_coverage
        ):
            return None
        alignment = align(template_words, text, band)
        matched_words = [
            word
            for position, word in enumerate(template_words)
            if alignment.matched >> position & 1
        ]
        return (
            alignment
            if len(matched_words) / len(template_words) >= self._min_coverage
            and keywords <= set(matched_words)
            else None
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.without_punctuation(texts)
        hashes, candidates = words.hashes(), []
        for text_id, template_id, band in self._candidates(words, hashes):
            template_length = len(self._words[template_id])
            low = max(band.start, int(words.offsets[text_id]))
            high = min(band.stop + template_length, words.offsets[text_id + 1])
            local_band = range(band.start - low, band.stop - low)
            if alignment := self._verified(
                template_id, hashes[low:high].tolist(), local_band
            ):
                num_matched = alignment.matched.bit_count()
                template_score = alignment.score + _MISS * (
                    template_length - num_matched
                )
                candidates.append(
                    (
                        -template_score,
                        -num_matched / template_length,
                        template_id,
                        low + alignment.first,
                        low + alignment.last,
                    )
                )

        is_covered = np.zeros(len(hashes), bool)
        selected = []
        for _, negated_coverage, template_id, first, last in sorted(candidates):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                selected.append(
                    (first, last, self._licenses[template_id], -negated_coverage)
                )
        first_positions, last_positions, licenses, coverages = (
            zip(*sorted(selected)) if selected else [()] * 4
        )
        start, end = words.character_spans(
            np.array(first_positions, np.int64), np.array(last_positions, np.int64)
        )
        matches = to_struct_array(
            license=pa.array(licenses, pa.string()),
            coverage=np.array(coverages),
            start=start,
            end=end,
        )
        return to_list_array(matches, np.searchsorted(first_positions, words.offsets))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, the longest match's `license` and `coverage`, and all `matches` for every input row.

    Each match has a `license`, a `coverage` (the fraction of template words matched in order) and zero-based `start`
    and `end` code point offsets. Overlaps are resolved by score against the full template, then coverage, then
    template order. Null and unmatched texts get a null licence and coverage 0. Null or duplicate ids are preserved.
    """
    schema = "array<struct<license: string, coverage: double, start: long, end: long>>"
    scan_udf = make_batched_text_udf(
        _LicenseScanner(templates, min_coverage).scan, schema
    )
    matches_with_length = transform(
        "matches",
        lambda match: struct(match["end"] - match["start"], match.alias("match")),
    )
    longest_match = array_max(matches_with_length)["match"]
    return docs.select("doc_id", scan_udf(sanitize_text()).alias("matches")).select(
        "doc_id",
        longest_match["license"].alias("license"),
        coalesce(longest_match["coverage"], lit(0.0)).alias("coverage"),
        "matches",
    )
