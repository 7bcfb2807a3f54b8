"""Brute-force reference implementations that compute expected operator output from (doc_id, text) pairs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Docs = list[tuple[int | None, str | None]]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def find_repeated_spans(docs: Docs, width: int = 50) -> list[tuple]:
    """Find byte spans that occur in an earlier document. Return (doc_id, n_bytes, spans, remaining bytes) rows."""
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen_rank, rows = {}, []
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen_rank.setdefault(data[start : start + width], rank) < rank:
                mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, mask) if not masked),
            )
        )
    return rows


def build_shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words(text)
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_jaccard_pairs(
    docs: Docs, threshold_pct: int = 80, width: int = 5
) -> list[tuple[int, int, float]]:
    shingle_sets = sorted(
        (doc_id, build_shingles(text, width)) for doc_id, text in docs
    )
    overlaps = (
        (id_a, id_b, len(a & b), len(a) + len(b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    )
    return [
        (id_a, id_b, n_shared / (total_size - n_shared))
        for id_a, id_b, n_shared, total_size in overlaps
        if n_shared and 100 * n_shared >= threshold_pct * (total_size - n_shared)
    ]


def find_jaccard_components(
    docs: Docs, threshold_pct: int = 80, width: int = 5
) -> list[tuple[int, int, int]]:
    """Group similar documents into connected components. Return (doc_id, n_shingles, component_id) rows."""
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    for id_a, id_b, _ in find_jaccard_pairs(docs, threshold_pct, width):
        if components[id_a] is not components[id_b]:
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(build_shingles(text, width)), min(components[doc_id]))
        for doc_id, text in docs
    ]


class TrigramModel:
    """Reference trigram language model that uses exact counts, with no hashing or rounding."""

    def __init__(self, texts: list[str | None]) -> None:
        self.counts = Counter()
        self.followers = defaultdict(set)
        for padded in ([None, *words(text), None] for text in texts):
            self.counts.update(
                [
                    *zip(padded[1:]),
                    *zip(padded, padded[1:]),
                    *zip(padded, padded[1:], padded[2:]),
                ]
            )
            for first, second, third in zip(padded, padded[1:], padded[2:]):
                self.followers[first, second].add(third)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.vocabulary)

    def probability(self, word: bytes | None, *context: bytes | None) -> float:
        if not context:
            return (self.counts[word,] + 0.1) / (
                self.tokens + 0.1 * (len(self.vocabulary) + 1)
            )
        count = self.counts[*context, word]
        total = self.counts[context]
        backoff = self.probability(word, *context[1:])
        if len(context) == 1:
            backoff_weight = (1 + total / 100) ** -0.2
            return (1 - backoff_weight) * count / max(
                total, 1
            ) + backoff_weight * backoff
        return (
            max(count - 0.75, 0)
            + (1 + 0.75 * len(self.followers.get(context, ()))) * backoff
        ) / (total + 1)

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary token count, and unigram and trigram log10 probabilities."""
        padded = [None, *words(text), None]
        trigram_probs = (
            self.probability(padded[i], *padded[max(i - 2, 0) : i])
            for i in range(1, len(padded))
        )
        unigram_probs = map(self.probability, padded[1:])
        n_known = sum(self.counts[word,] > 0 for word in padded[1:])
        return (
            len(padded) - 1,
            n_known,
            sum(map(math.log10, unigram_probs)),
            sum(map(math.log10, trigram_probs)),
        )


def find_benchmark_leaks(
    docs: Docs, items: Docs, threshold: float = 0.8
) -> list[tuple]:
    """Return (doc_id, item_id, similarity) rows for pairs whose best sliding window meets the threshold."""

    def build_ngrams(text: str | None) -> list[tuple]:
        normalized = re.sub("[\x80-\xbf\u2000-\u203f]", " ", text or "")
        tokens = re.findall(rb"[a-z0-9\x80-\xff]+", normalized.casefold().encode())
        return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]

    def weight(bag: Counter) -> int:
        return sum(count * sum(map(len, ngram)) for ngram, count in bag.items())

    rows = []
    item_bags = [(item_id, Counter(build_ngrams(text))) for item_id, text in set(items)]
    for doc_id, ngrams in ((doc_id, build_ngrams(text)) for doc_id, text in docs):
        for item_id, bag in (
            item for item in item_bags if not item[1].keys().isdisjoint(ngrams)
        ):
            windows = (
                Counter(ngrams[i : i + bag.total()])
                for i in range(max(len(ngrams) - bag.total(), 0) + 1)
            )
            if (
                similarity := max(
                    weight(window & bag) / weight(window | bag) for window in windows
                )
            ) >= threshold:
                rows.append((doc_id, item_id, similarity))
    return rows


def min_substring_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def top_k(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    """Return (query_id, rank, vec_id, score) rows for each query's top `k` candidates by dot product."""
    scored = sorted(
        (
            query_id,
            -max(min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)),
            vec_id,
        )
        for query_id, query in queries
        for vec_id, vector in candidates
        if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, rows in groupby(scored, lambda row: row[0])
        for rank, (_, neg_score, vec_id) in zip(range(1, k + 1), rows)
    ]
