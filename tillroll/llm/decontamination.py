"""Detect exact and near-duplicate matches of benchmark items in documents.

An item is compared with every sliding *window* of the same word count in a document, or with the whole document if
it is shorter. Words are runs of letters and digits; case, punctuation and whitespace are ignored. Matches are
scored by the weighted Jaccard similarity of their shingles, with each occurrence weighted by its byte length: long
words are rarer, so they are stronger evidence of a leak.

Each window is fingerprinted with SimHash and looked up in a multi-index of item fingerprints. Candidates within a
Hamming radius are then verified. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (CVPR 2012).

An item with a missing span has a different fingerprint, so *partial* matches are searched for around each shingle
that a document shares with the item. A partial match is a window containing half of the item's words, in runs at
least one shingle long; 13 words are always enough, and fewer than 8 never are.

Changing one word changes every shingle that contains it, which is most of a short item. So *edited* matches are
also searched for around shared shingles, using word-level edit distance. An item of n words may have up to
n // width - 1 edits, such as 2 in 15 words or 11 in 60. This limit always leaves at least one shingle intact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import (
    HashIndex,
    combine_hashes,
    factorize,
    to_list_array,
    find_join_indices,
    merge_spans,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    expand_ranges,
    find_runs,
    to_struct_array,
)
from tillroll.llm.exchange import compute_num_parts, count_text_bytes
from tillroll.llm.texts import (
    Words,
    make_batched_text_udf,
    hash_shingles,
    sanitize_text,
)
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name
from tillroll.storage import materialized

# At similarity 0.8, fingerprints differ by about 10 bits, and by more than 23 in about 1 in 100,000 windows.
HAMMING_RADIUS = 23
# Bytes of benchmark text per index. Every task receives the index, and each extra index costs another corpus scan.
INDEX_BYTES = 8 << 20
# (min, max) words required for a partial match. Overlaps below min often occur by chance; those of max rarely do.
PART_WORDS = 8, 13

_BLOCKS = 8
_WINDOWS_PER_STEP = 256


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash of each range of weighted hashes. Overlapping ranges share their prefix sums."""
    span_starts, span_ends = merge_spans(starts, ends, starts[:0])
    covered = expand_ranges(span_starts, span_ends - span_starts)
    start_idx = np.searchsorted(covered, starts)
    hashes = hashes[covered]
    weights = weights[covered]
    end_idx = start_idx + ends - starts
    fingerprints = np.zeros(len(starts), np.uint64)
    for bit in range(64):
        prefix_sums = lengths_to_offsets(np.where(hashes >> bit & 1, weights, -weights))
        fingerprints |= (prefix_sums[end_idx] > prefix_sums[start_idx]).astype(
            np.uint64
        ) << bit
    return fingerprints


def fewest_edits(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << i
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_mask = masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


class HammingIndex:
    """A multi-index of grouped fingerprints for Hamming radius search.

    Two fingerprints within `radius` differ by at most `radius // 8` bits in at least one of their 8 bytes.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // _BLOCKS
        )
        keys = self._block_keys(fingerprints, groups).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = order // _BLOCKS

    @staticmethod
    def _block_keys(fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        return (
            groups[:, None] * _BLOCKS + np.arange(_BLOCKS)
        ) << 8 | fingerprints.view(np.uint8).reshape(-1, _BLOCKS)

    def within_radius(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the distinct (query index, entry index) pairs that are in the same group and within the radius."""
        for batch_start in range(0, len(fingerprints), _WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_STEP)
            probes = (
                self._block_keys(fingerprints[batch], groups[batch])[:, :, None]
                ^ self._flips
            )
            probe_idx, match_idx = find_join_indices(self._keys, probes.ravel())
            query_idx = batch_start + probe_idx // probes[0].size
            entries = self._entries[match_idx]
            in_radius = (
                np.bitwise_count(fingerprints[query_idx] ^ self._fingerprints[entries])
                <= self._radius
            )
            yield from sorted(
                set(zip(query_idx[in_radius].tolist(), entries[in_radius].tolist()))
            )


class _Shingles:
    """Weighted shingles for a batch of texts, one per word position. Text `i` spans `firsts[i]` to `ends[i]`."""

    def __init__(self, words: Words, width: int) -> None:
        self.words = words.hashes()
        self.hashes = hash_shingles(self.words, width)
        cum_bytes = lengths_to_offsets(
            np.append(words.lengths, np.zeros(width - 1, np.int64))
        )
        self.weights = cum_bytes[width:] - cum_bytes[:-width]
        self.firsts = words.offsets[:-1]
        self.ends = np.maximum(words.offsets[1:] - width + 1, self.firsts)

    def bag(self, start: int, end: int) -> Counter:
        bag = Counter()
        for shingle, weight in zip(
            self.hashes[start:end].tolist(), self.weights[start:end].tolist()
        ):
            bag[shingle] += weight
        return bag


class _BenchmarkIndex:
    def __init__(
        self,
        items: pa.Table,
        threshold: float,
        width: int,
        radius: int,
        parts: bool,
        edited: bool,
    ) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._threshold = threshold
        self._width = width
        self._parts, self._edited = parts, edited
        self._items = shingles = _Shingles(
            Words.without_punctuation(items["text"]), width
        )
        sizes = shingles.ends - shingles.firsts
        fingerprints = compute_simhashes(
            shingles.hashes, shingles.weights, shingles.firsts, shingles.ends
        )
        self._fingerprints = HammingIndex(fingerprints, sizes, radius)
        hashes = shingles.hashes[expand_ranges(shingles.firsts, sizes)]
        item_sizes = sizes[get_parent_indices(sizes)]
        order = np.lexsort((item_sizes, hashes))
        distinct = order[find_runs(hashes[order], item_sizes[order])[0]]
        self._known = HashIndex(hashes[distinct])
        self._known_sizes = item_sizes[distinct]
        posting_idx = factorize(
            combine_hashes(hashes, mix64(get_parent_indices(sizes)))
        )[0]
        self._postings = HashIndex(hashes[posting_idx])
        self._posted_items = get_parent_indices(sizes)[posting_idx]
        self._sizes = sizes

    def _windows(self, words: Words, shingles: _Shingles) -> np.ndarray:
        """Return the candidate windows as three rows: start, end and item size.

        A window can only reach the threshold if at least that fraction of its weight comes from shingles found in
        items of that size, so this filter has no false negatives. Windows of a text with the same shingles are
        deduplicated, keeping the first.
        """
        hits, entries = self._known.find(shingles.hashes)
        in_bounds = hits < shingles.ends[words.text_of(hits)]
        hits = hits[in_bounds]
        sizes = self._known_sizes[entries[in_bounds]]
        cum_weights = lengths_to_offsets(shingles.weights)
        windows = [np.zeros((3, 0), np.int64)]
        cum_hashes = np.append(np.uint64(0), shingles.hashes.cumsum())
        for size in np.unique(sizes).tolist():
            positions = np.sort(hits[sizes == size])
            text_starts = shingles.firsts[words.text_of(positions)]
            text_ends = shingles.ends[words.text_of(positions)]
            max_starts = np.minimum(
                positions, np.maximum(text_ends - size, text_starts)
            )
            lows, highs = merge_spans(
                np.maximum(positions - size + 1, text_starts),
                max_starts + 1,
                positions[:0],
            )
            starts = expand_ranges(lows, highs - lows)
            ends = np.minimum(starts + size, shingles.ends[words.text_of(starts)])
            cum_matched = lengths_to_offsets(shingles.weights[positions])
            matched = (
                cum_matched[np.searchsorted(positions, ends)]
                - cum_matched[np.searchsorted(positions, starts)]
            )
            is_candidate = (
                matched / (cum_weights[ends] - cum_weights[starts]) >= self._threshold
            )
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            dedup_keys = combine_hashes(
                cum_hashes[ends] - cum_hashes[starts],
                words.text_of(starts).view(np.uint64),
            )
            unique_idx = np.sort(factorize(dedup_keys)[0])
            windows.append(
                np.stack(
                    [
                        starts[unique_idx],
                        ends[unique_idx],
                        np.full(len(unique_idx), size),
                    ]
                )
            )
        return np.concatenate(windows, axis=1)

    def _shared_places(
        self, words: Words, shingles: _Shingles
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each (text, item) pair that shares shingles, with their sorted positions in the text."""
        hits = np.unique(self._known.find(shingles.hashes)[0])
        hits = hits[hits < shingles.ends[words.text_of(hits)]]
        text_idx = words.text_of(hits)
        for first_hit, num_hits in zip(*find_runs(text_idx)):
            positions = hits[first_hit : first_hit + num_hits]
            hashes, inverse = np.unique(shingles.hashes[positions], return_inverse=True)
            query_idx, entries = self._postings.find(hashes)
            order = np.argsort(self._posted_items[entries])
            query_idx = query_idx[order]
            item_idx = self._posted_items[entries[order]]
            for start, length in zip(*find_runs(item_idx)):
                is_shared = (
                    np.bincount(
                        query_idx[start : start + length], minlength=len(hashes)
                    )
                    > 0
                )
                yield int(text_idx[first_hit]), int(item_idx[start]), positions[
                    is_shared[inverse]
                ]

    def _holds_part(
        self, shingles: _Shingles, item: int, positions: np.ndarray
    ) -> bool:
        """Check whether the text contains a partial match of the item.

        Matching words are counted in both the text and the item, so a phrase repeated in only one of them counts once.
        """
        item_hashes = self._items.hashes[
            self._items.firsts[item] : self._items.ends[item]
        ]
        width = self._width
        min_words = min(
            max((len(item_hashes) + width) // 2, PART_WORDS[0]), PART_WORDS[1]
        )

        def has_min_overlap(text_positions: np.ndarray) -> bool:
            sides = text_positions, np.flatnonzero(
                np.isin(item_hashes, shingles.hashes[text_positions])
            )
            return all(
                np.minimum(np.diff(side), width).sum() + width >= min_words
                for side in sides
            )

        ends = np.searchsorted(positions, positions + len(item_hashes))
        return has_min_overlap(positions) and any(
            has_min_overlap(positions[i:end]) for i, end in enumerate(ends)
        )

    def _holds_edited(
        self, shingles: _Shingles, text: int, item: int, positions: np.ndarray
    ) -> bool:
        items, width = self._items, self._width
        item_words = items.words[
            items.firsts[item] : items.ends[item] + width - 1
        ].tolist()
        max_edits = len(item_words) // width - 1
        max_len = len(item_words) + max_edits
        start = shingles.firsts[text]
        end = shingles.ends[text] + width - 1
        spans = merge_spans(
            np.maximum(positions + width - max_len, start),
            np.minimum(positions + max_len, end),
            positions[:0],
        )
        return any(
            fewest_edits(item_words, shingles.words[low:high].tolist()) <= max_edits
            for low, high in zip(*spans)
        )

    def _best_window(
        self, shingles: _Shingles, text: int, item: int, positions: np.ndarray
    ) -> tuple[float, int, int]:
        """Return (similarity, start, end) of the best window containing any of `positions`, the earliest on ties."""
        item_bag = self._items.bag(self._items.firsts[item], self._items.ends[item])
        text_start = shingles.firsts[text]
        text_end = shingles.ends[text]
        item_weight = item_bag.total()
        size = int(min(self._sizes[item], text_end - text_start))
        best = (0.0, 0, 0)
        spans = merge_spans(
            np.maximum(positions - size + 1, text_start),
            np.minimum(positions + size, text_end),
            positions[:0],
        )
        for low, high in zip(*spans):
            weighted = list(
                zip(
                    shingles.hashes[low:high].tolist(),
                    shingles.weights[low:high].tolist(),
                )
            )
            window_bag, weight, overlap = Counter(), 0, 0
            for i, (in_hash, in_weight) in enumerate(weighted):
                window_bag[in_hash] += in_weight
                weight = weight + in_weight
                overlap = overlap + in_weight * (
                    window_bag[in_hash] <= item_bag[in_hash]
                )
                if (start := i - size + 1) >= 0:
                    if (
                        similarity := overlap / (weight + item_weight - overlap)
                    ) > best[0]:
                        best = similarity, low + start, low + i + 1
                    out_hash, out_weight = weighted[start]
                    weight = weight - out_weight
                    overlap = overlap - out_weight * (
                        window_bag[out_hash] <= item_bag[out_hash]
                    )
                    window_bag[out_hash] -= out_weight
        return best

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.without_punctuation(texts)
        shingles = _Shingles(words, self._width)
        items = self._items
        starts, ends, sizes = self._windows(words, shingles)
        window_to_text = words.text_of(starts).tolist()
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        fingerprints = compute_simhashes(
            shingles.hashes, shingles.weights, starts, ends
        )
        for window, item in self._fingerprints.within_radius(fingerprints, sizes):
            window_bag = shingles.bag(starts[window], ends[window])
            item_bag = items.bag(items.firsts[item], items.ends[item])
            overlap = (window_bag & item_bag).total()
            similarity, pair = overlap / (
                window_bag.total() + item_bag.total() - overlap
            ), (window_to_text[window], item)
            if similarity >= self._threshold and similarity > best.get(pair, (0,))[0]:
                best[pair] = similarity, starts[window], ends[window]
        if self._parts or self._edited:
            for text, item, positions in self._shared_places(words, shingles):
                if (text, item) not in best and (
                    (self._parts and self._holds_part(shingles, item, positions))
                    or (
                        self._edited
                        and self._holds_edited(shingles, text, item, positions)
                    )
                ):
                    best[text, item] = self._best_window(
                        shingles, text, item, positions
                    )

        pairs = sorted(best)
        text_idx, item_idx = np.array(pairs, np.int64).reshape(-1, 2).T
        starts, ends = (
            np.array([best[pair][1:] for pair in pairs], np.int64).reshape(-1, 2).T
        )
        start, end = words.character_spans(starts, ends + self._width - 2)
        similarities = np.array([best[pair][0] for pair in pairs], np.float64)
        leaks = to_struct_array(
            item_id=self._ids.take(item_idx.copy()),
            similarity=similarities,
            start=start,
            end=end,
        )
        return to_list_array(
            leaks, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    radius: int = HAMMING_RADIUS,
    index_bytes: int = INDEX_BYTES,
    parts: bool = False,
    edited: bool = False,
) -> DataFrame:
    """Return one row per match between a document row and a benchmark item (`item_id`, `text`).

    The columns are `doc_id`, `item_id`, and the `similarity`, `start` and `end` of the best window (the earliest on
    ties), with zero-based code point offsets. Null text is treated as empty, texts shorter than `width` words never
    match, items are deduplicated, and ids may be null. Setting `radius` to 64 disables SimHash filtering. `parts`
    adds large partial matches and `edited` adds matches within the edit distance limit, regardless of similarity.
    """
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_shards = compute_num_parts(count_text_bytes(items), index_bytes)
    schema = "array<struct<item_id: long, similarity: double, start: long, end: long>>"

    def search_shard(shard_id: int) -> DataFrame:
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        leaks = make_batched_text_udf(
            _BenchmarkIndex(shard, threshold, width, radius, parts, edited).search,
            schema,
        )(sanitize_text())
        return materialized(
            docs.select("doc_id", inline_outer(leaks)).dropna(subset="similarity")
        )

    return union_by_name(map(search_shard, range(num_shards)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and their highest `similarity` per input row.

    Rows with the same `doc_id` get the same result. All null ids are treated as one id.
    """
    join_key = struct("doc_id").alias("key")
    leaks_by_doc = (
        benchmark_leaks(docs, benchmark, **options)
        .groupBy(join_key)
        .agg(
            array_sort(collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return skew_join(
        docs.select("doc_id", join_key), leaks_by_doc, "key", "left"
    ).select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop every row with a contaminated `doc_id`, keeping all columns. All null ids are treated as one id."""
    contaminated_ids = benchmark_leaks(docs, benchmark, **options).select("doc_id")
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )
