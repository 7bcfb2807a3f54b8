"""T-occurrence search over the posting lists of a bounded block of shingle sets.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (ICDE 2008). For
the bitmaps, see Sandes, Teodoro and Melo, "Bitmap Filter" (Information Systems, 2020).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np

from tillroll.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    get_parent_indices,
    expand_ranges,
    find_runs,
    stable_argsort,
)

# The cost of probing a long list, relative to that of merging it.
_PROBE_COST = 0.0085
_BITMAP_BITS = 1024


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    weights: Sequence[int],
    threshold: int,
    candidates: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield (candidate, weight) for each candidate whose posting lists have a total weight of at least `threshold`.

    The posting lists and `candidates` must be sorted. Results are in candidate order.
    """
    heap: list[tuple[int, int]] = []
    popped = list(range(len(posting_lists)))
    target = 0
    while (pos := bisect_left(candidates, target)) < len(candidates):
        target = candidates[pos]
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for list_id in popped:
            if (pos := bisect_left(posting_lists[list_id], target)) < len(
                posting_lists[list_id]
            ):
                heappush(heap, (posting_lists[list_id][pos], list_id))

        # Pop the target's lists, then more while under the threshold: no id below the new heap top can reach it.
        popped, weight = [], 0
        while heap and (
            heap[0][0] == target or weight + weights[heap[0][1]] < threshold
        ):
            popped.append(heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= threshold:
            yield target, weight
            target += 1
        elif heap:
            target = heap[0][0]
        else:
            return


class ShingleIndex:
    """An inverted index over sets with zero-based ids, built from postings sorted by shingle and then by set id.

    Identical posting lists are stored once, weighted by the number of shingles that share them. Near-duplicates
    produce few distinct lists.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        holders: np.ndarray,
        num_sets: int,
        threshold: Fraction,
    ) -> None:
        self.sizes = np.bincount(holders, minlength=num_sets)
        self._share = threshold / (1 + threshold)
        bit_positions = holders * _BITMAP_BITS + (shingles % _BITMAP_BITS).view(
            np.int64
        )
        parities = (
            np.bincount(bit_positions, minlength=num_sets * _BITMAP_BITS).astype(
                np.uint8
            )
            & 1
        )
        self._bitmaps = np.packbits(parities).view(np.uint64).reshape(num_sets, -1)

        _, lengths = find_runs(shingles)
        shared_lists = (
            to_binary_array(holders.astype(np.int32), lengths_to_offsets(lengths))
            .filter(lengths > 1)
            .dictionary_encode()
        )
        data, byte_offsets = flatten_bytes(shared_lists.dictionary)
        length_order = stable_argsort(np.diff(byte_offsets))
        lengths = np.diff(byte_offsets)[length_order] // 4
        set_ids = data.view(np.int32)[
            expand_ranges(byte_offsets[length_order] // 4, lengths)
        ]
        self._weights = np.bincount(shared_lists.indices.to_numpy())[length_order]
        self._members = memoryview(set_ids)
        self._list_offsets = lengths_to_offsets(lengths).tolist()
        self._postings = get_parent_indices(lengths) * num_sets + set_ids
        self._lists_by_set = get_parent_indices(lengths)[stable_argsort(set_ids)]
        self._set_offsets = lengths_to_offsets(np.bincount(set_ids, minlength=num_sets))

    def _required(self, query: int, candidates: np.ndarray | int) -> np.ndarray:
        """Return the minimum overlap with `query` that each candidate needs to reach the similarity threshold."""
        return -(
            -(self.sizes[query] + self.sizes[candidates])
            * self._share.numerator
            // self._share.denominator
        )

    def possible(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size and bitmap filters. There are no false negatives."""
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(1, dtype=np.int64)
        query_size = self.sizes[query]
        candidate_sizes = self.sizes[candidates]
        max_overlap = np.minimum(
            np.minimum(query_size, candidate_sizes),
            (query_size + candidate_sizes - distances) // 2,
        )
        return candidates[max_overlap >= self._required(query, candidates)]

    def similar(self, query: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (candidate, exact overlap) for each candidate that reaches the similarity threshold with `query`.

        Uses DivideSkip. `candidates` must be sorted.
        """
        list_ids = self._lists_by_set[
            self._set_offsets[query] : self._set_offsets[query + 1]
        ]
        if not len(candidates) or not len(list_ids):
            return
        offsets = self._list_offsets
        weights = self._weights[list_ids]
        min_overlap = int(self._required(query, candidates).min())
        max_len = offsets[list_ids[-1] + 1] - offsets[list_ids[-1]]
        is_long = weights[::-1].cumsum()[::-1] <= min(
            min_overlap - 1, min_overlap / (_PROBE_COST * math.log2(max_len) + 1)
        )
        long_base_keys = list_ids[is_long] * len(self.sizes)
        long_weights = weights[is_long]

        short_lists = [
            self._members[offsets[i] : offsets[i + 1]]
            for i in list_ids[~is_long].tolist()
        ]
        short_threshold = min_overlap - int(long_weights.sum())
        for candidate, overlap in merge_skip(
            short_lists,
            weights[~is_long].tolist(),
            short_threshold,
            candidates.tolist(),
        ):
            probes = long_base_keys + candidate
            found = (
                self._postings.take(self._postings.searchsorted(probes), mode="clip")
                == probes
            )
            overlap += int(long_weights[found].sum())
            if overlap >= self._required(query, candidate):
                yield candidate, overlap
