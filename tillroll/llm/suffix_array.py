"""Suffix array construction by induced sorting (SA-IS), and longest common prefixes (LCP), for a single shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (DCC 2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (CPM 2009).
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    stable_argsort,
)

_UNFILLED = -1
# Below this many suffixes, a plain loop is faster than a vectorized step.
_VECTORIZE_THRESHOLD = 96


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a sentinel smaller than all other symbols."""
    if np.bincount(symbols).max() == 1:
        return np.argsort(symbols)
    s_type_mask = _is_s_type(symbols)
    lms_positions = np.flatnonzero(s_type_mask[1:] > s_type_mask[:-1]) + 1
    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts them up to the next LMS position.
    _, partially_sorted = _induced_sort(
        symbols, s_type_mask, lms_positions[stable_argsort(symbols[lms_positions])]
    )
    lms_order = lms_index[partially_sorted]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order[lms_order >= 0])
    suffixes = np.concatenate(
        _induced_sort(symbols, s_type_mask, lms_positions[_sort_suffixes(ranks)])
    )
    return suffixes[stable_argsort(symbols[suffixes])]


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The type of a run of equal symbols depends on the symbol after it."""
    starts, lengths = find_runs(symbols)
    run_symbols = symbols[starts]
    return np.repeat(np.append(run_symbols[:-1] < run_symbols[1:], True), lengths)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the dense rank of each LMS substring, given their sorted order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    ties = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    current = expand_ranges(starts[ties], lengths[ties])
    previous = current + np.repeat(starts[ties - 1] - starts[ties], lengths[ties])
    is_new = np.ones(len(order), bool)
    is_new[ties] = np.logical_or.reduceat(
        symbols[current] != symbols[previous], lengths_to_offsets(lengths[ties])[:-1]
    )
    ranks = np.empty(len(order), np.min_scalar_type(is_new.sum()))
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, s_type_mask: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Induce the L-type suffixes in a forward scan from the seeds, then the S-type suffixes in a backward scan."""
    l_suffixes = _induce_pass(symbols, ~s_type_mask, seeds)
    target_mask = np.append(s_type_mask[:-1], False)
    s_suffixes = _induce_pass(
        symbols.max() - symbols,
        target_mask,
        l_suffixes[target_mask[l_suffixes - 1]][::-1],
    )
    return l_suffixes, np.append(s_suffixes, len(symbols) - 1)[::-1]


def _induce_pass(
    symbols: np.ndarray, target_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes in `target_mask` by placing each scanned suffix's predecessor at the head of its own bucket.

    All slots before the first unfilled one are final, so the scan processes them in a single step.
    """
    alphabet_size = int(symbols.max()) + 1
    target_offsets = lengths_to_offsets(
        np.bincount(symbols[target_mask], minlength=alphabet_size)
    )
    heads = (
        target_offsets
        + lengths_to_offsets(np.bincount(symbols[seeds], minlength=alphabet_size))
    )[:-1]
    slots = np.full(target_offsets[-1] + len(seeds), _UNFILLED)
    slots[target_offsets[1:][symbols[seeds]] + np.arange(len(seeds))] = seeds
    slots_view, heads_view, symbols_view, mask_view = map(
        memoryview, (slots, heads, symbols, target_mask)
    )

    cursor, step = 0, _VECTORIZE_THRESHOLD
    while cursor < len(slots):
        lookahead = slots[cursor : cursor + 2 * step]
        min_index = int(lookahead.argmin())
        step = min_index if lookahead[min_index] == _UNFILLED else len(lookahead)
        if step < _VECTORIZE_THRESHOLD:
            step = _VECTORIZE_THRESHOLD
            for suffix in slots_view[cursor : cursor + step]:
                if mask_view[suffix - 1]:
                    symbol = symbols_view[suffix - 1]
                    slots_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
        else:
            predecessors = lookahead[:step] - 1
            predecessors = predecessors[target_mask[predecessors]]
            first_symbols = symbols[predecessors]
            order = stable_argsort(first_symbols)
            starts, lengths = find_runs(first_symbols[order])
            buckets = first_symbols[order[starts]]
            slots[expand_ranges(heads[buckets], lengths)] = predecessors[order]
            heads[buckets] += lengths
        cursor += step
    return slots[target_mask[slots]]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """For each position, return the LCP length in bytes of its suffix and the preceding suffix in `suffix_array`.

    Only irreducible values, where the two suffixes are preceded by different bytes, require a comparison. Every
    other value is one less than the value at the previous position.
    """
    size = len(data)
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.append(size, suffix_array)[:-1]
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (previous[1:] != previous[:-1] + 1) | (
        data[:-1] != data[previous[1:] - 1]
    )
    positions = np.flatnonzero(is_irreducible)
    prev_positions = previous[positions]
    max_lcp = size - np.maximum(positions, prev_positions)

    words = sliding_uint64(data)
    lcp = np.zeros(len(positions), np.int64)
    active = np.flatnonzero(max_lcp)
    while len(active):
        diff_bits = (
            words[positions[active] + lcp[active]]
            ^ words[prev_positions[active] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    return np.repeat(
        positions + np.minimum(lcp, max_lcp), np.diff(positions, append=size)
    ) - np.arange(size)
