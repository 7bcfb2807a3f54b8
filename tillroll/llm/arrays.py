"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _SPLITMIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine 64-bit columns into one 64-bit hash per row. Column order affects the result."""
    hashes = np.full(len(columns[0]), _GOLDEN_GAMMA)
    for column in columns:
        hashes ^= column
        hashes *= _SPLITMIX_MULTIPLIER_1
        hashes ^= hashes >> 29
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including `len(data)`, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of positions."""
    positions = (starts + lengths - lengths.cumsum(dtype=np.int64)).repeat(lengths)
    positions += np.arange(len(positions))
    return positions


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence independently of its neighbours. Empty sequences sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integer keys.

    NumPy uses radix sort for keys of up to 16 bits. For wider keys, sort is ten times faster than argsort, so each
    index is packed into the low bits of its key. A second sort corrects the order if any truncated key bits mattered.
    """
    key_bits = int(keys.max(initial=0)).bit_length()
    index_bits = len(keys).bit_length()
    if key_bits <= 16:
        return np.argsort(
            keys.astype(np.uint8 if key_bits <= 8 else np.uint16, copy=False),
            kind="stable",
        )
    truncated_bits = max(key_bits + index_bits - 64, 0)
    packed = keys.astype(np.uint64, copy=False) >> truncated_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & ((1 << index_bits) - 1)
    if (
        truncated_bits
        and ((nearly_sorted := keys[order])[1:] < nearly_sorted[:-1]).any()
    ):
        return order[np.argsort(nearly_sorted, kind="stable")]
    return order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in ascending key order, and the integer code of each element."""
    order = stable_argsort(keys)
    starts, lengths = find_runs(keys[order])
    codes = np.empty(len(keys), np.int64)
    codes[order] = get_parent_indices(lengths)
    return order[starts], codes


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the integer values for each key."""
    order = stable_argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.diff(
        lengths_to_offsets(values[order])[np.append(starts, len(keys))]
    )


def find_join_indices(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `keys` and `sorted_keys` of their inner join, in ascending key order."""
    order = stable_argsort(keys)
    match_starts = np.searchsorted(sorted_keys, keys[order])
    match_counts = np.searchsorted(sorted_keys, keys[order], "right") - match_starts
    return np.repeat(order, match_counts), expand_ranges(match_starts, match_counts)


class HashIndex:
    """An inverted index over 64-bit hashes, with a bucket occupancy prefilter for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._entries = stable_argsort(hashes)
        self._hashes = hashes[self._entries]
        self._shift = 64 - max(len(hashes).bit_length() + 4, 16)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `hashes` and the entry index of every match."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        query_idx, match_idx = find_join_indices(self._hashes, hashes[candidates])
        return candidates[query_idx], self._entries[match_idx]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, except those that only touch at one of `boundaries`. Output is sorted."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] + np.isin(starts[1:], boundaries) > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column. Nulls are treated as empty."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of `data` between consecutive offsets in a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy slices of `data` into a binary array, in batches because the indices use more memory than the values."""
    batches = (
        slice(batch_start, batch_start + 4096)
        for batch_start in range(0, len(starts), 4096)
    )
    gathered = [data[expand_ranges(starts[batch], lengths[batch])] for batch in batches]
    return to_binary_array(
        np.concatenate([data[:0], *gathered]), lengths_to_offsets(lengths)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
