"""Trigram model shards, stored as tries of Elias-Fano sequences in memory-mapped files.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017). Each level lists the
children of the previous level's nodes, with monotone pointers to the start of each node's children. Child ids are
relative to their context and offset by the previous node's last value, so the whole level is also monotone.

Word ids are hashes, which avoids joining the corpus with a vocabulary. Each n-gram is packed into a 64-bit *key*:
either a flag and 63 bits of a word hash, or three short word ids. Ids only need to distinguish siblings within a
shard, and the second id is a hash of the first two words. Even after the most frequent word, the collision rate is
only about 1 in 2,000, which matters less than the quantisation error of the probabilities.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs

from tillroll.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    expand_ranges,
    find_runs,
)
from tillroll.llm.elias_fano import EliasFano, encode
from tillroll.storage import arrow_location

_FIRST_BITS = 12
_SECOND_BITS = 26
_THIRD_BITS = 25
_WORD_FLAG = np.uint64(1 << 63)
# Absolute discount per distinct trigram, reserved for unseen words. Below 1, so discounted counts stay positive.
_DISCOUNT = 0.75
# Pseudocount that each context reserves for unseen words, in addition to the discounts.
_STRENGTH = 1


@dataclass(frozen=True)
class Quantiser:
    """Log-scale 8-bit quantiser for probabilities from `least` to 1. Code 0 represents zero."""

    least: float

    def codes(self, probabilities: np.ndarray) -> np.ndarray:
        return (
            1
            + np.clip(np.rint(np.log(probabilities) / np.log(self.least) * 254), 0, 254)
        ).astype(np.uint8)

    def values(self, codes: np.ndarray) -> np.ndarray:
        return np.append(0.0, np.geomspace(1, self.least, 255))[codes]


CONDITIONAL_QUANTISER = Quantiser((1 - _DISCOUNT) * 1e-7)
BACKOFF_QUANTISER = Quantiser(1e-3)


def make_word_keys(hashes: np.ndarray) -> np.ndarray:
    return hashes | _WORD_FLAG


def make_trigram_keys(
    first_hashes: np.ndarray, bigram_hashes: np.ndarray, third_hashes: np.ndarray
) -> np.ndarray:
    context = first_hashes >> (64 - _FIRST_BITS) << _SECOND_BITS | bigram_hashes >> (
        64 - _SECOND_BITS
    )
    return context << _THIRD_BITS | third_hashes >> (64 - _THIRD_BITS)


def _encode_level(
    name: str, ids: np.ndarray, child_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode a trie level from its child ids, sorted within each parent, and the number of children per parent."""
    pointers = lengths_to_offsets(child_counts)
    last_ids = np.where(child_counts > 0, np.append(0, ids)[pointers[1:]] + 1, 0)
    monotone_ids = ids + 1 + np.repeat(lengths_to_offsets(last_ids)[:-1], child_counts)
    return {
        f"{name}_pointers": encode(pointers),
        f"{name}_ids": encode(np.append(0, monotone_ids)),
    }


def build_trie_arrays(
    keys: np.ndarray, counts: np.ndarray, bigram_quantiser: Quantiser
) -> dict[str, np.ndarray]:
    """Build a shard's arrays from its sorted distinct keys and their counts.

    Trigrams are smoothed by absolute discounting. Singletons are not pruned: every trigram gets a node and a probability.
    """
    num_trigrams = np.searchsorted(keys, _WORD_FLAG)
    trigrams = keys[:num_trigrams].view(np.int64)
    trigram_counts = counts[:num_trigrams]
    starts, num_continuations = find_runs(trigrams >> _THIRD_BITS)
    bigrams = trigrams[starts] >> _THIRD_BITS
    bigram_counts = np.diff(
        lengths_to_offsets(trigram_counts)[lengths_to_offsets(num_continuations)]
    )
    first_starts, first_child_counts = find_runs(bigrams >> _SECOND_BITS)
    return {
        "words": encode(keys[num_trigrams:] - _WORD_FLAG),
        "word_totals": encode(lengths_to_offsets(counts[num_trigrams:])),
        **_encode_level(
            "first",
            bigrams[first_starts] >> _SECOND_BITS,
            np.array([len(first_starts)]),
        ),
        **_encode_level("second", bigrams % (1 << _SECOND_BITS), first_child_counts),
        **_encode_level("third", trigrams % (1 << _THIRD_BITS), num_continuations),
        "bigram": bigram_quantiser.codes(bigram_counts * bigram_quantiser.least),
        "backoff": BACKOFF_QUANTISER.codes(
            (_DISCOUNT * num_continuations + _STRENGTH) / (bigram_counts + _STRENGTH)
        ),
        "trigram": CONDITIONAL_QUANTISER.codes(
            (trigram_counts - _DISCOUNT)
            / (bigram_counts[get_parent_indices(num_continuations)] + _STRENGTH)
        ),
    }


def save(arrays: dict[str, np.ndarray], uri: str) -> None:
    """Write a shard to a unique temporary path and move it into place, so task retries are idempotent."""
    file_system, path = arrow_location(uri)
    batch = pa.record_batch(
        {
            name: pa.array([values.tobytes()], pa.large_binary())
            for name, values in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    file_system.move(temp_path, path)


class Trie:
    """Reader for a saved shard. Locally mounted files are memory-mapped; others are read into memory."""

    def __init__(self, uri: str) -> None:
        file_system, path = arrow_location(uri)
        is_local = isinstance(file_system, arrow_fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            self._arrays = pa.ipc.open_file(source).get_batch(0)

    def _array(self, name: str, dtype: type = np.uint8) -> np.ndarray:
        return np.frombuffer(self._arrays[name][0].as_buffer(), dtype)

    def _sequence(self, name: str) -> EliasFano:
        return EliasFano(self._array(name, np.uint64))

    def _children(
        self, level: str, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (parent, child id) pairs and return the indices of the matching pairs and their child nodes."""
        pointers = self._sequence(f"{level}_pointers")
        children = self._sequence(f"{level}_ids")
        starts, lengths = find_runs(parents)
        child_starts, child_ends = (
            pointers.at(parents[starts] + offset).view(np.int64) for offset in (0, 1)
        )
        targets = np.repeat(children.at(child_starts) + 1, lengths) + ids
        positions = children.successor(targets)
        in_range = np.flatnonzero(positions <= np.repeat(child_ends, lengths))
        matched = in_range[children.at(positions[in_range]) == targets[in_range]]
        return matched, positions[matched] - 1

    def _word_counts(self, hashes: np.ndarray) -> np.ndarray:
        words = self._sequence("words")
        cumulative_counts = self._sequence("word_totals")
        return cumulative_counts.at(words.successor(hashes + 1)) - cumulative_counts.at(
            words.successor(hashes)
        )

    def look_up(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Look up sorted keys. Word keys get a `count`; trigram keys get a `trigram` code and the `bigram` and `backoff`
        codes of their first two words. Unseen n-grams have probability 0, and unseen contexts have backoff weight 1.
        """
        num_trigrams = np.searchsorted(keys, _WORD_FLAG)
        trigrams = keys[:num_trigrams]
        count = np.zeros(len(keys), np.uint64)
        count[num_trigrams:] = self._word_counts(keys[num_trigrams:] - _WORD_FLAG)
        bigram, backoff, trigram = (
            np.full(len(keys), code, np.uint8) for code in (0, 1, 0)
        )

        first_ids = trigrams >> (_SECOND_BITS + _THIRD_BITS)
        starts, lengths = find_runs(first_ids)
        matched, nodes = self._children(
            "first", np.zeros(len(starts), np.int64), first_ids[starts]
        )
        query_indices = expand_ranges(starts[matched], lengths[matched])
        second_ids = trigrams[query_indices] >> _THIRD_BITS & ((1 << _SECOND_BITS) - 1)
        matched, nodes = self._children(
            "second", np.repeat(nodes, lengths[matched]), second_ids
        )
        query_indices = query_indices[matched]
        bigram[query_indices], backoff[query_indices] = (
            self._array("bigram")[nodes],
            self._array("backoff")[nodes],
        )
        matched, nodes = self._children(
            "third", nodes, trigrams[query_indices] & ((1 << _THIRD_BITS) - 1)
        )
        trigram[query_indices[matched]] = self._array("trigram")[nodes]
        return {
            "count": count,
            "bigram": bigram,
            "backoff": backoff,
            "trigram": trigram,
        }
