"""The structures that tasks build, each against the plainest way to the same answer."""

from __future__ import annotations

import os
import random
from bisect import bisect_left
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_text, generate_corpus
from tillroll.llm.arrays import stable_argsort
from tillroll.llm.decontamination import HammingIndex, compute_simhashes
from tillroll.llm.divide_skip import ShingleIndex, merge_skip
from tillroll.llm.elias_fano import EliasFano, encode
from tillroll.llm.jaccard_join import build_shingle_sets
from tillroll.llm.licenses import align, winnow
from tillroll.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillroll.llm.texts import Words

deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
wide_range_integers = st.one_of(
    st.integers(0, 300), st.integers(0, 2**63 - 1), st.integers(2**62, 2**62 + 9)
)


@deterministic_settings
@given(st.lists(wide_range_integers))
def test_the_order_of_any_keys_is_stable(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_words_have_equal_hashes_exactly_if_they_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{'a' * size}{end} {'A' * size}"
            for size in range(1, 42)
            for end in "b\x00"
        ),
    ]
    words = Words.of(pa.array(texts))
    expected = [brute_force.words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(words.hashes().tolist(), sum(expected, [])))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def assert_suffixes_sorted(text: bytes) -> None:
    data = np.frombuffer(text, np.uint8)
    order = build_suffix_array(data)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert order.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    shared = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert compute_permuted_lcp(data, order)[order].tolist() == shared


@deterministic_settings
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"abaab", b"b" * 9]), max_size=80
    )
)
def test_suffixes_of_few_symbols(parts):
    assert_suffixes_sorted(b"".join(parts))


def test_suffixes_of_texts_long_enough_for_array_steps():
    rng = random.Random(1)
    assert_suffixes_sorted(
        (
            generate_random_text(rng, 1500) + generate_random_text(rng, 60, "ab") * 4
        ).encode()
    )


@deterministic_settings
@given(st.lists(wide_range_integers).map(sorted), st.lists(wide_range_integers))
def test_an_elias_fano_sequence_gives_back_its_values_and_their_successors(
    values, probes
):
    sequence, probes = EliasFano(encode(np.array(values, np.uint64))), probes + values
    assert sequence.at(np.arange(len(values))).tolist() == values
    assert sequence.successor(np.array(probes, np.uint64)).tolist() == [
        bisect_left(values, probe) for probe in probes
    ]


def test_an_elias_fano_sequence_takes_two_bits_more_than_its_gaps():
    assert 8 * encode(np.arange(100_000) * 1024).nbytes < 100_000 * 12.1


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 30)).map(sorted), st.integers(1, 4)),
        min_size=1,
        max_size=8,
    ),
    st.integers(1, 12),
    st.sets(st.integers(0, 30)).map(sorted),
)
def test_merging_finds_all_candidates_that_reach_the_threshold(
    weighted, threshold, candidates
):
    totals = [
        (candidate, sum(weight for ids, weight in weighted if candidate in ids))
        for candidate in candidates
    ]
    assert list(merge_skip(*zip(*weighted), threshold, candidates)) == [
        pair for pair in totals if pair[1] >= threshold
    ]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_divide_skip_finds_every_similar_set_and_the_filters_lose_none(percent):
    docs = list(
        enumerate(text for _, text in generate_corpus(1) if brute_force.words(text))
    )
    index = ShingleIndex(
        *build_shingle_sets(pa.array(text for _, text in docs), 5),
        len(docs),
        Fraction(percent, 100),
    )
    found = [
        (other, query)
        for query, _ in docs
        for other, _ in index.similar(query, np.arange(query))
    ]
    assert sorted(found) == [
        link[:2] for link in brute_force.find_jaccard_pairs(docs, percent)
    ]
    assert all(
        other in index.possible(query, np.arange(query)) for other, query in found
    )


@pytest.mark.parametrize("radius", [0, 7, 8, 23])
def test_the_multi_index_finds_every_fingerprint_within_the_radius(radius):
    rng = random.Random(radius)
    stored = [rng.getrandbits(64) for _ in range(300)]
    asked = [
        value
        ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1)))
        for value in stored
    ]
    groups = np.arange(300) % 2
    found = HammingIndex(np.array(stored, np.uint64), groups, radius).within_radius(
        np.array(asked, np.uint64), groups
    )
    pairs = ((one, other) for one in range(300) for other in range(one % 2, 300, 2))
    assert list(found) == [
        (one, other)
        for one, other in pairs
        if (asked[one] ^ stored[other]).bit_count() <= radius
    ]


def test_a_simhash_bit_is_the_weighted_majority():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 50, np.uint64)
    weights = rng.integers(1, 30, 50)
    starts = np.array([30, 0, 5, 44])
    ends = np.array([40, 20, 25, 45])
    votes = np.where(
        hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1,
        weights[:, None],
        -weights[:, None],
    )
    majorities = (
        np.flatnonzero(votes[start:end].sum(0) > 0).tolist()
        for start, end in zip(starts, ends)
    )
    assert compute_simhashes(hashes, weights, starts, ends).tolist() == [
        sum(1 << bit for bit in bits) for bits in majorities
    ]


def test_winnowing_takes_the_smallest_of_every_window():
    assert winnow(np.array([7, 4, 9, 4, 8, 8, 8, 1]), 3).tolist() == [1, 3, 6, 7]
    assert winnow(np.array([5, 6]), 3).tolist() == [0]


def test_an_alignment_bridges_gaps_only_within_its_band():
    template = [1, 2, 3, 4, 5, 6, 7]
    text = [9, 1, 2, 3, 4, 9, 9, 5, 6, 7]
    assert align(template, text, range(0, 4)) == (12, 0b1111111, 1, 9)
    assert align(template, text, range(0, 3)) == (8, 0b1111, 1, 4)
