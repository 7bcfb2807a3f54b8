"""Tests for repeated spans, near duplicates and benchmark leaks, using synthetic texts and brute-force references."""

from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    collect_rows,
    generate_corpus,
)
from tillroll.llm.decontamination import (
    benchmark_leaks,
    flag_contamination,
    decontaminate,
    fewest_edits,
)
from tillroll.llm.jaccard_join import JaccardJoin, remove_near_duplicates
from tillroll.llm.repeats import repeated_spans, remove_repeated_spans


@pytest.mark.parametrize("width, hot_segments", [(50, 1000), (50, 3), (9, 20)])
def test_repeated_spans_match_brute_force_across_buckets_and_shards(
    spark, width, hot_segments
):
    rng = random.Random(2)
    long_text = generate_random_text(rng, 30_000)
    passage = generate_random_text(rng, 30)
    docs = [
        *generate_corpus(2),
        (1, long_text),
        (2, long_text[90_000:90_200]),
        (2, passage),
        (2, passage),
        (None, passage),
    ]
    spans_df = repeated_spans(
        create_documents_df(spark, docs),
        width,
        bucket_bytes=30_000,
        hot_segments=hot_segments,
    )
    assert_rows_equal(spans_df, brute_force.find_repeated_spans(docs, width))


def test_repeated_spans_handle_megabytes_of_repetition_in_one_document(spark):
    phrase = generate_random_text(random.Random(6), 30) + ". "
    docs = [
        (1, phrase[20:110]),
        (2, phrase * 6000),
        (3, "x" * 500_000),
        (4, "x" * 400_001 + phrase * 2),
    ]
    assert_rows_equal(
        repeated_spans(create_documents_df(spark, docs), hot_segments=400),
        brute_force.find_repeated_spans(docs),
    )


def test_repeated_span_requires_fifty_bytes_in_one_earlier_document(spark):
    text = "".join(map(chr, range(40, 120)))
    docs = [
        (1, text[:40]),
        (2, text[40:]),
        (3, text + text),
        (4, text[:49]),
        (5, f"~{text[:50]}~"),
    ]
    spans_df = repeated_spans(create_documents_df(spark, docs)).select(
        "doc_id", "spans"
    )
    assert_rows_equal(
        spans_df, [(1, []), (2, []), (3, []), (4, []), (5, [{"start": 1, "end": 51}])]
    )


def test_span_removal_preserves_character_boundaries_and_columns(spark):
    passage = generate_random_text(random.Random(3), 20)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"é{passage}é"),
            (2, f"©{passage}è"),
            (3, passage),
            (4, None),
            (None, "own"),
        ],
    )
    deduped_df = remove_repeated_spans(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, f"é{passage}é"), (2, "©è"), (4, ""), (None, "own")]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "kept", "bucket"),
        [(*row, "clash", "clash") for row in expected],
    )


@pytest.fixture(scope="module")
def crowded() -> list[tuple]:
    """Return a skewed corpus: a third of the rows are edited copies of one text, many near the Jaccard threshold."""
    rng = random.Random(4)
    original = generate_random_text(rng, 150)
    return [
        *generate_corpus(4),
        *(
            (doc_id, apply_random_edits(rng, original, rng.randint(0, 4)))
            for doc_id in range(70)
        ),
    ]


@pytest.fixture(scope="module")
def finely_split(spark, crowded) -> JaccardJoin:
    return JaccardJoin(
        create_documents_df(spark, [*crowded, (None, crowded[-1][1])]),
        bucket_bytes=20_000,
        part_shingles=800,
    )


def test_components_match_brute_force_when_blocks_are_split(finely_split, crowded):
    assert_rows_equal(
        finely_split.components(), brute_force.find_jaccard_components(crowded)
    )


def test_links_and_membership_cover_all_similar_pairs(finely_split, crowded):
    shingles_by_id = {
        doc_id: brute_force.build_shingles(text) for doc_id, text in crowded
    }
    min_ids = {
        shingles_by_id[doc_id]: doc_id
        for doc_id in sorted(shingles_by_id, reverse=True)
        if shingles_by_id[doc_id]
    }
    canonical_ids = {
        doc_id: min_ids.get(shingles, doc_id)
        for doc_id, shingles in shingles_by_id.items()
    }
    assert_rows_equal(
        finely_split.membership(),
        [
            (doc_id, len(shingles_by_id[doc_id]), canonical_ids[doc_id])
            for doc_id in shingles_by_id
        ],
    )
    assert_rows_equal(
        finely_split.links(),
        brute_force.find_jaccard_pairs(
            [row for row in crowded if canonical_ids[row[0]] == row[0]]
        ),
    )


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    twelve_words, eleven_words = (
        [f"{letter}{i}" for i in range(size)] for letter, size in (("a", 12), ("b", 11))
    )
    texts = [
        twelve_words,
        [*twelve_words, "x", "y"],
        eleven_words,
        [*eleven_words, "x", "y"],
        ["Short"],
        ["sHORT"],
        [],
        [],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    docs_df = create_documents_df(spark, [*rows, rows[0], (None, "nameless")])
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "row"),
        [(doc_id, "clash") for doc_id in (0, 2, 3, 4, 6, 7)],
    )


def test_benchmark_leaks_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        generate_random_text(rng, size) for size in (3, 5, 8, 20, 20, 60, 60, 150)
    ] + ["ab " * 9]
    items = [*enumerate(texts), (3, texts[3]), (None, texts[4]), (20, None), (21, "")]
    passages = [
        apply_random_edits(rng, text, n_edits)
        for text in texts
        for n_edits in (0, 1, 1, 2, 4)
    ]
    embedded = [
        f"{generate_random_text(rng, rng.choice([0, 40]))} {passage.upper()}, {generate_random_text(rng, 9)}"
        for passage in passages
    ]
    halves = [" ".join(texts[5].split()[:30]), " ".join(texts[5].split()[30:])]
    docs = [
        *enumerate(
            [
                *passages,
                *embedded,
                *halves,
                *EDGE_CASE_TEXTS,
                generate_random_text(rng, 20_000),
            ]
        )
    ]
    docs += [(None, texts[2]), (0, texts[2])]
    leaks_df = benchmark_leaks(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, "item_id text"),
        index_bytes=2000,
    )
    assert_rows_equal(
        leaks_df.drop("start", "end"), brute_force.find_benchmark_leaks(docs, items)
    )


def test_reports_leak_span_and_drops_contaminated_document(spark):
    item = "What is the capital of the land of Oz?"
    benchmark_df = create_documents_df(spark, [(7, item)], "item_id text")
    docs_df = create_documents_df(
        spark,
        [
            (1, f"Été\u00a0“{item.lower()}” More."),
            (2, "What is the capital of France?"),
            (3, None),
        ],
    )
    assert collect_rows(benchmark_leaks(docs_df, benchmark_df)) == [
        (1, 7, 1.0, 5, 5 + len(item) - 1)
    ]
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df), collect_rows(docs_df.where("doc_id > 1"))
    )
    assert_rows_equal(
        flag_contamination(docs_df, benchmark_df.limit(0)),
        [(doc_id, False, [], 0.0) for doc_id in (1, 2, 3)],
    )


def test_leak_detection_is_case_insensitive_across_scripts(spark):
    items = [
        "Qué año llegó él allí",
        "Wie groß ist die Straße außen",
        "Ποιος είναι ο δρόμος προς εμάς",
        "Где стоит этот старый дом",
    ]
    # Each of these uppercase letters has a different byte length than its lowercase form.
    prefix = "İ Ⱥ ẞ ẞ "
    docs_df = create_documents_df(
        spark, [(i, f"{prefix}{item.upper()}!!") for i, item in enumerate(items)]
    )
    leaks_df = benchmark_leaks(
        docs_df, create_documents_df(spark, enumerate(items), "item_id text")
    )
    end_offsets = [len(prefix + item.upper()) for item in items]
    assert_rows_equal(
        leaks_df, [(i, i, 1.0, len(prefix), end) for i, end in enumerate(end_offsets)]
    )


def test_partial_leak_requires_clamped_half_of_item_in_one_window(spark):
    rng = random.Random(6)
    items = short, medium, long = [
        generate_random_text(rng, size).split() for size in (12, 21, 60)
    ]
    partial_leaks = [
        short[:8],
        medium[:5] + medium[-6:],
        long[20:33],
        long[:7] + long[-6:],
    ]
    non_leaks = [
        short[:7],
        medium[:5] + medium[-5:],
        long[20:32],
        long[:6] * 9,
        [*long[:7], generate_random_text(rng, 60), *long[-6:]],
    ]
    docs = [
        *enumerate(
            [
                *(
                    f"{generate_random_text(rng, 40)} {' '.join(fragment)}"
                    for fragment in partial_leaks + non_leaks
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    benchmark = [*enumerate(map(" ".join, items))]
    leaks_df = benchmark_leaks(
        create_documents_df(spark, docs),
        create_documents_df(spark, benchmark, "item_id text"),
        parts=True,
    )
    assert_rows_equal(
        leaks_df.drop("start", "end"),
        brute_force.find_benchmark_leaks(
            docs[: len(partial_leaks)], benchmark, threshold=0
        ),
    )


def test_substring_edit_distance_matches_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert fewest_edits(pattern, text) == brute_force.min_substring_edit_distance(
            pattern, text
        )


def test_edited_leaks_match_brute_force_alignment(spark):
    rng = random.Random(8)
    items = [generate_random_text(rng, size) for size in (9, 10, 15, 24, 70)]
    passages = [
        apply_random_edits(rng, item, n_edits)
        for item in items
        for n_edits in (0, 1, 2, 3, 5, 8, 16, 24) * 2
    ]
    texts = [
        *passages,
        *(
            f"{generate_random_text(rng, 30)} {passage} {generate_random_text(rng, 9)}"
            for passage in passages
        ),
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        (doc_id, item_id, similarity)
        for doc_id, item_id, similarity in brute_force.find_benchmark_leaks(
            [*enumerate(texts)], [*enumerate(items)], threshold=0
        )
        if similarity >= 0.8
        or brute_force.min_substring_edit_distance(
            item := items[item_id].split(), texts[doc_id].split()
        )
        < len(item) // 5
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = create_documents_df(spark, enumerate(items), "item_id text")
    assert_rows_equal(
        benchmark_leaks(docs_df, benchmark_df, edited=True).drop("start", "end"),
        expected,
    )
