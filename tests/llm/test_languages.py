"""Tests for the language model and language identifier, using synthetic languages."""

from __future__ import annotations

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_documents_df,
    generate_random_text,
    collect_rows,
    generate_corpus,
)
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.language_model import LanguageModel

ALPHABETS = {"north": "aeiklmnst", "south": "aeioubdrç", "east": "αβγδεκλμο"}


@pytest.mark.parametrize(
    "context",
    [(), (None,), (b"a",), (b"new",), (None, b"a"), (b"a", b"b"), (b"new", b"a")],
)
def test_reference_probabilities_sum_to_one_in_every_context(context):
    model = brute_force.TrigramModel(["a b a b c", "a b a", "", "c"])
    assert sum(
        model.probability(word, *context) for word in [*model.vocabulary, b"new"]
    ) == pytest.approx(1)


def test_reloaded_sharded_model_matches_reference_scores(spark, tmp_path):
    train_docs = [
        *generate_corpus(1),
        (1, generate_random_text(random.Random(1), 20_000, "ab")),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = [*train_docs, *generate_corpus(2, 20)]
    LanguageModel.fit(
        create_documents_df(spark, train_docs), str(tmp_path), shard_bytes=20_000
    )
    model = LanguageModel.load(spark, str(tmp_path))
    reference = brute_force.TrigramModel([text for _, text in train_docs])
    assert (model.tokens, model.vocabulary) == (
        reference.tokens,
        len(reference.vocabulary),
    ) and model.shards > 5

    rows = collect_rows(
        model.score(create_documents_df(spark, docs), bucket_bytes=40_000)
    )
    texts = dict(docs)
    assert len(rows) == len(docs)
    for doc_id, *actual in rows:
        n_tokens, n_known, base_score, score = reference.score(texts[doc_id])
        assert actual == [
            n_tokens,
            n_known,
            pytest.approx(base_score, rel=1e-12),
            pytest.approx(score, abs=0.02 * n_tokens),
        ]


def test_trigram_seen_once_scores_higher_than_unseen_trigram(spark, tmp_path):
    model = LanguageModel.fit(
        create_documents_df(spark, [(1, "a b c e"), (2, "x b d e")]), str(tmp_path)
    )
    scores = dict(
        collect_rows(
            model.score(
                create_documents_df(spark, [(1, "a b c"), (2, "a b d")])
            ).select("doc_id", "score")
        )
    )
    assert scores[1] > scores[2] + 0.1


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = LanguageModel.fit(create_documents_df(spark, []), str(tmp_path))
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_random_text(rng, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for doc_id in range(30)
    ]
    edge_case_rows = [
        (None, None, "north"),
        (1, "unlabelled", None),
        *[(2, "mnst " * 9, "south")] * 2,
    ]
    return create_documents_df(spark, rows + edge_case_rows, "doc_id text lang")


@pytest.fixture(scope="module")
def identifier(labelled) -> LanguageIdentifier:
    return LanguageIdentifier.fit(labelled)


def test_unseen_words_are_classified_by_character_features(spark, identifier):
    rng = random.Random(3)
    labels = dict(enumerate([*ALPHABETS] * 40))
    docs = [
        (
            doc_id,
            generate_random_text(rng, 6, ALPHABETS[lang]).replace(" ", "", 3).upper(),
        )
        for doc_id, lang in labels.items()
    ]
    assert_rows_equal(
        identifier.predict(create_documents_df(spark, docs)).drop("score"),
        labels.items(),
    )


def test_known_word_outweighs_character_features(spark, identifier):
    predictions_df = identifier.predict(
        create_documents_df(spark, [(1, "«Mnst»!"), (2, "tsnmlk")])
    ).drop("score")
    assert_rows_equal(predictions_df, [(1, "south"), (2, "north")])


def test_texts_without_letters_or_in_an_unknown_script_are_rejected(spark, identifier):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(random.Random(4), 20_000, ALPHABETS["east"]),
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    for doc_id, lang, score in collect_rows(identifier.predict(docs_df)):
        assert (lang == "und") == (
            not any(map(str.isalpha, texts[doc_id] or ""))
        ) and 0 <= score <= 1
    filtered_df = identifier.identifiable(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {text for _, text, *_ in collect_rows(filtered_df)} & {
        None,
        "",
        "12345 !!! ???",
        EDGE_CASE_TEXTS[8],
        texts[-1],
    } == {texts[-1]}


def test_training_sample_size_limits_model_size(spark, labelled, identifier):
    small_model = LanguageIdentifier.fit(labelled, max_bytes=3000)
    assert (
        small_model.languages == identifier.languages
        and len(small_model.features) < len(identifier.features) / 4
    )
    empty_model = LanguageIdentifier.fit(labelled.limit(0))
    assert_rows_equal(
        empty_model.predict(create_documents_df(spark, [(None, "words")])),
        [(None, "und", 0.0)],
    )
