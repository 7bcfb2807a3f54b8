"""Word-based language identification with backoff to progressively shorter character n-grams.

See Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A
word is a lowercased run of letters. Words in any language's vocabulary are scored by their log frequency in each
language. Out-of-vocabulary words are padded with spaces and get the mean score of their longest known n-grams.

These scores only rank the trained languages. Texts in other languages are detected by their *familiarity*: the
fraction of letters in known words, with out-of-vocabulary words weighted by their fraction of known 5-grams.
Words with an ASCII letter adjacent to a digit, as in a hex digest, count as unfamiliar.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    every,
    inline,
    octet_length,
    percentile,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import (
    combine_hashes,
    factorize,
    find_join_indices,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    expand_ranges,
    find_runs,
    to_struct_array,
    segmented_sum,
    sum_by_key,
)
from tillroll.llm.texts import (
    NON_LETTER_TRANSLATION,
    Words,
    iter_text_batches,
    make_batched_text_udf,
    sanitize_text,
)
from tillroll.session import get_default_parallelism
from tillroll.storage import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_WORD_LEVEL = 0
# Feature levels in backoff order: whole words, then character n-grams of these lengths.
_NGRAM_LEVELS = (_WORD_LEVEL, 5, 4, 3, 2, 1)
# Log10 probability assigned to a feature that is absent from a language's training data.
_UNSEEN_LOG_PROB = -7.0
# Minimum number of held-out texts needed to estimate a language's baseline familiarity.
_CALIBRATION_TEXTS = 5
# Upper bound on three standard deviations of one word's familiarity. For a text, it scales by 1 / sqrt(word count).
_CHANCE = 1.5


def _is_adjacent_to_digit(tokens: Words) -> np.ndarray:
    is_digit = tokens.original - ord("0") < 10
    is_letter = tokens.folded - ord("a") < 26
    is_transition = np.zeros(len(is_digit) + 1, bool)
    is_transition[1:-1] = is_digit[1:] & is_letter[:-1] | is_letter[1:] & is_digit[:-1]
    is_transition[tokens.text_offsets] = False
    return is_transition[tokens.starts] | is_transition[tokens.starts + tokens.lengths]


@dataclass(frozen=True)
class _TokenWords:
    """Words extracted from a text batch's distinct tokens. For speed, tokens are split on ASCII delimiters only."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    token_of_word: np.ndarray
    tokens: np.ndarray
    text_offsets: np.ndarray
    touches_digit: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenWords:
        raw_tokens = Words.of(texts, NON_LETTER_TRANSLATION)
        first_indices, token_ids = factorize(raw_tokens.hashes())
        lengths = raw_tokens.lengths[first_indices]
        delimited = np.insert(
            raw_tokens.folded[expand_ranges(raw_tokens.starts[first_indices], lengths)],
            lengths_to_offsets(lengths),
            ord(" "),
        )
        normalized = unicodedata.normalize("NFC", delimited.tobytes().decode()).lower()
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        starts, lengths = (values[1::2] for values in find_runs(is_letter))
        token_of_word = (
            np.searchsorted(np.flatnonzero(code_points == ord(" ")), starts) - 1
        )
        letters = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
        return cls(
            letters,
            starts,
            lengths,
            token_of_word,
            token_ids,
            raw_tokens.offsets,
            _is_adjacent_to_digit(raw_tokens),
        )

    def per_use(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the weights of the selected words within each token occurrence. Weights default to 1."""
        return np.bincount(
            self.token_of_word[word_indices], weights, self.tokens.max(initial=0) + 1
        )[self.tokens]

    def features(
        self, level: int, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' feature hashes at `level`, and each feature's index into `word_indices`."""
        starts = self.starts[word_indices]
        lengths = self.lengths[word_indices]
        if level == _WORD_LEVEL:
            positions = expand_ranges(np.zeros_like(starts), lengths)
            letter_hashes = mix64(
                self.points[positions + np.repeat(starts, lengths)]
                | positions.view(np.uint64) << 32
            )
            return np.add.reduceat(
                letter_hashes, lengths_to_offsets(lengths)[:-1]
            ), np.arange(len(word_indices))
        padding = int(level > 1)
        counts = np.maximum(lengths + 2 * padding - level + 1, 0)
        ngram_starts = expand_ranges(starts - padding, counts)
        return combine_hashes(
            *(self.points[ngram_starts + offset] for offset in range(level))
        ), get_parent_indices(counts)


def _count_features(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for language, held_out in product(batch["lang"].unique(), (False, True)):
            mask = pc.and_(
                pc.equal(batch["lang"], language), pc.equal(batch["held_out"], held_out)
            )
            for texts in iter_text_batches(batch["text"].filter(mask)):
                token_words = _TokenWords.of(texts)
                word_counts = np.bincount(token_words.tokens)[token_words.token_of_word]
                for level in _NGRAM_LEVELS:
                    hashes, word_indices = token_words.features(
                        level, np.arange(len(word_counts))
                    )
                    hashes, counts = sum_by_key(hashes, word_counts[word_indices])
                    labels = {
                        "lang": pa.repeat(language, len(counts)),
                        "level": np.full(len(counts), level),
                    }
                    labels["held_out"] = np.full(len(counts), held_out)
                    yield pa.record_batch(
                        labels | {"feature": hashes.view(np.int64), "uses": counts}
                    )


def _sample_per_language(
    labelled_df: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts per language in hash order, up to the document or byte limit."""
    num_languages = labelled_df.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"found {num_languages} languages, and at most {MAX_LANGUAGES} can be learned"
        )
    bytes_per_language = max_bytes // max(num_languages, 1)
    eligible_df = labelled_df.withColumn("size", octet_length("text")).where(
        col("size").between(1, bytes_per_language)
    )

    # Prefilter by hash so that each language's task collects only about twice the target sample size.
    with_counts_df = eligible_df.join(
        broadcast(eligible_df.groupBy("lang").count()), "lang"
    )
    candidates_df = with_counts_df.where(
        (col("draw") / 2.0**64 + 0.5) * col("count") <= 2 * max_documents + 20
    )
    lowest_draws = F.slice(
        sort_array(collect_set(struct("draw", "size"))), 1, max_documents
    ).alias("first")
    lowest_draws_df = (
        candidates_df.groupBy("lang").agg(lowest_draws).select("lang", inline("first"))
    )
    cumulative_df = lowest_draws_df.withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("lang").orderBy("draw"))
    )
    cutoffs_df = (
        cumulative_df.where(col("so_far") <= bytes_per_language)
        .groupBy("lang")
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        eligible_df.join(broadcast(cutoffs_df), "lang")
        .where("draw <= last_draw")
        .select("lang", "text")
        .distinct()
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier stored as sorted feature hashes, each with a language and its log10 gain over an unseen feature.

    `usual` holds each language's baseline familiarity: the 25th percentile over its held-out texts, or 0 if unknown.
    """

    languages: list[str]
    features: np.ndarray
    feature_languages: np.ndarray
    gains: np.ndarray
    usual: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_documents: int = 1000, max_bytes: int = 16 << 20
    ) -> LanguageIdentifier:
        """Train on a deterministic sample of the rows that have both `lang` and `text`.

        The sample has at most `max_documents` untruncated texts per language and `max_bytes` in total, split evenly
        across languages. This bounds the size of the model, which is sent to every task. No features are pruned.
        Baseline familiarity is measured on a held-out half of the sample, using only features from the other half.
        """
        labelled_df = docs.where(col("lang").isNotNull()).select(
            col("lang").cast("string"),
            sanitize_text().alias("text"),
            xxhash64("doc_id", "text").alias("draw"),
        )
        split_df = _sample_per_language(
            labelled_df, max_documents, max_bytes
        ).withColumn("held_out", xxhash64("text") % 2 == 0)
        sample_df = materialized(split_df).repartition(
            min(get_default_parallelism(docs.sparkSession), 16)
        )
        feature_counts = (
            sample_df.mapInArrow(
                _count_features,
                "lang string, level long, held_out boolean, feature long, uses long",
            )
            .groupBy("feature", "lang", "level")
            .agg(F.sum("uses").alias("uses"), every("held_out").alias("held_out"))
            .toArrow()
        )
        languages = feature_counts["lang"].unique().sort()
        language_ids = pc.index_in(feature_counts["lang"], languages).to_numpy()
        features = feature_counts["feature"].to_numpy().view(np.uint64)
        counts = feature_counts["uses"].to_numpy()
        group_ids = (
            language_ids * len(_NGRAM_LEVELS) + feature_counts["level"].to_numpy()
        )
        gains = np.maximum(
            np.log10(counts / np.bincount(group_ids, counts)[group_ids])
            - _UNSEEN_LOG_PROB,
            0.01,
        )
        order = np.lexsort((language_ids, features))

        def build_model(indices: np.ndarray) -> LanguageIdentifier:
            arrays = (
                features[indices],
                language_ids[indices].astype(np.int16),
                np.float32(gains[indices]),
            )
            return cls(languages.to_pylist(), *arrays, np.zeros(len(languages)))

        calibration_model = build_model(
            order[~feature_counts["held_out"].to_numpy()[order]]
        )
        return replace(
            build_model(order),
            usual=calibration_model._usual_familiarity(sample_df.where("held_out")),
        )

    def _usual_familiarity(self, held_out_df: DataFrame) -> np.ndarray:
        def compute_familiarity(texts: pa.Array) -> pa.Array:
            familiarity, word_counts = self._familiarity(_TokenWords.of(texts))
            return pa.array(familiarity, mask=word_counts == 0)

        familiarity_df = held_out_df.select(
            "lang",
            make_batched_text_udf(compute_familiarity, "double")("text").alias(
                "familiarity"
            ),
        )
        quartiles = (
            familiarity_df.groupBy("lang")
            .agg(percentile("familiarity", 0.25), count("familiarity"))
            .collect()
        )
        baselines = {
            language: quartile
            for language, quartile, num_texts in quartiles
            if num_texts >= _CALIBRATION_TEXTS
        }
        return np.array([baselines.get(language, 0.0) for language in self.languages])

    def _familiarity(self, token_words: _TokenWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the familiarity and word count of each text."""
        all_words = np.arange(len(token_words.starts))
        known_ratios = np.zeros(len(token_words.starts))
        for level in _NGRAM_LEVELS[:2]:
            unknown_words = np.flatnonzero(known_ratios == 0)
            hashes, word_indices = token_words.features(level, unknown_words)
            query_indices = find_join_indices(self.features, hashes)[0]
            known_counts = np.bincount(
                word_indices[query_indices[find_runs(query_indices)[0]]],
                minlength=len(unknown_words),
            )
            known_ratios[unknown_words] = known_counts / np.maximum(
                np.bincount(word_indices, minlength=len(unknown_words)), 1
            )
        known_letters = (
            token_words.per_use(all_words, known_ratios * token_words.lengths)
            * ~token_words.touches_digit
        )
        letter_counts = token_words.per_use(all_words, token_words.lengths)
        offsets = token_words.text_offsets
        return segmented_sum(known_letters, offsets) / np.maximum(
            segmented_sum(letter_counts, offsets), 1
        ), segmented_sum(token_words.per_use(all_words), offsets)

    def _word_gains(
        self, token_words: _TokenWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices, language ids and partial gains, to be summed per (word, language)."""
        unscored = np.arange(len(token_words.starts))
        triples = []
        for level in _NGRAM_LEVELS:
            hashes, word_indices = token_words.features(level, unscored)
            query_indices, feature_indices = find_join_indices(self.features, hashes)
            known_counts = np.bincount(
                word_indices[query_indices[find_runs(query_indices)[0]]],
                minlength=len(unscored),
            )
            word_indices = word_indices[query_indices]
            triples.append(
                (
                    unscored[word_indices],
                    self.feature_languages[feature_indices],
                    self.gains[feature_indices] / known_counts[word_indices],
                )
            )
            unscored = unscored[known_counts == 0]
        return tuple(map(np.concatenate, zip(*triples)))

    def _likeliest(self, token_words: _TokenWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language id and its score. The id is `len(self.languages)` if undetermined."""
        word_indices, language_ids, gains = self._word_gains(token_words)

        def sum_per_text(
            indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return segmented_sum(
                token_words.per_use(indices, weights), token_words.text_offsets
            )

        labels = self.languages or [UNDETERMINED]
        total_gains = np.stack(
            [
                sum_per_text(word_indices[language_ids == i], gains[language_ids == i])
                for i in range(len(labels))
            ]
        )
        word_counts = sum_per_text(np.arange(len(token_words.starts)))
        scored_ratio = sum_per_text(
            np.flatnonzero(np.bincount(word_indices))
        ) / np.maximum(word_counts, 1)
        odds = 10 ** (
            (total_gains - total_gains.max(0)) / np.sqrt(np.maximum(word_counts, 1))
        )
        return np.where(
            word_counts > 0, total_gains.argmax(0), len(self.languages)
        ), scored_ratio / odds.sum(0)

    def _predict(self, texts: pa.Array) -> pa.Array:
        language_ids, score = self._likeliest(_TokenWords.of(texts))
        return to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(language_ids),
            score=score,
        )

    def _fits(self, texts: pa.Array, min_score: float) -> pa.Array:
        token_words = _TokenWords.of(texts)
        (language_ids, score), (familiarity, word_counts) = self._likeliest(
            token_words
        ), self._familiarity(token_words)
        baseline = np.append(self.usual, 0)[language_ids]
        min_familiarity = baseline - np.maximum(
            baseline / 2, _CHANCE / np.sqrt(np.maximum(word_counts, 1))
        )
        return pa.array((score >= min_score) & (familiarity >= min_familiarity))

    def prediction(self, text_col: str = "text") -> Column:
        """Return a struct column with each text's most likely `lang` and a `score` from 0 to 1.

        The score is the language's probability at a temperature of sqrt(word count), times the fraction of words
        with at least one known feature. Null texts and texts without letters get `und` with score 0, as do all
        texts if the model is empty. Ties are broken by language name in ascending order.
        """
        return make_batched_text_udf(self._predict, "lang string, score double")(
            sanitize_text(text_col)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` for every input row, including those with null or duplicate ids."""
        predictions_df = docs.select("doc_id", self.prediction().alias("prediction"))
        return predictions_df.select(
            "doc_id", col("prediction.lang").alias("lang_pred"), "prediction.score"
        )

    def identifiable(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Filter to documents in a trained language with a score of at least `min_score`, preserving all columns.

        A text is rejected if its familiarity is below half its predicted language's baseline and the gap exceeds the
        sampling error for its word count. Languages with fewer than five held-out texts are filtered by score only.
        """
        return docs.where(
            make_batched_text_udf(
                lambda texts: self._fits(texts, min_score), "boolean"
            )(sanitize_text())
        )
