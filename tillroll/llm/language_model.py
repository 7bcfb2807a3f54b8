"""Document scoring with a word trigram model trained on a full corpus.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. The end token also serves
as the context of the first word. The model interpolates unigram, bigram and trigram probabilities:

    P(w)       = (c(w) + 0.1) / (N + 0.1 (V + 1))
    P(w | v)   = (1 - g) c(v w) / c(v) + g P(w),    where g = (1 + c(v) / 100) ** -0.2
    P(w | u v) = (max(c(u v w) - 0.75, 0) + (1 + 0.75 distinct words after u v) P(w | v)) / (c(u v) + 1)

The model grows with the corpus, so it is sharded: unigrams by word hash and trigrams by the hash of their first
two words. Each shard is a trie stored in one file. Documents are bucketed and their n-grams shuffled to the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.llm.arrays import (
    factorize,
    get_parent_indices,
    find_runs,
    stable_argsort,
    segmented_sum,
    sum_by_key,
)
from tillroll.llm.exchange import (
    BUCKET_BYTES,
    RecordCodec,
    assign_buckets,
    compute_num_buckets,
    look_up,
    releasing_shuffles,
    assign_shards,
    count_text_bytes,
)
from tillroll.llm.ngram_trie import (
    BACKOFF_QUANTISER,
    CONDITIONAL_QUANTISER,
    Quantiser,
    Trie,
    build_trie_arrays,
    save,
    make_trigram_keys,
    make_word_keys,
)
from tillroll.llm.texts import (
    PADDING_WORD_HASH,
    Words,
    iter_text_batches,
    select_id_and_text,
    hash_shingles,
    sanitize_text,
)
from tillroll.operators.rows import union_by_name
from tillroll.storage import create_folder, materialized, qualify_path

# Additive smoothing applied to the count of every word, including the unknown word.
_SMOOTHING_PSEUDOCOUNT = 0.1
# The bigram backoff weight decays as this power of the context count, once the count is well above the scale.
_NOVELTY_SCALE, _NOVELTY_POWER = 100, -0.2

_COUNT_CODEC = RecordCodec(key=np.uint64, count=np.uint32)


@dataclass(frozen=True)
class _NGrams:
    """Distinct n-gram keys of a text batch. Each token contributes its unigram and the trigram centred on it."""

    keys: np.ndarray
    shards: np.ndarray
    counts: np.ndarray
    order: np.ndarray
    token_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_shards: int) -> _NGrams:
        words = Words.of(texts)
        padded_hashes = np.insert(
            words.hashes(),
            np.append(words.offsets, words.offsets[-1]),
            PADDING_WORD_HASH,
        )
        token_offsets = words.offsets + np.arange(len(words.offsets))
        bigram_hashes = hash_shingles(padded_hashes, 2)[:-2]
        word_keys = make_word_keys(padded_hashes[1:-1])
        next_hashes = padded_hashes[2:].copy()
        next_hashes[token_offsets[1:] - 1] = PADDING_WORD_HASH
        keys = np.append(
            make_trigram_keys(padded_hashes[:-2], bigram_hashes, next_hashes), word_keys
        )
        shards = assign_shards(np.append(bigram_hashes, word_keys), num_shards)
        order = stable_argsort(keys)
        keys, shards = keys[order], shards[order]
        starts, counts = find_runs(keys, shards)
        return cls(keys[starts], shards[starts], counts, order, token_offsets)

    def key_numbers(self) -> list[np.ndarray]:
        """Return the indices into `keys` of each token's trigram and unigram."""
        key_indices = np.empty(len(self.order), np.int64)
        key_indices[self.order] = get_parent_indices(self.counts)
        return np.split(key_indices, 2)


@dataclass(frozen=True)
class LanguageModel:
    """A saved model. `tokens` and `vocabulary` count total and distinct training tokens; `size` is an upper bound on both."""

    folder: str
    shards: int
    size: int
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls, docs: DataFrame, folder: str, shard_bytes: int = BUCKET_BYTES
    ) -> LanguageModel:
        """Count all n-grams, treating null texts as empty, and save the model to a new folder on shared storage."""
        spark = docs.sparkSession
        texts_df = docs.select(sanitize_text().alias("text"))
        folder, corpus_bytes = qualify_path(spark, folder), max(
            count_text_bytes(texts_df), 2
        )
        num_shards = compute_num_buckets(corpus_bytes, shard_bytes)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in iter_text_batches(batch["text"], BUCKET_BYTES):
                    ngrams = _NGrams.of(texts, num_shards)
                    yield from _COUNT_CODEC.pack(
                        0, ngrams.shards, key=ngrams.keys, count=ngrams.counts
                    ).to_batches()

        def write_shard(group_key: tuple, table: pa.Table) -> pa.Table:
            partial_counts = _COUNT_CODEC.unpack(table)
            keys, counts = sum_by_key(partial_counts.key, partial_counts.count)
            save(
                build_trie_arrays(keys, counts, Quantiser(1 / corpus_bytes)),
                _get_shard_path(folder, group_key[0].as_py()),
            )
            word_counts = counts[keys == make_word_keys(keys)]
            return pa.table(
                {"tokens": [word_counts.sum()], "vocabulary": [len(word_counts)]}
            )

        all_shards_df = spark.range(num_shards).selectExpr(
            "int(id) AS receiver", "0 AS sender", "0 AS records"
        )
        counts_df = union_by_name(
            [texts_df.mapInArrow(count_ngrams, _COUNT_CODEC.schema), all_shards_df]
        )
        shard_stats_df = counts_df.groupBy("receiver").applyInArrow(
            write_shard, "tokens long, vocabulary long"
        )
        summary_df = shard_stats_df.agg(
            *(F.sum(name).alias(name) for name in shard_stats_df.columns)
        )
        create_folder(spark, folder)
        with releasing_shuffles(spark):
            summary_df.withColumns(
                {"shards": lit(num_shards), "size": lit(corpus_bytes)}
            ).write.parquet(f"{folder}/summary")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a saved model. The summary is committed after all shards, so a partially written model fails to load."""
        return cls(
            qualify_path(spark, folder),
            **spark.read.parquet(f"{folder}/summary").first().asDict(),
        )

    def score(
        self, docs: DataFrame, passes: int = 2, bucket_bytes: int = BUCKET_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and the log10 probability under the unigram
        model (`base_score`) and full model (`score`) for every input row, including those with null or duplicate ids.

        Null texts are treated as empty and so have one token. Shuffled n-grams are larger than their source texts,
        so buckets are split evenly across `passes` sequential passes to reduce peak scratch space.
        """
        texts_df = select_id_and_text(docs)
        num_buckets = compute_num_buckets(count_text_bytes(texts_df), bucket_bytes)
        pass_dfs = (
            assign_buckets(texts_df, num_buckets).where(
                col("bucket") % passes == pass_index
            )
            for pass_index in range(min(passes, num_buckets))
        )
        with releasing_shuffles(docs.sparkSession):
            return union_by_name(
                [
                    materialized(
                        look_up(pass_df, _ScoringLookup(self), _ScoringLookup.schema)
                    )
                    for pass_df in pass_dfs
                ]
            )


def _get_shard_path(folder: str, shard: int) -> str:
    return f"{folder}/trie-{shard:08}.arrow"


@dataclass(frozen=True)
class _ScoringLookup:
    model: LanguageModel

    questions = RecordCodec(key=np.uint64)
    answers = RecordCodec(
        count=np.uint64, bigram=np.uint8, backoff=np.uint8, trigram=np.uint8
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"

    def ask(self, docs: pa.Table) -> tuple:
        ngrams = _NGrams.of(docs["text"], self.model.shards)
        return ngrams.shards, {"key": ngrams.keys}, ngrams

    def answer(self, shard: int, requests: SimpleNamespace) -> dict[str, np.ndarray]:
        first_indices, inverse_indices = factorize(requests.key)
        results = Trie(_get_shard_path(self.model.folder, shard)).look_up(
            requests.key[first_indices]
        )
        return {name: values[inverse_indices] for name, values in results.items()}

    def finish(
        self, bucket: int, docs: pa.Table, ngrams: _NGrams, responses: SimpleNamespace
    ) -> pa.Table:
        model, offsets = self.model, ngrams.token_offsets
        trigram_indices, word_indices = ngrams.key_numbers()
        counts = responses.count[word_indices].astype(np.float64)
        unigram_probs = (counts + _SMOOTHING_PSEUDOCOUNT) / (
            model.tokens + _SMOOTHING_PSEUDOCOUNT * (model.vocabulary + 1)
        )

        # Every text follows an end token, so np.roll also gives the correct context for its first token.
        context_counts = np.roll(counts, 1)
        backoff_weights = (1 + context_counts / _NOVELTY_SCALE) ** _NOVELTY_POWER
        bigram_counts = (
            Quantiser(1 / model.size).values(responses.bigram[trigram_indices])
            * model.size
        )
        bigram_probs = (1 - backoff_weights) * bigram_counts / np.maximum(
            context_counts, 1
        ) + backoff_weights * unigram_probs

        prev_trigram_indices = np.roll(trigram_indices, 1)
        trigram_probs = CONDITIONAL_QUANTISER.values(
            responses.trigram[prev_trigram_indices]
        )
        trigram_probs += (
            BACKOFF_QUANTISER.values(responses.backoff[prev_trigram_indices])
            * bigram_probs
        )
        trigram_probs[offsets[:-1]] = bigram_probs[offsets[:-1]]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": segmented_sum(counts > 0, offsets),
                "base_score": segmented_sum(np.log10(unigram_probs), offsets),
                "score": segmented_sum(np.log10(np.minimum(trigram_probs, 1)), offsets),
            }
        )
