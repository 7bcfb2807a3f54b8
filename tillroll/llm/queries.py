"""The corpus operators with production parameters, applied to the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from tillroll.llm.arrays import to_binary_array, to_struct_array
from tillroll.llm.bpe import decode_batches, encode
from tillroll.llm.decontamination import flag_contamination
from tillroll.llm.html_extraction import BlockClassifier, build_training_blocks
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.language_model import LanguageModel
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.repeats import repeated_spans
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.tokenizer import JsonTokenizer, resolve_tokenizer_path
from tillroll.llm.top_k import to_fixed_point, top_k
from tillroll.storage import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return true for one in `num_folds` documents, selected by a checksum of the id, and for rows with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def _sha256(values: pa.Array) -> list[str]:
    return [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]


def run_token_round_trip(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Encode and decode each document, returning `doc_id`, `n_tokens` and digests of the ids and decoded text."""
    tokenizer = JsonTokenizer(resolve_tokenizer_path(ENCODING_TOKENIZER)).for_workers(
        docs.sparkSession
    )

    @arrow_udf(
        "n_tokens long, ids_sha256 string, decoded_sha256 string"
        + ", ids array<int>" * with_ids
    )
    def summarize(ids: pa.Array) -> pa.Array:
        decoded_digests = [
            digest
            for texts in decode_batches(tokenizer, ids)
            for digest in _sha256(texts)
        ]
        return to_struct_array(
            n_tokens=pc.list_value_length(ids).cast(pa.int64()),
            ids_sha256=pa.array(
                _sha256(to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())),
                pa.string(),
            ),
            decoded_sha256=pa.array(decoded_digests, pa.string()),
            **({"ids": ids} if with_ids else {}),
        )

    return (
        encode(docs, tokenizer)
        .select("doc_id", summarize("ids").alias("summary"))
        .select("doc_id", "summary.*")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document quotes or names, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context limit. The cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER), create_scratch_folder(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return run_token_round_trip(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(
        docs.where(~is_held_out(10)), create_scratch_folder(spark)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain verbatim or edited benchmark items, and report which items match and how closely."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(
        docs, read_table(spark, data_dir, "benchmark"), edited=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50 bytes or more that repeat an earlier document, and hash what remains."""
    return repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, using a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.where(~is_held_out(5))).predict(docs)
    return predictions.select(
        "doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every fiftieth embedding by fixed-point inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding")).alias("vector")
    )
    return top_k(
        vectors.where(col("vec_id") % 50 == 0).withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=5,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    extracted = BlockClassifier.fit(build_training_blocks(spark)).extract(
        read_table(spark, data_dir, "pages")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
