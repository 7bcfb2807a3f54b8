"""Token counting with a cache keyed by content digest, so each text is encoded once across duplicates and runs.

The cache is a Parquet table of (`content_digest`, `n_tokens`), partitioned by `tokenizer_digest`. That digest
covers the tokenizer file and its library version, so changing either invalidates the cached counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex, xxhash64

from tillroll.llm.exchange import releasing_shuffles
from tillroll.llm.texts import select_id_and_text, make_batched_text_udf
from tillroll.llm.tokenizer import open_tokenizer
from tillroll.operators.joins import skew_join
from tillroll.storage import create_folder, materialized


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` for every input row, regardless of its id.

    Null text is treated as empty. The tokenizer is a `.json` or `.model` file. Cache misses are encoded and
    appended to the cache. Duplicate entries from concurrent or repeated runs are harmless.
    """
    spark = docs.sparkSession
    tokenizer = open_tokenizer(tokenizer_path).for_workers(spark)
    partition_path = f"{cache_dir}/tokenizer_digest={tokenizer.version}"
    create_folder(spark, partition_path)

    def read_cache() -> DataFrame:
        return spark.read.schema("content_digest binary, n_tokens long").parquet(
            partition_path
        )

    content = tokenizer.normalised(col("text"))
    texts = select_id_and_text(docs).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        unhex(sha2(content, 256)).alias("content_digest"),
        xxhash64("doc_id").alias("copy"),
        content.alias("content"),
    )
    # Group digests only, then fetch each cache miss's text from one copy, so duplicate texts cannot skew a task.
    with releasing_shuffles(spark):
        digests = materialized(texts.drop("content"))
        distinct_digests = digests.groupBy("content_digest").agg(
            F.min("copy").alias("copy")
        )
        cache_misses = materialized(
            distinct_digests.join(read_cache(), "content_digest", "anti")
        )
        if not cache_misses.isEmpty():
            uncached = texts.join(
                cache_misses, cache_misses.columns, "semi"
            ).dropDuplicates(cache_misses.columns)
            n_tokens = make_batched_text_udf(
                lambda batch: pa.array(tokenizer.count(batch)), "long"
            )("content")
            uncached.select("content_digest", n_tokens.alias("n_tokens")).write.mode(
                "append"
            ).parquet(partition_path)
    return skew_join(digests, read_cache().distinct(), "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )
