"""Five-stage pipeline that turns raw documents into training token ids using `tillroll.llm`.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the last
preserve the `documents` schema and pass extra columns through. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm.decontamination import decontaminate
from tillroll.llm.exchange import releasing_shuffles
from tillroll.llm.jaccard_join import remove_near_duplicates
from tillroll.llm.language_id import LanguageIdentifier
from tillroll.llm.queries import read_table, run_token_round_trip
from tillroll.llm.repeats import remove_repeated_spans
from tillroll.storage import materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the labelled documents."""
    return LanguageIdentifier.fit(docs).identifiable(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per group of exact or near duplicates. Rows with a null id are dropped."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and drop documents this leaves empty."""
    return remove_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`, or a large fragment left by span removal."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), parts=True, edited=True
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, token `ids`, token count, and digests of the ids and the decoded text."""
    return run_token_round_trip(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialized(stage(spark, docs, sf_dir))
    return docs
