"""Tests for the corpus pipeline, using a synthetic corpus with one case per stage plus edge-case rows."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql.functions import expr, length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    collect_rows,
)
from tillroll.llm.queries import ENCODING_TOKENIZER, read_table
from tillroll.llm.tokenizer import resolve_tokenizer_path
from tillroll.storage import materialized

RNG = random.Random(1)
ORIGINAL, PASSAGE, ITEM, LONG, HOST, GUEST = (
    generate_random_text(RNG, size) for size in (300, 60, 30, 20_000, 100, 100)
)
TEXTS = {
    1: ORIGINAL,
    2: ORIGINAL,
    3: apply_random_edits(RNG, ORIGINAL, 2),
    4: f"{HOST}\n{PASSAGE}",
    5: f"{GUEST} {PASSAGE}",
    6: PASSAGE,
    7: f"{generate_random_text(RNG, 200)} {ITEM} {generate_random_text(RNG, 200)}",
    8: LONG,
    9: None,
    10: "",
    11: "404 ... 500",
}


@pytest.fixture
def data_dir_of(spark, tmp_path):
    def write_tables(rows: list[tuple]) -> str:
        docs_df = create_documents_df(
            spark, rows, "doc_id text lang source"
        ).withColumn("n_chars", length("text").cast("long"))
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        create_documents_df(
            spark, [(1, ITEM), (None, None)], "item_id text"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_rows(spark, data_dir_of):
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, None)
        for doc_id, text in TEXTS.items()
    ]
    data_dir = data_dir_of([*rows, rows[0], (None, "a row without an id", "xx", None)])
    docs_df, ids_by_stage = read_table(spark, data_dir, "documents"), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialized(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(doc_id or 0 for doc_id, *_ in collect_rows(docs_df)))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 7, 8],
        [1, 4, 5, 6, 7, 8],
        [1, 4, 5, 7, 8],
        [1, 4, 5, 8],
    ]

    expected_texts = {1: ORIGINAL, 4: TEXTS[4], 5: f"{GUEST} ", 8: LONG}
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ENCODING_TOKENIZER))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_rows_equal(
        encoded_df.select("doc_id", "ids"),
        [
            (doc_id, tokenizer.encode(text).ids)
            for doc_id, text in expected_texts.items()
        ],
    )


@pytest.mark.parametrize("start, end", [(0, 13), (9, 21), (17, 30)])
def test_drops_partial_leak_left_by_span_removal(spark, data_dir_of, start, end):
    phrase = " ".join(ITEM.split()[start:end])
    data_dir = data_dir_of(
        [
            (1, phrase, "xx", None),
            (2, f"{HOST} {ITEM}", "xx", None),
            (3, GUEST, "xx", None),
        ]
    )
    deduped_df = materialized(
        corpus_pipeline.cut_repeated_passages(
            spark, read_table(spark, data_dir, "documents"), data_dir
        )
    )
    assert phrase not in deduped_df.where("doc_id = 2").first().text
    assert_rows_equal(
        corpus_pipeline.drop_benchmark_leaks(
            spark, deduped_df.where("doc_id > 1"), data_dir
        ).select("doc_id"),
        [(3,)],
    )


def test_drops_sample_data_leak_containing_repeated_phrase(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    docs_df = read_table(spark, data_dir, "documents").where("doc_id <= 7834")
    item = read_table(spark, data_dir, "benchmark").where("item_id = 116").first().text
    deduped_df = materialized(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    ).where("doc_id = 7834")
    assert (
        item in docs_df.where("doc_id = 7834").first().text
        and item not in deduped_df.first().text
    )
    assert (
        corpus_pipeline.drop_benchmark_leaks(spark, deduped_df, data_dir).collect()
        == []
    )


def test_drops_unknown_latin_script_languages_and_keeps_held_out_documents(
    spark, medium_dir
):
    # The Finnish text, random letters and digests are synthetic test data.
    finnish = (
        "Eilen illalla kävelimme järven rannalla ja katselimme, kuinka aurinko laski metsän taakse. Huomenna "
        "lähdemme aikaisin kaupunkiin ostamaan leipää, maitoa ja perunoita, koska isoäiti tulee meille kylään."
    )
    rng = random.Random(2)
    noise = [
        generate_random_text(rng, size, string.ascii_lowercase)
        for size in (20, 100, 1000) * 10
    ]
    digests = [
        " ".join(rng.randbytes(32).hex() for _ in range(count)) for count in (2, 50)
    ]
    unknown_lang_df = create_documents_df(
        spark,
        [(-1, text, None) for text in [finnish, *noise, *digests]],
        "doc_id text lang",
    )
    docs_df = read_table(spark, medium_dir, "documents").withColumn(
        "lang", expr("if(doc_id % 2 = 0, lang, null)")
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark,
        docs_df.unionByName(unknown_lang_df, allowMissingColumns=True),
        medium_dir,
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), collect_rows(docs_df.select("doc_id"))
    )


def test_empty_corpus_returns_no_rows(spark, data_dir_of):
    assert corpus_pipeline.run(spark, data_dir_of([])).collect() == []
