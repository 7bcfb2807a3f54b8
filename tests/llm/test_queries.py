"""Tests comparing each query on the sample tables with its SQL, a brute-force reference or the tokenizer library."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from array import array

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import assert_rows_equal, create_documents_df, collect_rows
from tests.support import assert_matches_sql
from tillroll.definitions import load_sql_definition
from tillroll.llm import queries
from tillroll.llm.tokenizer import resolve_tokenizer_path


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


@pytest.fixture(scope="module")
def docs(medium_dir) -> list[tuple]:
    return [
        (doc_id, text or "")
        for doc_id, text in table(medium_dir, "documents", "doc_id", "text")
    ]


def test_license_scan(spark, medium_dir, docs):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    matches_by_id = {
        doc_id: matches
        for doc_id, _, _, matches in collect_rows(
            queries.license_scan(spark, medium_dir)
        )
    }
    assert len(matches_by_id) == len(docs) and any(matches_by_id.values())
    for doc_id, text in docs:
        matched_notices = {
            (text[match["start"] : match["end"]], match["license"])
            for match in matches_by_id[doc_id]
        }
        assert matched_notices >= {
            (notice, name) for notice, name in notices.items() if notice in text
        }
        assert not matched_notices or re.search("licens|rights", text, re.IGNORECASE)


def test_token_counts(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = map(
        len,
        tokenizer.encode_batch_fast(
            [text for _, text in docs], add_special_tokens=False
        ),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(docs, counts)
    ]
    assert_rows_equal(queries.token_counts(spark, medium_dir), expected)


def test_bpe_round_trip(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            [text for _, text in docs], add_special_tokens=False
        )
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(array("I", ids)),
            sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()),
        )
        for (doc_id, _), ids in zip(docs, token_ids)
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, medium_dir), expected)


def test_language_model_scores(spark, medium_dir, docs):
    model = brute_force.TrigramModel(
        [text for doc_id, text in docs if not is_held_out(doc_id, 10)]
    )
    rows = sorted(collect_rows(queries.language_model_scores(spark, medium_dir)))
    for row, (doc_id, text) in zip(rows, sorted(docs), strict=True):
        n_tokens, n_known, base_score, score = model.score(text)
        assert row[:5] == (
            doc_id,
            is_held_out(doc_id, 10),
            n_tokens,
            n_known,
            model.tokens,
        )
        assert row[5:] == (
            pytest.approx(base_score, rel=1e-12),
            pytest.approx(score, abs=0.02 * n_tokens),
        )
    assert sum(row[6] - row[5] for row in rows if row[1]) > 0


def test_benchmark_contamination(spark, medium_dir, docs):
    leaks = brute_force.find_benchmark_leaks(
        docs, table(medium_dir, "benchmark", "item_id", "text")
    )
    leaks_by_doc = [
        (doc_id, [leak for leak in leaks if leak[0] == doc_id]) for doc_id, _ in docs
    ]
    expected = [
        (
            doc_id,
            bool(doc_leaks),
            sorted(leak[1] for leak in doc_leaks),
            max((leak[2] for leak in doc_leaks), default=0.0),
        )
        for doc_id, doc_leaks in leaks_by_doc
    ]
    assert leaks
    assert_rows_equal(queries.benchmark_contamination(spark, medium_dir), expected)


def test_detects_every_benchmark_item_with_two_words_replaced(
    spark, medium_dir, tmp_path
):
    # Deliberately corrupt each item with a synthetic placeholder word.
    def replace_two_words(text: str) -> str:
        words = text.split()
        words[len(words) // 3] = words[2 * len(words) // 3] = "qqq"
        return " ".join(words)

    items = table(medium_dir, "benchmark", "item_id", "text")
    create_documents_df(spark, items, "item_id text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    create_documents_df(
        spark, [(item_id, replace_two_words(text)) for item_id, text in items]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    contamination_df = queries.benchmark_contamination(spark, str(tmp_path)).drop(
        "similarity"
    )
    assert_rows_equal(
        contamination_df, [(item_id, True, [item_id]) for item_id, _ in items]
    )


def test_repeated_passages(spark, medium_dir, docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force.find_repeated_spans(
            docs
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, medium_dir), expected)


def test_document_languages(spark, medium_dir):
    labels = dict(table(medium_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.document_languages(spark, medium_dir))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, is_held_out(doc_id, 5)) for doc_id in sorted(labels)
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    correct = [
        labels[doc_id] == language
        for doc_id, held_out, language, _ in rows
        if held_out and labels[doc_id]
    ]
    assert sum(correct) / len(correct) >= 0.97


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.nearest_embeddings]
)
def test_query_matches_sql_definition(spark, medium_dir, query):
    sql = load_sql_definition(f"llm/{query.__name__}")
    assert_matches_sql(
        query(spark, medium_dir), medium_dir, sql, ["documents", "embeddings"]
    )


def test_page_texts(spark, medium_dir):
    def extract_article(page: str | None) -> str:
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = table(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, medium_dir), expected)


QUERIES = [
    queries.license_scan,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.page_texts,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, small_dir, tmp_path, query):
    for name in ("documents", "benchmark", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
