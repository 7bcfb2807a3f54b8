"""Tests that token counts and BPE IDs match the reference tokenizer libraries on synthetic edge-case texts."""

from __future__ import annotations

import json
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_documents_df,
    generate_random_text,
    generate_corpus,
)
from tillroll.llm.arrays import flatten_bytes
from tillroll.llm.bpe import find_chunk_boundaries, decode, encode
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.tokenizer import JsonTokenizer, resolve_tokenizer_path

JSON_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
WHITESPACE_CHARS = [
    character for character in map(chr, range(sys.maxunicode)) if character.isspace()
] + ["᠎", "​"]


def generate_random_texts(seed: int, count: int, length: int) -> list[str]:
    rng = random.Random(seed)
    parts = [
        *WHITESPACE_CHARS,
        *" " * 25,
        *"ab1Σ.ẹ́́'",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
        "=\u0338",
        "하",
        "🙂",
    ]
    return ["".join(rng.choices(parts, k=length)) for _ in range(count)]


@pytest.mark.parametrize("name", JSON_FILES)
def test_per_word_encoding_matches_reference_ids(name):
    tokenizer = JsonTokenizer(resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(1, 2000, 12)]
    assert tokenizer.word_by_word
    for batch in (texts[::2], texts, []):
        actual = [
            np.frombuffer(ids, tokenizer.id_type).tolist()
            for ids in tokenizer.encode(pa.array(batch)).tolist()
        ]
        assert actual == [
            reference.encode(text or "", add_special_tokens=False).ids for text in batch
        ]


def test_unrecognized_tokenizer_counts_full_texts_and_rejects_chunking(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(JSON_FILES[0])).read_text(encoding="utf-8")
    )
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    tokenizer = JsonTokenizer(str(tmp_path / "other.json"))
    assert tokenizer.count(pa.array(["a b", "", "b a"])).tolist() == [1, 0, 2]
    with pytest.raises(ValueError, match="repaired exactly"):
        encode(create_documents_df(spark, []), tokenizer)


def test_cache_stores_each_distinct_text_once_per_tokenizer(spark, tmp_path):
    docs = [
        *generate_corpus(1, 30),
        (None, "nameless"),
        (5, "twice"),
        (5, "twice"),
        (5, "a  b"),
        (6, "a b"),
    ]
    distinct_count = len({text or "" for _, text in docs})
    byte_bpe_path = resolve_tokenizer_path(JSON_FILES[0])
    spm_path = resolve_tokenizer_path("piece_bpe_32k.model")
    encoders = {
        byte_bpe_path: Tokenizer.from_file(byte_bpe_path).encode,
        spm_path: SentencePieceProcessor(spm_path).encode,
    }

    def run_and_get_cache_size(path: str, rows: list[tuple]) -> int:
        expected = [
            (doc_id, len((text or "").encode()), len(encoders[path](text or "")))
            for doc_id, text in rows
        ]
        assert_rows_equal(
            count_tokens(create_documents_df(spark, rows), path, str(tmp_path)),
            expected,
        )
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_get_cache_size(byte_bpe_path, docs[-4:]) == 3
    assert (
        run_and_get_cache_size(byte_bpe_path, docs)
        == run_and_get_cache_size(byte_bpe_path, docs)
        == distinct_count
    )
    assert run_and_get_cache_size(spm_path, docs) == 2 * distinct_count


def test_texts_equivalent_under_tokenizer_share_cache_entry(spark, tmp_path):
    counts_df = count_tokens(
        create_documents_df(spark, [(1, "a b"), (2, "a \n\tb")]),
        resolve_tokenizer_path(JSON_FILES[1]),
        str(tmp_path),
    )
    assert_rows_equal(counts_df, [(1, 3, 2), (2, 5, 2)])
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_chunk_boundaries_are_content_defined():
    text = generate_random_text(random.Random(2), 3000)
    original, shifted = (
        find_chunk_boundaries(*flatten_bytes(pa.array([prefix + text])), 256)
        for prefix in ("", "Words first. ")
    )
    assert (
        len(original) > 40
        and np.diff(original)[2:].tolist()
        == np.diff(shifted)[3 - len(original) :].tolist()
    )


@pytest.mark.parametrize("name", JSON_FILES)
def test_chunked_encoding_matches_full_text_ids_and_decoding(spark, name):
    tokenizer = JsonTokenizer(resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(3)
    texts = [
        *generate_random_texts(3, 60, 300),
        generate_random_text(rng, 20_000),
        generate_random_text(rng, 300).replace(" ", ""),
        "<|endoftext|>x" * 50,
    ]
    docs = [*generate_corpus(3), *enumerate(texts * 2), (0, texts[0]), (None, texts[1])]
    encoded_df = encode(create_documents_df(spark, docs), tokenizer, chunk_bytes=24)
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    assert_rows_equal(
        decode(encoded_df, tokenizer),
        [
            (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_chunk_boundaries_are_repaired_when_tokens_span_spaces(spark, tmp_path):
    # With this synthetic vocabulary, a misaligned chunk start changes tokens far past the boundary.
    merges = [
        ("a", " "),
        ("a ", "a "),
        ("b", " "),
        ("b ", "a "),
        ("a a ", "a a "),
        ("b ", "b "),
    ]
    tokens = ["a", "b", " ", *map("".join, merges)]
    reference = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    reference.save(str(tmp_path / "spanning.json"))
    rng = random.Random(4)
    docs = [(doc_id, " ".join(rng.choices("aaaab", k=600))) for doc_id in range(30)]
    encoded_df = encode(
        create_documents_df(spark, docs),
        JsonTokenizer(str(tmp_path / "spanning.json")),
        chunk_bytes=32,
    )
    assert_rows_equal(
        encoded_df, [(doc_id, reference.encode(text).ids) for doc_id, text in docs]
    )
