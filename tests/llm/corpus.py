"""Small test corpora and an equality assertion for rows with nested values. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import as_tuples

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "bucket receiver sender row copy place size draw digest content ids kept spans matches score prediction block "
    "component_id n_bytes n_tokens carried_0 similarity start end floor rank"
).split()

# Null, empty and whitespace-only texts, special tokens, combining marks, and characters of every UTF-8 length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! ???",
    "nul\x00 nul \x00\x00 \x1c \x85 end",
    "a  <|endoftext|> b<|startoftext|>  <|ENDOFTEXT|> it's  don't 'll  ",
    "é ́ ΟΔΟΣ Σ İstanbul     x　   y   ß  é  à  ",
    "日本語のテキストには空白がありません。" * 12,
    "🙂👍🏽 " * 30,
    "a" * 700,
    "ab " * 300,
]


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdeéfghiklmnoprstuü"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(int(len(words) < 3), 1)
        ).split()
    return " ".join(words)


def generate_corpus(seed: int, n_docs: int = 120) -> list[tuple[int, str | None]]:
    """Generate edge cases, duplicates, near-duplicate chains and shared passages, with unique, large signed ids."""
    rng = random.Random(seed)
    passage = generate_random_text(rng, 25)
    texts = [generate_random_text(rng, 80)]
    while len(texts) < n_docs:
        source = rng.choice(texts)
        new_text = generate_random_text(rng, rng.choice([1, 4, 5, 6, 30, 150]))
        near_duplicate = apply_random_edits(rng, source, rng.randint(1, 3))
        overlapping = [f"{new_text}\n{passage}", source[3:] + new_text]
        texts.append(
            rng.choice(
                [
                    new_text,
                    source,
                    source.upper(),
                    near_duplicate,
                    near_duplicate,
                    *overlapping,
                ]
            )
        )
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Create a multi-partition DataFrame with an id column, string columns and all `CONFLICTING_COLUMNS`."""
    id_column, *string_columns = columns.split()
    schema = pa.schema(
        [(id_column, pa.int64()), *((name, pa.string()) for name in string_columns)]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return as_tuples(df.toArrow())


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(map(repr, collect_rows(actual)))
    expected_counts = Counter(map(repr, expected))
    unexpected, missing = (
        [row[:300] for row in sorted(rows)[:3]]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"
