"""Tests for top-k search, checked against a brute-force sort of all scores."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_rows_equal
from tillroll.llm.top_k import to_fixed_point, top_k


def create_vectors_df(spark, id_col: str, rows: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(rows, f"{id_col} long, vector array<long>")
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def test_matches_brute_force_with_multiple_tiles_rounds_and_ties(spark):
    rng = random.Random(1)
    random_vectors = [
        [rng.randint(-9, 9) for _ in range(rng.choice([0, 2, 3, 3, 3]))]
        for _ in range(200)
    ]
    candidates = list(
        zip(rng.sample(range(-500, 500), 300), random_vectors + [[7, 7, 7]] * 100)
    )
    candidates.append(candidates[0])
    queries = candidates[::10][:-1]
    invalid_rows = [(None, [9, 9, 9]), (600, None), (601, [9, None, 9])]
    actual_df = top_k(
        create_vectors_df(spark, "query_id", [*queries, queries[0], *invalid_rows]),
        create_vectors_df(spark, "vec_id", [*candidates, *invalid_rows]),
        k=5,
        bin_bits=4,
        query_block=16,
        candidate_block=64,
    )
    assert_rows_equal(actual_df, brute_force.top_k(queries, candidates, 5))


def test_large_scores_are_exact_and_k_can_exceed_candidate_count(spark):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (4, [-(2**40), 0]),
        (5, [2**62, 0]),
    ]
    actual_df = top_k(
        create_vectors_df(spark, "query_id", rows),
        create_vectors_df(spark, "vec_id", rows),
        k=9,
        bin_bits=16,
    )
    assert_rows_equal(actual_df, brute_force.top_k(rows, rows, 9))


def test_to_fixed_point_converts_only_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        *(([1.0, invalid],) for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    converted_df = spark.createDataFrame(rows, "embedding array<float>").select(
        to_fixed_point(col("embedding"))
    )
    assert_rows_equal(converted_df, [([128, -1],), ([],), *[(None,)] * 5])
