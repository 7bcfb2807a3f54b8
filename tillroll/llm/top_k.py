"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are hashed into blocks, and each *tile* scores one query block against one candidate block.
The score matrix is never shuffled. In each round, the tiles build histograms of the scores at or above each query's
threshold (`floor`), the histograms are merged, and the threshold is raised to the bin containing the kth highest
score. Once the bin width is 1, the threshold equals that score. A final pass selects the candidates that meet it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillroll.llm.exchange import compute_num_parts, releasing_shuffles
from tillroll.operators.rows import get_top_n_per_group
from tillroll.schemas import BIGINT, build_schema
from tillroll.storage import materialized

_INT64_INFO = np.iinfo(np.int64)
_SCORES_PER_STEP = 1 << 19
_HISTOGRAM_SCHEMA = build_schema(query_id=BIGINT, floor=BIGINT, scores=BIGINT)
_LOCAL_TOP_K_SCHEMA = build_schema(query_id=BIGINT, vec_id=BIGINT, score=BIGINT)


def to_fixed_point(vector: Column, scale: int = 256) -> Column:
    """Quantise a vector to floor(scale * x). Return null if the vector or any component is null or not finite."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _choose_lossless_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that computes the rows' inner products without rounding or overflow."""
    bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in (left, right))
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query ids, thresholds, score matrix and eligibility mask for each batch of queries."""
    if not len(queries) or not len(candidates):
        return
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, candidates)
    )
    left = _to_matrix(queries["vector"], dim)
    right = _to_matrix(candidates["vector"], dim)
    dtype = _choose_lossless_dtype(left, right)
    left = left.astype(dtype)
    right = right.astype(dtype).T
    query_ids, floors, vec_ids = map(
        np.asarray, (queries["query_id"], queries["floor"], candidates["vec_id"])
    )
    batch_size = max(1, _SCORES_PER_STEP // len(candidates))
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        products = left[rows] @ right
        scores = (
            products.clip(_INT64_INFO.min, _INT64_INFO.max)
            if dtype is object
            else products
        ).astype(np.int64)
        yield query_ids[rows], floors[rows], scores, (scores >= floors[rows, None]) & (
            vec_ids != query_ids[rows, None]
        )


def _concat_to_table(
    names: list[str], batches: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    columns = zip([np.zeros(0, np.int64)] * len(names), *batches)
    return pa.table(dict(zip(names, map(np.concatenate, columns))))


def _build_histograms(
    k: int, shift: int, bins: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Count scores in bins of width 2**shift, the last open-ended. Prune bins below the tile's kth highest score."""
    batches = []
    for query_ids, floors, scores, eligible in _score_batches(queries, candidates):
        rows = eligible.nonzero()[0]
        min_bin = floors >> shift
        max_bin = np.minimum(min_bin, _INT64_INFO.max - (bins - 1)) + (bins - 1)
        bin_indices = (
            np.minimum(scores[eligible] >> shift, max_bin[rows]) - min_bin[rows]
        )
        counts = np.bincount(
            rows * bins + bin_indices, minlength=len(floors) * bins
        ).reshape(-1, bins)
        count_above = counts.sum(1, keepdims=True) - counts.cumsum(1)
        rows, bin_indices = ((counts > 0) & (count_above < k)).nonzero()
        batches.append(
            (
                query_ids[rows],
                (min_bin[rows] + bin_indices) << shift,
                counts[rows, bin_indices],
            )
        )
    return _concat_to_table(_HISTOGRAM_SCHEMA.names, batches)


def _select_local_top_k(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Select the candidates above the threshold (always fewer than k) and the k smallest ids tied at it."""
    candidates = candidates.sort_by("vec_id")
    batches = []
    for query_ids, floors, scores, eligible in _score_batches(queries, candidates):
        tied = eligible & (scores == floors[:, None])
        rows, columns = (eligible & ~(tied & (tied.cumsum(1) > k))).nonzero()
        batches.append(
            (
                query_ids[rows],
                candidates["vec_id"].to_numpy()[columns],
                scores[rows, columns],
            )
        )
    return _concat_to_table(_LOCAL_TOP_K_SCHEMA.names, batches)


def _get_count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )
    count, max_norm = vectors.agg(F.count("*"), sqrt(F.max(squared_norm))).first()
    return count, max_norm or 0.0


def _filter_valid_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    typed = vectors.select(col(id_col).cast("long"), col("vector").cast("array<long>"))
    return typed.dropna().where(forall("vector", lambda x: x.isNotNull()))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bin_bits: int = 10,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Queries are (`query_id`, `vector`) and candidates are (`vec_id`, `vector`), with integer components. Self-matches
    are excluded, and ties are broken by the smaller id. Rows containing any null are dropped. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range. Queries are deduplicated by id, keeping the greatest
    vector; candidates are not deduplicated. The last three parameters affect performance only.
    """
    candidates = materialized(_filter_valid_vectors(candidates, "vec_id"))
    queries = materialized(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.max("vector").alias("vector"))
    )
    (query_count, query_norm), (candidate_count, candidate_norm) = map(
        _get_count_and_max_norm, (queries, candidates)
    )
    grid = {
        "row": compute_num_parts(query_count, query_block),
        "column": compute_num_parts(candidate_count, candidate_block),
    }

    def group_by_tile(df: DataFrame, id_col: str, axis: str, other_axis: str):
        hashed = df.withColumn(axis, pmod(F.hash(id_col), lit(grid[axis])))
        return hashed.withColumn(
            other_axis, explode(sequence(lit(0), lit(grid[other_axis] - 1)))
        ).groupBy(*grid)

    def apply_to_tiles(
        query_df: DataFrame, func: Callable, args: tuple, schema: StructType
    ) -> DataFrame:
        tiles = group_by_tile(query_df, "query_id", "row", "column").cogroup(
            group_by_tile(candidates, "vec_id", "column", "row")
        )
        return tiles.applyInArrow(lambda left, right: func(*args, left, right), schema)

    # Scores are bounded by the product of the maximum norms, so they fit in a signed integer of this many bits.
    shift = min(
        math.ceil(query_norm * candidate_norm * (1 + 1e-9) + 1).bit_length() + 1, 64
    )
    queries_with_floor = queries.withColumn(
        "floor", lit(-(1 << (shift - 1))).cast("long")
    )
    count_above = F.sum("scores").over(
        Window.partitionBy("query_id").orderBy(desc("floor"))
    ) - col("scores")
    with releasing_shuffles(queries.sparkSession):
        while shift:
            shift = max(shift - bin_bits, 0)
            counts = apply_to_tiles(
                queries_with_floor,
                _build_histograms,
                (k, shift, 1 << bin_bits),
                _HISTOGRAM_SCHEMA,
            )
            histograms = counts.groupBy("query_id", "floor").agg(
                F.sum("scores").alias("scores")
            )
            top_bins = histograms.withColumn("above", count_above).where(
                col("above") < k
            )
            floors = top_bins.groupBy("query_id").agg(F.min("floor").alias("floor"))
            queries_with_floor = materialized(queries.join(floors, "query_id"))
    local_top_k = apply_to_tiles(
        queries_with_floor, _select_local_top_k, (k,), _LOCAL_TOP_K_SCHEMA
    )
    ranked = get_top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
