"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A document's shingle set contains its distinct sequences of `width` words, split on ASCII whitespace with A-Z
lowercased. A shorter text yields a single shingle; a text with no words yields the empty set and matches nothing.
Shingles are compared by 64-bit hash.

1. Prefix filtering: all shingles in the corpus are ranked by document frequency, then by *owner*, the first
   document containing them. Similar sets must share one of their rarest shingles, so a document is assigned to the
   *block* of each owner in that prefix. Most documents get no block, and a near-duplicate gets two or three.
2. Identical sets are deduplicated to one representative.
3. Each block is indexed and searched with DivideSkip. Large blocks are split into partitions, so that a task
   processes a *tile* of at most two partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    expand_ranges,
    find_runs,
    stable_argsort,
)
from tillroll.llm.divide_skip import ShingleIndex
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
from tillroll.llm.texts import (
    PADDING_WORD_HASH,
    Words,
    select_id_and_text,
    hash_shingles,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import skew_join
from tillroll.storage import materialized

# Target partition size, in shingles. Each set counts as at least 200, which also bounds the number of sets.
PART_SHINGLES = 250_000
_MIN_SHINGLES = 200

_SET_KEY_COLUMNS = ["set_hash", "n_shingles"]
_TILE_KEY_COLUMNS = ["block", "asking_part", "offered_part"]
_OWNER_BITS = 48
_MIN_INT64 = -(1 << 63)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs as two arrays, sorted by hash and then by index."""
    words = Words.of(texts)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    hashes = np.insert(
        words.hashes(),
        np.repeat(words.offsets[1:], padded_lengths - words.counts),
        PADDING_WORD_HASH,
    )
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = hash_shingles(hashes, width)[
        expand_ranges(lengths_to_offsets(padded_lengths)[:-1], shingle_counts)
    ]
    order = stable_argsort(shingles)
    shingles = shingles[order]
    doc_indices = get_parent_indices(shingle_counts)[order]
    run_starts, _ = find_runs(shingles, doc_indices)
    return shingles[run_starts], doc_indices[run_starts]


@dataclass(frozen=True)
class _Blocking:
    """Ranks shingles and assigns documents to blocks. Shingles with colliding tags simply share a rank."""

    width: int
    threshold: Fraction
    shards: int

    questions = RecordCodec(tag=np.uint32, holders=np.uint32, first_holder=np.uint16)
    answers = RecordCodec(rank=np.uint64)
    schema = (
        "doc_id long, n_shingles long, set_hash long, blocks array<long>, text string"
    )

    def ask(self, docs: pa.Table) -> tuple:
        shingles, doc_indices = build_shingle_sets(docs["text"], self.width)
        starts, doc_counts = find_runs(shingles)
        fields = {
            "tag": shingles[starts],
            "holders": doc_counts,
            "first_holder": doc_indices[starts],
        }
        return (
            assign_shards(fields["tag"], self.shards),
            fields,
            (shingles, doc_indices, doc_counts),
        )

    def answer(self, shard: int, requests: SimpleNamespace) -> dict[str, np.ndarray]:
        """Rank shingles by log document frequency (high bits) and owner (low bits), or 0 if in only one document."""
        order = stable_argsort(requests.tag)
        starts, lengths = find_runs(requests.tag[order])
        doc_freqs = np.diff(
            lengths_to_offsets(requests.holders[order])[lengths_to_offsets(lengths)]
        )
        shared = np.flatnonzero(doc_freqs > 1)
        first_indices = order[starts[shared]]
        owners = (
            requests.sender[first_indices].astype(np.uint64) << 16
            | requests.first_holder[first_indices]
        )
        shared_ranks = (np.log2(doc_freqs[shared]) * 1024).astype(
            np.uint64
        ) << _OWNER_BITS | owners
        ranks = np.zeros(len(order), np.uint64)
        ranks[order[expand_ranges(starts[shared], lengths[shared])]] = np.repeat(
            shared_ranks, lengths[shared]
        )
        return {"rank": ranks}

    def finish(
        self, bucket: int, docs: pa.Table, state: tuple, responses: SimpleNamespace
    ) -> pa.Table:
        shingles, doc_indices, doc_counts = state
        set_sizes = np.bincount(doc_indices, minlength=len(docs))
        set_hashes = np.zeros(len(docs), np.uint64)
        np.add.at(set_hashes, doc_indices, shingles)
        prefix_lengths = (
            set_sizes
            + 1
            + (-set_sizes * self.threshold.numerator // self.threshold.denominator)
        )

        ranks = np.repeat(responses.rank, doc_counts)
        shared = np.flatnonzero(ranks > 0)
        remaining_prefix = prefix_lengths - (
            set_sizes - np.bincount(doc_indices[shared], minlength=len(docs))
        )
        shared = shared[remaining_prefix[doc_indices[shared]] > 0]
        shared = shared[np.lexsort((ranks[shared], doc_indices[shared]))]
        starts, _ = find_runs(doc_indices[shared])
        prefix_indices = shared[
            expand_ranges(starts, remaining_prefix[doc_indices[shared[starts]]])
        ]
        prefix_indices = prefix_indices[
            find_runs(doc_indices[prefix_indices], ranks[prefix_indices])[0]
        ]
        owners = (ranks[prefix_indices] & ((1 << _OWNER_BITS) - 1)).view(np.int64)
        members, blocks = np.unique(
            np.stack([doc_indices[prefix_indices], owners]), axis=1
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": set_sizes,
                "set_hash": set_hashes.view(np.int64),
                "blocks": to_list_array(
                    np.ascontiguousarray(blocks),
                    np.searchsorted(members, np.arange(len(docs) + 1)),
                ),
                "text": pc.if_else(
                    (remaining_prefix > 0) & (set_sizes > 0), docs["text"], None
                ),
            }
        )


@dataclass(frozen=True)
class _TileSearch:
    """Searches a tile by comparing each query row (`asks`) with the candidate rows (`offered`) with a lower `turn`."""

    width: int
    threshold: Fraction

    def _index(self, tile: pa.Table) -> ShingleIndex:
        return ShingleIndex(
            *build_shingle_sets(tile["text"], self.width), len(tile), self.threshold
        )

    def _queries(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        sort_keys, is_query, is_candidate = (
            tile[name].to_numpy() for name in ("turn", "asks", "offered")
        )
        for query in np.argsort(sort_keys).tolist():
            if is_query[query] and len(
                candidates := np.flatnonzero(
                    is_candidate & (sort_keys < sort_keys[query])
                )
            ):
                yield query, candidates

    def all_links(self, tile: pa.Table) -> pa.Table:
        index = self._index(tile)
        doc_ids = tile["doc_id"].to_numpy()
        matches = [
            (candidate, query, overlap)
            for query, candidates in self._queries(tile)
            for candidate, overlap in index.similar(
                query, index.possible(query, candidates)
            )
        ]
        left, right, overlap = np.array(matches, np.int64).reshape(-1, 3).T
        similarity = overlap / (index.sizes[left] + index.sizes[right] - overlap)
        return pa.table(
            {
                "doc_id": doc_ids[left],
                "other_id": doc_ids[right],
                "similarity": similarity,
            }
        )

    def merges(self, tile: pa.Table) -> pa.Table:
        """Return the component merges implied by the tile's matches. Queries skip rows already in their component."""
        index = self._index(tile)
        old_labels = tile["component_id"].to_numpy()
        labels = old_labels.copy()
        for query, candidates in self._queries(tile):
            candidates = index.possible(
                query, candidates[labels[candidates] != labels[query]]
            )
            while match := next(index.similar(query, candidates), None):
                min_label, max_label = sorted((labels[query], labels[match[0]]))
                labels[labels == max_label] = min_label
                candidates = candidates[
                    (candidates > match[0]) & (labels[candidates] != min_label)
                ]
        return pa.table(
            {
                "component_id": old_labels[old_labels != labels],
                "merged_id": labels[old_labels != labels],
            }
        )


def _salted_partition_id(salt: int, num_parts_col: str = "parts") -> Column:
    return pmod(xxhash64("set_hash", "block", lit(salt)), col(num_parts_col))


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_join(
        df, roots.withColumnRenamed("node", "component_id"), "component_id", "left"
    )
    return joined.withColumn("component_id", coalesce("root", "component_id")).select(
        *df.columns
    )


class JaccardJoin:
    """Finds document pairs with a Jaccard similarity of at least `threshold`. Blocking runs eagerly on construction.

    Null text is treated as empty. Rows with a null id cannot be referenced in a pair and are dropped. Rows with a
    duplicate id are each compared on their own text. `bucket_bytes` and `part_shingles` only affect partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        bucket_bytes: int = BUCKET_BYTES,
        part_shingles: int = PART_SHINGLES,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        self._search = _TileSearch(width, exact_threshold)
        self._part_shingles = part_shingles
        valid_docs = select_id_and_text(docs).dropna(subset="doc_id")
        num_buckets = compute_num_buckets(count_text_bytes(valid_docs), bucket_bytes)
        with releasing_shuffles(docs.sparkSession):
            self._docs = materialized(
                look_up(
                    assign_buckets(valid_docs, num_buckets),
                    _Blocking(width, exact_threshold, num_buckets),
                    _Blocking.schema,
                )
            )
            self._blocked = self._docs.where(size("blocks") > 0)
            representatives = self._blocked.groupBy(*_SET_KEY_COLUMNS).agg(
                F.min(struct("doc_id", "blocks", "text")).alias("first")
            )
            self._sets = materialized(
                representatives.select(*_SET_KEY_COLUMNS, "first.*")
            )
            members = self._sets.select(
                *_SET_KEY_COLUMNS, "doc_id", explode("blocks").alias("block")
            )
            block_sizes = members.groupBy("block").agg(
                count("*").alias("sets"), self._parts_needed().alias("parts")
            )
            self._members = materialized(
                skew_join(
                    members, block_sizes.where("sets > 1").drop("sets"), "block"
                ).withColumns({"component_id": col("doc_id"), "turn": col("doc_id")})
            )

    def _parts_needed(self) -> Column:
        return ceil(
            F.sum(greatest("n_shingles", lit(_MIN_SHINGLES))) / self._part_shingles
        )

    def _with_texts(self, tiles: DataFrame):
        return tiles.join(
            self._sets.select(*_SET_KEY_COLUMNS, "text"), _SET_KEY_COLUMNS
        ).groupBy(*_TILE_KEY_COLUMNS)

    def _against_whole_blocks(
        self, queries: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Build tiles that pair each row of `queries` with every member of its block exactly once."""
        query_part_counts = queries.groupBy("block").agg(
            self._parts_needed().alias("query_parts")
        )

        def explode_partition_ids(num_parts_col: str) -> Column:
            return explode(sequence(lit(0), col(num_parts_col) - 1))

        query_rows = skew_join(queries, query_part_counts, "block").withColumn(
            "offered_part", explode_partition_ids("parts")
        )
        candidate_rows = skew_join(members, query_part_counts, "block").withColumn(
            "asking_part", explode_partition_ids("query_parts")
        )
        return query_rows.withColumns(
            {
                "asking_part": _salted_partition_id(0, "query_parts"),
                "asks": lit(True),
                "offered": lit(False),
            }
        ).unionByName(
            candidate_rows.withColumns(
                {
                    "offered_part": _salted_partition_id(0),
                    "asks": lit(False),
                    "offered": lit(True),
                }
            )
        )

    def _roots(self, tiles: DataFrame) -> DataFrame:
        search = self._search
        schema = "component_id long, merged_id long"
        merges = self._with_texts(tiles).applyInArrow(
            lambda tile: search.merges(tile), schema
        )
        with releasing_shuffles(tiles.sparkSession):
            return connected_components(merges)

    def membership(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `representative_id` (the smallest id with the same set)."""
        representatives = self._sets.select(
            *_SET_KEY_COLUMNS, col("doc_id").alias("representative_id")
        )
        blocked_docs = skew_join(
            self._blocked.select(*_SET_KEY_COLUMNS, "doc_id"),
            representatives,
            _SET_KEY_COLUMNS,
        )
        singletons = self._docs.where(size("blocks") == 0).withColumn(
            "representative_id", col("doc_id")
        )
        columns = ["doc_id", "n_shingles", "representative_id"]
        return blocked_docs.select(*columns).union(singletons.select(*columns))

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives, as `doc_id` < `other_id`, with their `similarity`."""
        search = self._search
        tiles = self._against_whole_blocks(self._members, self._members)
        schema = "doc_id long, other_id long, similarity double"
        return (
            self._with_texts(tiles)
            .applyInArrow(lambda tile: search.all_links(tile), schema)
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

        For a large cluster of near-duplicates, the cost is roughly linear rather than quadratic. The first pass assigns
        each set to two partitions and searches each partition independently, which connects most of a cluster. Only
        sets left outside their block's largest component are then searched against the whole block, so no match is
        missed.
        """
        replicated = self._members.withColumn(
            "asking_part",
            explode(
                array_distinct(array(_salted_partition_id(1), _salted_partition_id(2)))
            ),
        )
        self_join_columns = {
            "offered_part": col("asking_part"),
            "asks": lit(True),
            "offered": lit(True),
        }
        roots = self._roots(replicated.withColumns(self_join_columns))
        labelled_docs = _relabel_components(
            self.membership().withColumnRenamed("representative_id", "component_id"),
            roots,
        )

        split_block_members = self._members.where("parts > 1")
        if split_block_members.isEmpty():
            return labelled_docs
        members = _relabel_components(split_block_members, roots)
        component_sizes = members.groupBy("block", "component_id").count()
        largest_components = component_sizes.groupBy("block").agg(
            F.max(struct("count", "component_id"))["component_id"].alias("largest")
        )
        in_largest_component = col("component_id") == col("largest")
        sort_key = when(in_largest_component, lit(_MIN_INT64)).otherwise(col("doc_id"))
        members = materialized(
            skew_join(members, largest_components, "block").withColumn("turn", sort_key)
        )
        return _relabel_components(
            labelled_docs,
            self._roots(
                self._against_whole_blocks(
                    members.where(~in_largest_component), members
                )
            ),
        )


def remove_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows that share an id are deduplicated by keeping one whose text sorts last. Rows with a null id are dropped.
    """
    components = JaccardJoin(docs, threshold, width).components()
    with releasing_shuffles(docs.sparkSession):
        duplicates = materialized(
            components.where("component_id < doc_id").select("doc_id")
        )
    retained_docs = (
        docs.dropna(subset="doc_id")
        .select("doc_id", struct("*").alias("row"))
        .join(duplicates, "doc_id", "anti")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    return (
        retained_docs.withColumn("place", row_number).where("place = 1").select("row.*")
    )
