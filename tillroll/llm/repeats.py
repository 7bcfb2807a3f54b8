"""Exact substring deduplication: remove passages found in an earlier document, using one suffix array per shard.

A *window* is any substring of `min_bytes` bytes within a document. Its *anchor* (minimizer) is the smallest hash of
its short substrings, so equal windows have equal anchors, and adjacent windows usually do too. A *segment* is the
text of a run of windows with the same anchor. Sharding segments by anchor co-locates all equal windows, so per-shard
suffix arrays find exactly the same matches as a suffix array of the whole corpus.

1. Count the anchors. A segment whose anchor occurs once cannot repeat, so its text is not sent to a shard.
2. Shuffle the other segments to their shards. To limit skew, segments with a hot anchor are split into single
   windows, each sharded by its own hash. Equal segments are deduplicated before and after the shuffle, keeping
   the earliest.
3. Sort the suffixes of each shard. Adjacent suffixes with a common prefix of `min_bytes` are equal windows.
4. Shuffle the repeated spans back to their documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.types import StructType

from tillroll.llm.arrays import (
    to_binary_array,
    combine_hashes,
    sliding_uint64,
    factorize,
    flatten_bytes,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    get_parent_indices,
    expand_ranges,
    find_runs,
    to_struct_array,
    gather_substrings,
)
from tillroll.llm.exchange import (
    BUCKET_BYTES,
    RecordCodec,
    assign_buckets,
    compute_num_buckets,
    sort_deterministically,
    look_up,
    compute_num_parts,
    assign_shards,
    count_text_bytes,
)
from tillroll.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tillroll.llm.texts import (
    is_continuation_byte,
    hash_values,
    select_id_and_text,
    sanitize_text,
)

MIN_BYTES = 50
# One anchor's segments may take up about 2 MB of a shard before they are redistributed across shards.
HOT_SEGMENT_THRESHOLD = 30_000

_MAX_INT64 = np.iinfo(np.int64).max
_WINDOWS_IN_CACHE = 1 << 15
_WINDOWS_PER_SEGMENT = 1024
_SINGLE, _SHARED, _HOT = range(3)
# A run of `windows` windows from `start`, a byte offset into the bucket. A segment without text duplicates another
# in its bucket. The original is either in an earlier document, or `echo` bytes earlier in the same document, in
# which case its match result applies to both.
_MATCH_CODEC = RecordCodec(start=np.uint32, windows=np.uint16, echo=np.uint32)
_SEGMENT_CODEC = RecordCodec(
    **_MATCH_CODEC.types,
    tag=np.uint32,
    doc_id=np.int64,
    has_text=np.bool_,
    text=np.uint8,
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of the window at each position."""
    anchor_bytes = max(8, width * 2 // 5)
    num_candidates = width - anchor_bytes + 1
    shifts = [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]
    words = sliding_uint64(data)
    anchors = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for start in range(0, len(anchors), _WINDOWS_IN_CACHE):
        count = min(_WINDOWS_IN_CACHE, len(anchors) - start)
        chunk = words[start : start + count + width].copy()
        minima = combine_hashes(
            *(chunk[shift : shift + count + num_candidates - 1] for shift in shifts)
        )
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors[start : start + count] = minima
    return anchors


def _min_over_duplicates(texts: pa.Array, values: np.ndarray) -> np.ndarray:
    """For each segment, return the minimum value among the segments with the same text."""
    codes = texts.dictionary_encode().indices.to_numpy()
    minima = np.full(len(codes), _MAX_INT64)
    np.minimum.at(minima, codes, values)
    return minima[codes]


@dataclass(frozen=True)
class _SharedSegmentLookup:
    """Counts anchors across the corpus and routes the segments that may repeat to their shards."""

    width: int
    shards: int
    hot_segments: int

    questions = RecordCodec(tag=np.uint32, count=np.uint32)
    answers = RecordCodec(kind=np.uint8)

    def ask(self, docs: pa.Table) -> tuple:
        data, offsets = flatten_bytes(docs["text"])
        anchors = _compute_anchors(data, self.width)
        sizes = np.diff(offsets)
        windows = np.maximum(sizes - self.width + 1, 0)
        is_window = np.repeat(
            np.tile([True, False], len(sizes)),
            np.stack([windows, sizes - windows], 1).ravel(),
        )
        starts, counts = find_runs(anchors, is_window[: len(anchors)])
        starts, counts = starts[is_window[starts]], counts[is_window[starts]]
        num_parts = -(-counts // _WINDOWS_PER_SEGMENT)
        part_offsets = (
            expand_ranges(np.zeros_like(num_parts), num_parts) * _WINDOWS_PER_SEGMENT
        )
        starts = starts.repeat(num_parts) + part_offsets
        counts = np.minimum(
            counts.repeat(num_parts) - part_offsets, _WINDOWS_PER_SEGMENT
        )
        first_indices, codes = factorize(anchors[starts])
        distinct_anchors = anchors[starts[first_indices]]
        fields = {"tag": distinct_anchors, "count": np.bincount(codes)}
        return (
            assign_shards(distinct_anchors, self.shards),
            fields,
            (starts, counts, codes, distinct_anchors),
        )

    def answer(self, shard: int, requests: SimpleNamespace) -> dict[str, np.ndarray]:
        _, codes = factorize(requests.tag)
        totals = np.bincount(codes, requests.count)[codes]
        return {
            "kind": np.select(
                [totals == 1, totals <= self.hot_segments], [_SINGLE, _SHARED], _HOT
            )
        }

    def finish(
        self, bucket: int, docs: pa.Table, state: tuple, responses: SimpleNamespace
    ) -> pa.Table:
        starts, counts, codes, anchors = state
        data, offsets = flatten_bytes(docs["text"])
        doc_ids = docs["doc_id"].fill_null(_MAX_INT64).to_numpy()

        def build_segments(starts: np.ndarray, counts: np.ndarray) -> dict:
            """Build segments, omitting duplicate text. Documents are sorted by id, so the earliest copy keeps it."""
            doc_id = doc_ids[np.searchsorted(offsets, starts, "right") - 1]
            text = gather_substrings(data, starts, counts + self.width - 1)
            first = _min_over_duplicates(text, np.arange(len(starts)))
            has_text = starts == starts[first]
            backrefs = np.where(doc_id == doc_id[first], starts - starts[first], 0)
            location = {
                "doc_id": doc_id,
                "start": starts,
                "windows": counts,
                "echo": backrefs,
            }
            return location | {
                "has_text": has_text,
                "text": pc.if_else(has_text, text, b""),
            }

        def pack_segments(segments: dict) -> pa.Table:
            shards = np.where(
                segments["has_text"],
                assign_shards(segments["tag"], self.shards),
                bucket % self.shards,
            )
            return _SEGMENT_CODEC.pack(bucket, shards, **segments)

        shared = np.flatnonzero(responses.kind[codes] != _SINGLE)
        segments = build_segments(starts[shared], counts[shared]) | {
            "tag": anchors[codes[shared]]
        }
        needs_split = segments["has_text"] & (responses.kind[codes[shared]] == _HOT)
        unsplit = np.flatnonzero(~needs_split)
        hot = shared[needs_split]
        windows = build_segments(
            expand_ranges(starts[hot], counts[hot]),
            np.ones(counts[hot].sum(), np.int64),
        )
        by_anchor = pack_segments(
            {name: values.take(unsplit) for name, values in segments.items()}
        )
        return pa.concat_tables(
            [by_anchor, pack_segments(windows | {"tag": hash_values(windows["text"])})]
        )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths = find_runs(mask)
    return starts[mask[starts]], lengths[mask[starts]]


def _find_repeated_windows(
    texts: pa.Array, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment, offset and length of each run of windows that also occur in a document with a smaller id."""
    data, offsets = flatten_bytes(texts)
    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(
        (compute_permuted_lcp(data, suffix_array) < width)[suffix_array], dtype=np.int32
    )

    # A segment's last suffixes extend into the next segment. They are sorted with the rest, but are not valid windows.
    window_counts = np.diff(offsets) - width + 1
    segment_at = np.full(len(data), -1, np.int32)
    segment_at[expand_ranges(offsets[:-1], window_counts)] = get_parent_indices(
        window_counts
    )
    segments = segment_at[suffix_array]
    is_window = segments >= 0
    owner_ids, (starts, lengths) = doc_ids[segments[is_window]], find_runs(
        group_ids[is_window]
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array[is_window]] = owner_ids > np.repeat(
        np.minimum.reduceat(owner_ids, starts), lengths
    )

    starts, lengths = _find_true_runs(is_repeated)
    return segment_at[starts], starts - offsets[segment_at[starts]], lengths


def _search_shard(width: int, array_bytes: int, rows: pa.Table) -> pa.Table:
    """Find the repeated windows in a shard.

    Only the earliest copy of a segment is searched, and only if another such segment shares its anchor.
    """
    segments = _SEGMENT_CODEC.unpack(rows)
    with_text = np.flatnonzero(segments.has_text)
    texts = to_binary_array(
        segments.text,
        lengths_to_offsets(segments.windows[with_text] + np.int64(width - 1)),
    )
    is_duplicate = segments.doc_id[with_text] > _min_over_duplicates(
        texts, segments.doc_id[with_text]
    )
    _, anchor_codes = factorize(segments.tag[with_text])
    is_candidate = ~is_duplicate & (
        np.bincount(anchor_codes, ~is_duplicate)[anchor_codes] > 1
    )

    duplicates = np.append(np.flatnonzero(~segments.has_text), with_text[is_duplicate])
    duplicate_fields = {
        name: getattr(segments, name)[duplicates] for name in _MATCH_CODEC.types
    }
    matches = [_MATCH_CODEC.pack(0, segments.sender[duplicates], **duplicate_fields)]
    # Many near-duplicates make for large shards. Anchors are independent, so such shards use several suffix arrays.
    num_arrays = compute_num_parts(texts.filter(is_candidate).nbytes, array_bytes)
    for mask in (
        is_candidate & (anchor_codes % num_arrays == index)
        for index in range(num_arrays)
    ):
        matched, offsets, counts = _find_repeated_windows(
            texts.filter(mask), segments.doc_id[with_text[mask]], width
        )
        matched = with_text[mask][matched]
        backrefs = np.zeros_like(counts)
        starts = segments.start[matched] + offsets
        matches.append(
            _MATCH_CODEC.pack(
                0, segments.sender[matched], start=starts, windows=counts, echo=backrefs
            )
        )
    return pa.concat_tables(matches)


def _remove_spans(
    width: int, whole_characters: bool, docs: pa.Table, rows: pa.Table
) -> pa.Table:
    docs, matches = sort_deterministically(docs), _MATCH_CODEC.unpack(rows)
    data, offsets = flatten_bytes(docs["text"])
    windows = expand_ranges(matches.start.astype(np.int64), matches.windows)
    backrefs = matches.echo.repeat(matches.windows)
    is_repeated = np.zeros(len(data), bool)
    with_backref = np.flatnonzero(backrefs)
    is_repeated[windows] = backrefs == 0
    # Back-references take two passes: a segment may refer to one split into windows, which may refer to others.
    for _ in range(2):
        is_repeated[windows[with_backref]] = is_repeated[
            windows[with_backref] - backrefs[with_backref]
        ]
    starts, counts = _find_true_runs(is_repeated)
    starts, ends = merge_spans(starts, starts + counts + width - 1, offsets)
    if whole_characters:
        is_continuation = np.append(is_continuation_byte(data), False)
        while is_continuation[starts].any() or is_continuation[ends].any():
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
    run_lengths = np.diff(
        np.stack([starts, ends], 1).ravel(), prepend=0, append=len(data)
    )
    retained = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    columns = {
        "doc_id": docs["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": to_list_array(
            to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
            span_offsets,
        ),
        "kept": to_binary_array(
            retained, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).cast(pa.binary()),
    }
    return pa.table(
        columns
        | {
            name: docs[name]
            for name in docs.column_names
            if name.startswith("carried_")
        }
    )


def _deduplicate_substrings(
    docs: DataFrame,
    width: int,
    whole_characters: bool,
    bucket_bytes: int,
    hot_segments: int,
) -> DataFrame:
    """Run the four steps in the module docstring. Columns named `carried_...` are passed through."""
    if width < 8:
        raise ValueError("a repeat must have at least 8 bytes")
    num_buckets = compute_num_buckets(count_text_bytes(docs), bucket_bytes)
    buckets = assign_buckets(docs, num_buckets)
    segments = look_up(
        buckets,
        _SharedSegmentLookup(width, num_buckets, hot_segments),
        _SEGMENT_CODEC.schema,
    )
    shards = segments.groupBy("receiver")
    matches = shards.applyInArrow(
        lambda rows: _search_shard(width, bucket_bytes // 2, rows), _MATCH_CODEC.schema
    )
    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *docs.drop("doc_id", "text").schema]
    )
    cogrouped = buckets.groupBy("bucket").cogroup(matches.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda bucket, rows: _remove_spans(width, whole_characters, bucket, rows),
        schema,
    )


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    hot_segments: int = HOT_SEGMENT_THRESHOLD,
) -> DataFrame:
    """Find every byte covered by a substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal repeated `spans` as half-open ranges of UTF-8
    bytes, and the `kept` bytes, which may end or resume mid-character. Substrings never cross document boundaries
    and are matched against the original input. Null text is treated as empty. Rows with equal ids are not
    deduplicated against each other, and null ids sort last. `bucket_bytes` and `hot_segments` only tune performance.
    """
    return _deduplicate_substrings(
        select_id_and_text(docs), min_bytes, False, bucket_bytes, hot_segments
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by `repeated_spans` from `text`, preserving all other columns.

    Characters that are only partly repeated are kept. Documents whose entire text is removed are dropped, while
    those that were already empty or null are kept with empty text.
    """
    aliases = {name: f"carried_{index}" for index, name in enumerate(docs.columns)} | {
        "text": "text"
    }
    renamed = docs.toDF(*aliases.values())
    prepared = renamed.withColumns(
        {"doc_id": col(aliases["doc_id"]).cast("long"), "text": sanitize_text()}
    )
    return (
        _deduplicate_substrings(
            prepared, min_bytes, True, BUCKET_BYTES, HOT_SEGMENT_THRESHOLD
        )
        .where((length("kept") > 0) | (col("n_bytes") == 0))
        .withColumn("text", col("kept").cast("string"))
        .select(*aliases.values())
        .toDF(*aliases)
    )
