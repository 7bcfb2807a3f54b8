"""BPE encoding with chunk-level deduplication across documents, and BPE decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the preceding bytes alone, so
shared passages produce identical chunks. Each shared chunk is encoded once and joined back to its documents. The
remaining chunks are encoded per document.

A split may fall inside a token, so every chunk boundary is repaired. A window around it is re-encoded and widened
until both ends match the chunks' tokens. The result is exact: either the tokenizer splits at the window's ends
anyway, or it is plain BPE, where a sequence is correct if every pair of adjacent tokens is. See Berglund and van
der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    collect_list,
    collect_set,
    explode_outer,
    struct,
    xxhash64,
)

from tillroll.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    gather_substrings,
)
from tillroll.llm.texts import (
    is_continuation_byte,
    select_id_and_text,
    make_batched_text_udf,
    iter_batch_slices,
)
from tillroll.llm.tokenizer import JsonTokenizer
from tillroll.operators.joins import skew_join

CHUNK_BYTES = 512
_BYTES_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 16

# The Gear hash shifts left and adds a table entry for each byte, so its 16 bits depend on the last 16 bytes.
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the offsets that split texts into chunks of about `chunk_bytes` bytes, aligned to UTF-8 characters."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    splits = np.flatnonzero(hashes < (1 << 16) // chunk_bytes)
    offset_in_text = splits - offsets[np.searchsorted(offsets, splits, "right") - 1]
    has_min_gap = (
        np.minimum(offset_in_text, np.diff(splits, prepend=0)) >= _GEAR_WINDOW_BYTES
    )
    return np.union1d(
        splits[has_min_gap & ~is_continuation_byte(data[splits])], offsets
    )


def _compute_digests(chunks: pa.Array) -> pa.Array:
    return pa.array(
        list(map(xxhash.xxh3_128_digest, chunks.to_numpy(zero_copy_only=False))),
        pa.binary(),
    )


def _compute_chunk_digests(chunk_bytes: int, texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    bounds = find_chunk_boundaries(data, offsets, chunk_bytes)
    return to_list_array(
        _compute_digests(to_binary_array(data, bounds)),
        np.searchsorted(bounds, offsets),
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=3).compress
    return pa.array(
        list(map(compress, texts.cast(pa.binary()).to_numpy(zero_copy_only=False))),
        pa.binary(),
    )


def _decompress_batches(
    compressed: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Decompress texts in size-bounded batches, yielding each batch's row slice, bytes and offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    frames = compressed.to_numpy(zero_copy_only=False)
    sizes = np.fromiter(
        map(zstandard.frame_content_size, frames), np.int64, len(frames)
    )
    for row_slice in iter_batch_slices(lengths_to_offsets(sizes), _BYTES_PER_BATCH):
        yield row_slice, np.frombuffer(
            b"".join(map(decompress, frames[row_slice])), np.uint8
        ), lengths_to_offsets(sizes[row_slice])


def _merge_chunk_encodings(
    tokenizer: JsonTokenizer,
    data: np.ndarray,
    offsets: np.ndarray,
    bounds: np.ndarray,
    encodings: pa.Array,
) -> pa.Array:
    """Merge chunk encodings into the token ids of each full text, re-encoding around chunk boundaries."""
    id_bytes = tokenizer.id_type.itemsize

    def flatten_ids(encodings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_data, id_offsets = flatten_bytes(encodings)
        return id_data.view(tokenizer.id_type), id_offsets // id_bytes

    chunk_tokens, chunk_starts = flatten_ids(encodings)
    word_bounds = tokenizer.piece_bounds(data, offsets)
    splits = np.setdiff1d(bounds, offsets)
    text_idx = np.searchsorted(offsets, splits, "right") - 1
    radius = np.full(len(splits), 2)

    def encode_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return tokenizer.encode(gather_substrings(data, starts, ends - starts))

    def edge_matches(
        edge: pa.Array,
        stale_from: np.ndarray,
        stale_to: np.ndarray,
        windows: pa.Array,
        outer: slice,
    ):
        """Check that each window edge matches the chunk's tokens and the full window keeps the outermost one."""
        stale = gather_substrings(chunk_tokens, stale_from, stale_to - stale_from)
        triples = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (edge, stale, windows)
            )
        )
        return np.array(
            [
                ids == old != b"" and ids[outer] == new[outer]
                for ids, old, new in triples
            ],
            bool,
        )

    while True:
        left = word_bounds.take(
            np.searchsorted(word_bounds, splits) - radius, mode="clip"
        )
        right = word_bounds.take(
            np.searchsorted(word_bounds, splits, "right") - 1 + radius, mode="clip"
        )
        starts, ends = merge_spans(
            np.maximum(left, offsets[text_idx]),
            np.minimum(right, offsets[text_idx + 1]),
            offsets,
        )
        first = np.searchsorted(bounds, starts, "right")
        last = np.searchsorted(bounds, ends) - 1
        head, tail, windows = (
            encode_spans(starts, bounds[first]),
            encode_spans(bounds[last], ends),
            encode_spans(starts, ends),
        )
        stale_from = np.maximum(
            chunk_starts[first] - np.diff(flatten_ids(head)[1]), chunk_starts[first - 1]
        )
        stale_to = np.minimum(
            chunk_starts[last] + np.diff(flatten_ids(tail)[1]), chunk_starts[last + 1]
        )
        converged = np.isin(starts, offsets) | edge_matches(
            head, stale_from, chunk_starts[first], windows, slice(id_bytes)
        )
        converged &= np.isin(ends, offsets) | edge_matches(
            tail, chunk_starts[last], stale_to, windows, slice(-id_bytes, None)
        )
        if converged.all():
            break
        radius[~converged[np.searchsorted(starts, splits) - 1]] *= 2

    # Valid and stale token segments alternate. Replace each stale segment with its re-encoded window.
    segments = to_binary_array(
        chunk_tokens,
        np.concatenate(
            [[0], np.stack([stale_from, stale_to], 1).ravel(), [len(chunk_tokens)]]
        ),
    )
    take_idx = np.arange(len(segments))
    take_idx[1::2] = len(segments) + np.arange(len(windows))
    offset_shifts = lengths_to_offsets(
        np.diff(flatten_ids(windows)[1]) - (stale_to - stale_from)
    )
    text_starts = (
        chunk_starts[np.searchsorted(bounds, offsets)]
        + offset_shifts[np.searchsorted(starts, offsets)]
    )
    return to_list_array(
        flatten_ids(pa.concat_arrays([segments, windows]).take(take_idx))[0].astype(
            np.int32
        ),
        text_starts,
    )


def _encode_shared_chunks(
    tokenizer: JsonTokenizer, chunk_bytes: int, rows: Iterator[pa.RecordBatch]
):
    """Encode the shared chunks assigned to each row."""
    for batch in rows:
        for row_slice, data, offsets in _decompress_batches(batch["compressed"]):
            chunks = to_binary_array(
                data, find_chunk_boundaries(data, offsets, chunk_bytes)
            )
            assigned = batch["wanted"][row_slice].flatten().unique()
            chunk_idx = pc.index_in(assigned, _compute_digests(chunks))
            ids = tokenizer.encode(chunks.take(chunk_idx.drop_null()))
            yield pa.record_batch(
                {
                    "digest": assigned.filter(chunk_idx.is_valid()),
                    "ids": ids.cast(pa.binary()),
                }
            )


def _assemble_token_ids(
    tokenizer: JsonTokenizer,
    chunk_bytes: int,
    compressed: pa.Array,
    shared_chunks: pa.Array,
) -> pa.Array:
    """Return the token ids of each text, reusing the encodings of its shared chunks."""
    results = [pa.array([], pa.list_(pa.int32()))]
    for row_slice, data, offsets in _decompress_batches(compressed):
        bounds = find_chunk_boundaries(data, offsets, chunk_bytes)
        shared = shared_chunks[row_slice].flatten()
        chunks = to_binary_array(data, bounds)
        take_idx = (
            pc.index_in(_compute_digests(chunks), shared.field("digest"))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        unshared = np.flatnonzero(take_idx < 0)
        take_idx[unshared] = len(shared) + np.arange(len(unshared))
        encodings = [
            shared.field("ids").cast(pa.large_binary()),
            tokenizer.encode(chunks.take(unshared)),
        ]
        results.append(
            _merge_chunk_encodings(
                tokenizer,
                data,
                offsets,
                bounds,
                pa.concat_arrays(encodings).take(take_idx),
            )
        )
    return pa.concat_arrays(results)


def encode(
    docs: DataFrame, tokenizer: JsonTokenizer, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for every input row, even if its id is null or duplicated.

    Null text is treated as empty and produces no tokens. Texts are compressed and shuffled once, to join them with
    their chunk encodings.
    """
    if not (tokenizer.word_by_word or tokenizer.is_plain_bpe):
        raise ValueError(
            "chunk joins can be repaired exactly only for plain BPE, or one that splits at spaces"
        )
    tokenizer = tokenizer.for_workers(docs.sparkSession)
    keyed_docs = select_id_and_text(docs).withColumn("row", xxhash64("doc_id", "text"))
    digests = make_batched_text_udf(
        partial(_compute_chunk_digests, chunk_bytes), "array<binary>"
    )("text")
    row_digests = keyed_docs.select(
        "row", explode_outer(array_distinct(digests)).alias("digest")
    ).dropna()
    texts = keyed_docs.select(
        "row",
        "doc_id",
        make_batched_text_udf(_compress_texts, "binary")("text").alias("compressed"),
    )

    row_ranges = row_digests.groupBy("digest").agg(
        F.min("row").alias("row"), F.max("row").alias("last")
    )
    assignments = (
        row_ranges.where("row < last")
        .groupBy("row")
        .agg(collect_list("digest").alias("wanted"))
    )
    encode_shared = partial(_encode_shared_chunks, tokenizer, chunk_bytes)
    shared_encodings = texts.join(assignments, "row").mapInArrow(
        encode_shared, "digest binary, ids binary"
    )
    chunks_agg = collect_set(struct("digest", "ids")).alias("supplied")
    chunks_by_row = (
        skew_join(row_digests, shared_encodings, "digest")
        .repartition("row")
        .groupBy("row")
        .agg(chunks_agg)
    )

    @arrow_udf("array<int>")
    def assemble_ids(compressed: pa.Array, shared_chunks: pa.Array) -> pa.Array:
        return _assemble_token_ids(tokenizer, chunk_bytes, compressed, shared_chunks)

    return texts.join(chunks_by_row, "row", "left").select(
        "doc_id", assemble_ids("compressed", "supplied").alias("ids")
    )


def decode_batches(tokenizer: JsonTokenizer, ids: pa.Array) -> Iterator[pa.Array]:
    """Decode lists of token ids to text, in batches bounded by token count."""
    return (
        tokenizer.decode(ids[row_slice])
        for row_slice in iter_batch_slices(ids.offsets.to_numpy(), _IDS_PER_BATCH)
    )


def decode(encoded: DataFrame, tokenizer: JsonTokenizer) -> DataFrame:
    """Add a `text` column decoded from `ids`, including special tokens. A null list decodes to an empty string."""
    tokenizer = tokenizer.for_workers(encoded.sparkSession)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], pa.string()), *decode_batches(tokenizer, ids)]
        )

    return encoded.withColumn("text", decode_ids("ids"))
