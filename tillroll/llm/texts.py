"""Text processing within a task: size-bounded batching, word splitting and shingling."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillroll.llm.arrays import (
    to_binary_array,
    combine_hashes,
    sliding_uint64,
    flatten_bytes,
    mix64,
    find_runs,
    gather_substrings,
)

# Approximate amount of text that a task processes at a time. A single longer text is not split.
BATCH_BYTES = 2 << 20
PADDING_WORD_HASH = mix64(np.zeros(1, np.uint64))[0]


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        ord(" ") if chr(byte) in separators else byte for byte in range(256)
    ).lower()


_NOT_ALPHANUMERIC = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_PUNCTUATION_TRANSLATION = _build_translation_table(_NOT_ALPHANUMERIC)
NON_LETTER_TRANSLATION = _build_translation_table(_NOT_ALPHANUMERIC + string.digits)


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by the empty string."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def iter_batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of whole sequences, each covering about `batch_size` elements."""
    starts, lengths = find_runs(offsets[:-1] // batch_size)
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    return (
        texts[batch_slice]
        for batch_slice in iter_batch_slices(flatten_bytes(texts)[1], batch_bytes)
    )


def make_batched_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that takes a size-bounded batch of texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches(texts)] or [batch_fn(texts)]
        )

    return arrow_udf(apply, result_type)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


@dataclass(frozen=True)
class Words:
    """All words in a batch of texts, with A-Z lowercased. Text `i` contains words `offsets[i]:offsets[i + 1]`."""

    original: np.ndarray
    folded: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Words:
        data, text_offsets = flatten_bytes(texts)
        folded = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        in_word = folded != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
        return cls(
            data,
            folded,
            text_offsets,
            starts,
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Words:
        """Split on non-alphanumeric ASCII characters and on typographic quotes, dashes and spaces.

        Case is folded in every script. Lowercasing preserves the character count, so spans still align with the input.
        """
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        # Sharp s and final sigma change in a round trip through uppercase. Their replacements keep the byte length.
        case_folded = (
            bytearray(data)
            .replace("ß".encode(), b"ss")
            .replace("ς".encode(), "σ".encode())
        )
        cleaned = np.frombuffer(case_folded, np.uint8)
        # Find the symbols from U+0080 to U+00BF and from U+2000 to U+203F by their leading UTF-8 bytes.
        pos_c2 = np.flatnonzero(data == 0xC2)
        pos_e2 = np.flatnonzero(data == 0xE2)
        cleaned[pos_c2[:, None] + [0, 1]] = cleaned[
            pos_e2[data[pos_e2 + 1] == 0x80, None] + [0, 1, 2]
        ] = ord(" ")
        return replace(
            cls.of(to_binary_array(cleaned, text_offsets), _PUNCTUATION_TRANSLATION),
            original=data,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time.

        No word of up to eight bytes hashes to `PADDING_WORD_HASH`.
        """
        blocks = sliding_uint64(self.folded ^ ord(" "))

        def read_block(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return blocks[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)

        hashes = mix64(read_block(self.starts, self.lengths))
        active = np.flatnonzero(self.lengths > 8)
        for pos in (8, 16, 24):
            hashes[active] = mix64(
                hashes[active]
                ^ read_block(self.starts[active] + pos, self.lengths[active] - pos)
            )
            active = active[self.lengths[active] > pos + 8]
        hashes[active] = hash_values(
            gather_substrings(self.folded, self.starts[active], self.lengths[active])
        )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of words `first` to `last` within their text, as zero-based code point offsets."""
        continuations = np.flatnonzero(is_continuation_byte(self.original))
        positions = (
            self.text_offsets[self.text_of(first)],
            self.starts[first],
            self.starts[last] + self.lengths[last],
        )
        text_start, start, end = (
            byte_pos - np.searchsorted(continuations, byte_pos)
            for byte_pos in positions
        )
        return start - text_start, end - text_start


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not the first byte of a character."""
    return (data & 0xC0) == 0x80


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word shingle starting at each word. Hashes are invalid where shingles cross a text boundary."""
    padded = np.append(word_hashes, np.zeros(width, np.uint64))
    return combine_hashes(
        *(padded[shift : shift + len(word_hashes)] for shift in range(width))
    )
