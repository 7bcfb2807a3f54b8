"""Tokenizer files, read on the driver and loaded once per Python worker."""

from __future__ import annotations

import copy
import hashlib
import json
import os
import string
from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace

from tillroll.llm.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    lengths_to_offsets,
    segmented_sum,
)

Opened = TypeVar("Opened")

_PIECES_PER_CALL = 512
# The second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace.
_BEFORE_END_OF_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Split patterns and a normalizer that are known never to merge a space with the preceding word.
_WORD_PATTERNS = [
    {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
]
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether encoding each word alone, with its leading spaces, gives the same ids as encoding the text."""
    splitters = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    byte_levels = [
        step
        for step in splitters
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    patterns = [
        step
        for step in splitters
        if step.get("pattern") in _WORD_PATTERNS and step["behavior"] == "Removed"
    ]
    return (
        len(byte_levels) + len(patterns) == len(splitters)
        and any(step.get("use_regex") or step.get("invert") for step in splitters[:1])
        and all(
            step["type"] in ("NFC", "NFD", "Lowercase") or step == _COLLAPSE_SPACES
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
        and not any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
    )


def _pad_to_width(values: pa.Array, width: int) -> np.ndarray:
    """Pad each binary value to `width` bytes, storing its length in the last. Values must be shorter than `width`."""
    data, offsets = flatten_bytes(values)
    rows = np.zeros((len(values), width), np.uint8)
    lengths = np.diff(offsets).astype(np.uint8)
    rows[np.arange(width, dtype=np.uint8) < lengths[:, None]] = data
    rows[:, -1] = lengths
    return rows


class _TokenCache:
    """A 50 MB direct-mapped cache of token ids for short pieces. A slot collision evicts the existing entry."""

    _SLOT_BITS, _WIDTH = 20, 24

    def __init__(self) -> None:
        self._pieces, self._ids = (
            np.zeros(1 << self._SLOT_BITS, f"V{self._WIDTH}") for _ in range(2)
        )

    def _fits(self, values: pa.Array) -> np.ndarray:
        return pc.binary_length(values).to_numpy() < self._WIDTH

    def _slots(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys = _pad_to_width(pieces, self._WIDTH)
        slots = combine_hashes(*keys.view(np.uint64).T) >> (64 - self._SLOT_BITS)
        return slots.view(np.int64), keys.ravel().view(self._pieces.dtype)

    def recall(self, pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the pieces found in the cache, and their token ids."""
        cacheable = np.flatnonzero(self._fits(pieces))
        slots, keys = self._slots(pieces.take(cacheable))
        is_hit = self._pieces[slots] == keys
        rows = self._ids[slots[is_hit]].view(np.uint8).reshape(-1, self._WIDTH)
        ids = rows[np.arange(self._WIDTH, dtype=np.uint8) < rows[:, -1:]]
        return cacheable[is_hit], to_binary_array(ids, lengths_to_offsets(rows[:, -1]))

    def remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(self._fits(pieces) & self._fits(ids))
        slots, keys = self._slots(pieces.take(cacheable))
        slots, first_indices = np.unique(slots, return_index=True)
        self._pieces[slots] = keys[first_indices]
        self._ids[slots] = (
            _pad_to_width(ids.take(cacheable[first_indices]), self._WIDTH)
            .ravel()
            .view(self._ids.dtype)
        )


class _TokenizerFile:
    """Base class for file-backed tokenizers. `version` is a digest of the file and its library version."""

    def __init__(self, path: str, library_version: str) -> None:
        self._content = Path(path).read_bytes()
        self.version = hashlib.sha256(
            library_version.encode() + b"\n" + self._content
        ).hexdigest()
        self._opened = SimpleNamespace(value={})

    def for_workers(self, spark: SparkSession) -> Self:
        """Return a copy for use in tasks. Workers reuse a broadcast across tasks, so objects cached in it persist."""
        worker_copy = copy.copy(self)
        worker_copy._opened = spark.sparkContext.broadcast({})
        return worker_copy

    def _once(self, name: str, factory: Callable[[], Opened]) -> Opened:
        if name not in self._opened.value:
            self._opened.value[name] = factory()
        return self._opened.value[name]

    def normalised(self, text: Column) -> Column:
        """Return a canonical form of the text, removing differences that this tokenizer is known to ignore."""
        return text


class JsonTokenizer(_TokenizerFile):
    """A tokenizer backed by the `tokenizers` library, used without added special tokens, truncation or padding.

    If the tokenizer is known to split before spaces and punctuation, texts are pre-split into *pieces* there, and
    only pieces missing from the worker's cache are passed to the library. This produces the same ids much faster.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path, f"tokenizers {tokenizers.__version__}")
        config = json.loads(self._content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.id_type = np.min_scalar_type(
            max(self._open_library().get_vocab().values())
        )
        self.word_by_word = _encodes_word_by_word(config)
        self.is_plain_bpe = model["type"] == "BPE" and not any(
            [config["normalizer"], config["pre_tokenizer"], added_tokens]
            + [
                model.get(option)
                for option in ("end_of_word_suffix", "continuing_subword_prefix")
            ]
            + [model.get(option) for option in ("dropout", "fuse_unk", "ignore_merges")]
        )
        normalizers = _get_stage_steps(config["normalizer"], "normalizers")
        self._collapses_spaces = self.word_by_word and _COLLAPSE_SPACES in normalizers
        delimiters = set(string.punctuation).difference(
            *(token["content"] for token in added_tokens)
        )
        self._is_splitting = bytes(chr(byte) in delimiters for byte in range(256))

    def _open_library(self) -> tokenizers.Tokenizer:
        backend = tokenizers.Tokenizer.from_buffer(self._content)
        backend.no_truncation()
        backend.no_padding()
        return backend

    @property
    def _library(self) -> tokenizers.Tokenizer:
        return self._once("library", self._open_library)

    def normalised(self, text: Column) -> Column:
        return regexp_replace(text, r"\s+", " ") if self._collapses_spaces else text

    def piece_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split positions: text boundaries, spaces after known non-whitespace, and punctuation after a-z."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
        after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_non_ascii] = ~np.isin(
            data[after_non_ascii - 2], _BEFORE_END_OF_SPACE
        )
        is_delimiter = np.frombuffer(data.tobytes().translate(self._is_splitting), bool)
        is_boundary[1:-1] |= (
            is_delimiter[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask_library(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces as pre-tokenized input. The library encodes each separately and maps each id to its piece."""
        results = [pa.array([], pa.large_binary())]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = (
                pieces[start : start + _PIECES_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            encoding = self._library.encode(
                texts.tolist(), is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(texts)
            )
            results.append(
                to_binary_array(
                    np.array(encoding.ids, self.id_type), lengths_to_offsets(counts)
                )
            )
        return pa.concat_arrays(results)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token ids per distinct piece, each piece's index into them, and each text's first piece offset."""
        data, offsets = flatten_bytes(texts)
        bounds = (
            self.piece_bounds(data, offsets)
            if self.word_by_word
            else np.unique(offsets)
        )
        pieces = to_binary_array(data, bounds).dictionary_encode()
        cache = self._once("memo", _TokenCache)
        hits, cached_ids = cache.recall(pieces.dictionary)
        misses = np.delete(np.arange(len(pieces.dictionary)), hits)
        new_ids = self._ask_library(new_pieces := pieces.dictionary.take(misses))
        cache.remember(new_pieces, new_ids)
        positions = np.empty(len(pieces.dictionary), np.int32)
        positions[np.append(hits, misses)] = np.arange(len(positions))
        return (
            pa.concat_arrays([cached_ids, new_ids]),
            positions[pieces.indices],
            np.searchsorted(bounds, offsets),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        ids, piece_indices, offsets = self._pieces(texts)
        return (
            segmented_sum(pc.binary_length(ids).to_numpy()[piece_indices], offsets)
            // self.id_type.itemsize
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into one binary value as `id_type` integers."""
        ids, piece_indices, offsets = self._pieces(texts)
        data, piece_offsets = flatten_bytes(ids.take(piece_indices))
        return to_binary_array(data, piece_offsets[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids, including special tokens. Without a decoder, tokens are joined with spaces."""
        backend, ids = self._library, ids.fill_null([]) if ids.null_count else ids
        if backend.decoder is not None:
            return pa.array(
                [
                    backend.decode(row, skip_special_tokens=False)
                    for row in ids.to_pylist()
                ],
                pa.string(),
            )

        def build_vocab() -> pa.Array:
            return pa.array(
                map(backend.id_to_token, range(max(backend.get_vocab().values()) + 1)),
                pa.string(),
            )

        offsets = ids.offsets.to_numpy()
        tokens = self._once("spellings", build_vocab).take(ids.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], tokens), " "
        )


class SentencePieceTokenizer(_TokenizerFile):
    """A tokenizer backed by the `sentencepiece` library, used without BOS and EOS tokens."""

    def __init__(self, path: str) -> None:
        super().__init__(path, f"sentencepiece {sentencepiece.__version__}")

    def count(self, texts: pa.Array) -> np.ndarray:
        backend = self._once(
            "library",
            lambda: sentencepiece.SentencePieceProcessor(model_proto=self._content),
        )
        return np.fromiter(
            map(len, map(backend.encode, texts.to_pylist())), np.int64, len(texts)
        )


def open_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    return (
        SentencePieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
    )
