"""Text batches stored as flat NumPy arrays to avoid per-word Python overhead."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from farelane.llm.arrays import (
    to_list_array,
    to_struct_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

SPACE = ord(" ")
# Byte lookup table for tokenizing on ASCII whitespace: 1 for word bytes, 0 for separators.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# Half-open [start, end) text spans, measured in code points.
TEXT_SPANS_TYPE = "array<struct<start: long, end: long>>"

_MAX_VECTORISED_WORD_BYTES = 32
# Pad the unused tail of an 8-byte block with 0xFF, which never occurs in valid UTF-8.
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * used_bytes) for used_bytes in range(9)], np.uint64
)
_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBatch:
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def starts_character(self) -> np.ndarray:
        return self.octets & 0xC0 != 0x80

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        return self.to_arrow().cast(pa.large_string()).to_pylist()

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def classify(self, classify_char: Callable[[str], int]) -> np.ndarray:
        """Return the character class of each byte, calling ``classify_char`` once per distinct character."""
        ascii_classes = bytes(
            classify_char(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        classes = np.frombuffer(bytearray(self.data.translate(ascii_classes)), np.uint8)
        non_ascii_indices = np.flatnonzero(self.octets >= 0x80)
        code_points = np.frombuffer(
            self.octets[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_code_points, inverse_indices = np.unique(
            code_points, return_inverse=True
        )
        class_lookup = np.array(
            [
                classify_char(chr(code_point))
                for code_point in unique_code_points.tolist()
            ],
            np.uint8,
        )
        classes[non_ascii_indices] = np.repeat(
            class_lookup[inverse_indices],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def words(self, word_byte_table: bytes = NON_WHITESPACE_TABLE) -> WordSpans:
        return self.runs(np.frombuffer(self.data.translate(word_byte_table), bool))

    def runs(self, mask: np.ndarray) -> WordSpans:
        """Return the contiguous byte runs in each text where ``mask`` is true."""
        return WordSpans(self, *_find_true_runs(mask, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """Word boundaries: word ``j`` spans bytes ``starts[j]:ends[j]``; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.texts.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words. N-grams never cross text boundaries."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, lengths and per-text offsets of all word shingles.

        A text with at least one word but fewer than ``length`` yields a single shingle.
        """
        word_counts = self.counts
        shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
        lengths = np.repeat(np.minimum(word_counts, length), shingle_counts)
        return (
            concat_ranges(self.offsets[:-1], shingle_counts),
            lengths,
            lengths_to_offsets(shingle_counts),
        )

    def phrase_hashes(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the n-gram at each start index. The cost is independent of ``length``."""
        prefix_sums, inverse_powers = self._rolling_sums
        return splitmix64(
            (prefix_sums[start_indices + length] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def phrases(self, start_indices: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return the n-gram of ``length`` words at each start index, with one space after every word."""
        return extract_slices(
            self.spaced.data,
            self.spaced.offsets[start_indices],
            self.spaced.offsets[start_indices + length],
        )

    @cached_property
    def spaced(self) -> TextBatch:
        """A batch with one entry per word, each with a trailing space."""
        lengths = self.ends - self.starts + 1
        offsets = lengths_to_offsets(lengths)
        octets = np.frombuffer(self.texts.data + b" ", np.uint8)[
            concat_ranges(self.starts, lengths)
        ]
        octets[offsets[1:] - 1] = SPACE
        return TextBatch(octets.tobytes(), offsets)

    def cover(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> MergedWordRanges:
        """Return the union of the given word ranges, merging any that overlap or are adjacent."""
        size = len(self.starts) + 1
        coverage = np.cumsum(
            np.bincount(start_indices, minlength=size)
            - np.bincount(start_indices + length, minlength=size)
        )
        return MergedWordRanges(self, *_find_true_runs(coverage[:-1] > 0, self.offsets))

    @cached_property
    def _rolling_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(
                np.full(
                    len(self.starts),
                    pow(_NGRAM_HASH_BASE, exponent, 1 << 64),
                    np.uint64,
                )
            )
            for exponent in (1, -1)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes() * powers)]),
            inverse_powers,
        )


@dataclass(frozen=True)
class MergedWordRanges:
    """Non-overlapping, non-adjacent word ranges, grouped by text."""

    words: WordSpans
    first: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def word_counts(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.end - self.first)[self.offsets])

    def text_spans(self) -> pa.Array:
        """Convert the word ranges to code point spans of type ``TEXT_SPANS_TYPE``."""
        words, texts = self.words, self.words.texts
        byte_offsets = (
            texts.offsets[offsets_to_parent_indices(self.offsets)],
            words.starts[self.first],
            words.ends[self.end - 1],
        )
        continuation_indices = np.flatnonzero(~texts.starts_character)
        text_start, start, end = (
            positions - np.searchsorted(continuation_indices, positions)
            for positions in byte_offsets
        )
        return to_list_array(
            to_struct_array(start=start - text_start, end=end - text_start),
            self.offsets,
        )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each byte offset as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each UTF-8 slice. Slices of up to eight bytes never collide."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64(blocks[starts] | _PADDING_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                | _PADDING_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    bounds = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
    )
    return hashes


def extract_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-group offsets of runs of true values, splitting runs at group boundaries."""
    previous = np.concatenate([[False], mask])
    current = np.concatenate([mask, [False]])
    is_boundary = previous != current
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & current)
    return (
        starts,
        np.flatnonzero(is_boundary & previous),
        np.searchsorted(starts, offsets),
    )
