"""Byte-level BPE encoding and decoding that produces the same token ids as the ``tokenizers`` library.

Two bytes that are never adjacent in a vocabulary token cannot be merged, so it is safe to split between them. Splitting
there and at the pre-tokenizer's word boundaries yields short, frequently repeated fragments. Fragments are deduplicated
per batch and encoded independently, and their token ids are then concatenated for each text.
"""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from farelane.llm.arrays import (
    KeyIndex,
    to_list_array,
    to_struct_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from farelane.llm.batches import (
    LARGE_CHUNK_BYTES,
    configure_python_workers,
    with_udf_columns,
)
from farelane.llm.texts import SPACE, TextBatch

# Contraction suffixes, including the apostrophe, that the pre-tokenizer treats as separate words.
CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_MAX_VECTORIZED_FRAGMENT_LENGTH = 48
_LETTER, _NUMBER, _SYMBOL, _BLANK = range(4)


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables. ``ranks`` and ``merged`` align with ``pairs`` and end with a sentinel for all other pairs."""

    tokens: pa.Array
    byte_ids: np.ndarray
    joinable: np.ndarray
    pairs: KeyIndex
    ranks: np.ndarray
    merged: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE tokenizer from a JSON file in the ``tokenizers`` library's format."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            id_: token.translate(byte_decoder).encode("latin-1", "ignore")
            for token, id_ in token_to_id.items()
        }
        id_to_bytes |= {id_: content for content, id_ in added_tokens.items()}
        tokens = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

        byte_pairs = {
            first << 8 | second
            for token in id_to_bytes.values()
            for first, second in zip(token, token[1:])
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        rules = {
            token_to_id[a] * len(tokens) + token_to_id[b]: (rank, token_to_id[a + b])
            for rank, (a, b) in enumerate(merges)
        }
        pairs = sorted(rules)
        ranks, merged_ids = np.array(
            [*map(rules.get, pairs), (np.iinfo(np.int32).max, -1)], np.int32
        ).T.copy()
        byte_ids = np.array([token_to_id[character] for character in alphabet])
        joinable = np.isin(range(1 << 16), [*byte_pairs])
        return cls(
            tokens,
            byte_ids,
            joinable,
            KeyIndex(np.array(pairs, np.int64)),
            ranks,
            merged_ids,
            added_tokens,
        )

    def encode(self, texts: TextBatch) -> pa.Array:
        boundaries = self.cuts(texts)
        fragments = TextBatch(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = self._encode_fragments(TextBatch.of(fragments.dictionary)).take(
            fragments.indices
        )
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        empty_token_id = len(self.tokens) - 1
        token_bytes = TextBatch.of(
            self.tokens.take(
                np.where((ids < 0) | (ids > empty_token_id), empty_token_id, ids)
            )
        )
        bounds = token_bytes.offsets[offsets].tolist()
        texts = [
            token_bytes.data[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(texts, pa.string())

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the sorted byte offsets that no token can span. Each added token is always exactly one fragment."""
        starts, ends = self._find_added(texts)
        is_boundary = _find_word_boundaries(
            TextBatch(
                texts.data, np.unique(np.concatenate([texts.offsets, starts, ends]))
            )
        )
        is_boundary[1:-1] |= ~self.joinable[
            texts.octets[:-1].astype(np.uint16) << 8 | texts.octets[1:]
        ]
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        return np.flatnonzero(is_boundary)

    def _find_added(self, texts: TextBatch) -> np.ndarray:
        spans = []
        if any(content in texts.data for content in self.added):
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            )
            bounds = texts.offsets.tolist()
            spans = [
                match.span()
                for span in zip(bounds, bounds[1:])
                for match in pattern.finditer(texts.data, *span)
            ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _encode_fragments(self, fragments: TextBatch) -> pa.Array:
        """Encode each fragment in place at the start of its ``symbols`` slice, tracking token counts in ``counts``."""
        symbols = self.byte_ids[fragments.octets]
        starts = fragments.offsets[:-1]
        counts = np.diff(fragments.offsets)
        for content, id_ in self.added.items():
            if (index := fragments.to_arrow().index(content).as_py()) >= 0:
                symbols[starts[index]], counts[index] = id_, 1
        lengths = counts.copy()
        for index in np.flatnonzero(lengths > _MAX_VECTORIZED_FRAGMENT_LENGTH):
            fragment_symbols = symbols[starts[index] :][: lengths[index]]
            ids = self._merge_with_heap(fragment_symbols.tolist())
            fragment_symbols[: len(ids)], counts[index] = ids, len(ids)

        # Merge the lowest-ranked pair in all fragments of equal length at once, then batch them with the next length.
        active = np.zeros(0, np.int64)
        rows = np.zeros((0, _MAX_VECTORIZED_FRAGMENT_LENGTH), np.int64)
        for length in range(_MAX_VECTORIZED_FRAGMENT_LENGTH, 1, -1):
            new_indices = np.flatnonzero(lengths == length)
            columns = np.arange(length)
            active = np.concatenate([active, new_indices])
            rows = np.concatenate([rows, symbols[starts[new_indices, None] + columns]])
            rules = self.pairs.find(
                (rows[:, :-1] * len(self.tokens) + rows[:, 1:]).ravel()
            ).reshape(-1, length - 1)
            merge_positions = self.ranks[rules].argmin(axis=1)
            best_rules = rules[np.arange(len(rules)), merge_positions]
            done = best_rules < 0
            symbols[starts[active[done], None] + columns], counts[active[done]] = (
                rows[done],
                length,
            )
            active = active[~done]
            rows = rows[~done]
            merge_positions = merge_positions[~done]
            rows = np.where(
                columns[:-1] < merge_positions[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_positions] = self.merged[best_rules[~done]]
        symbols[starts[active]], counts[active] = rows[:, 0], 1
        return to_list_array(
            symbols[concat_ranges(starts, counts)].astype(np.int32),
            lengths_to_offsets(counts),
        )

    def _merge_with_heap(self, symbols: list[int | None]) -> list[int]:
        """Apply the lowest-ranked, leftmost merge until none remain, in ``O(n log n)`` time."""
        size = len(symbols)
        symbols.append(None)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 2))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (
                rule := self._rules.get((symbols[left], symbols[next_index[left]]))
            ):
                heapq.heappush(heap, (rule, left))

        for position in range(size - 1):
            push_candidate(position)
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_index[left]
            if self._rules.get((symbols[left], symbols[right])) == rule:
                symbols[left], symbols[right] = rule[1], None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        pairs = (divmod(key, len(self.tokens)) for key in self.pairs.keys.tolist())
        return dict(zip(pairs, zip(self.ranks.tolist(), self.merged.tolist())))


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` without a shuffle. Null text yields no tokens; special tokens in the text map to their ids."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: TextBatch) -> pa.Array:
        return to_struct_array(token_ids=broadcast_vocab.value.encode(texts))

    return with_udf_columns(
        documents,
        encode_batch,
        "token_ids array<int>",
        text_column,
        chunk_bytes=LARGE_CHUNK_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``. Null lists and null or unknown ids decode to empty text, and invalid UTF-8 to U+FFFD."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    return configure_python_workers(df).withColumn("decoded", decode_batch(ids_column))


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, so that a task needs one Python worker instead of two."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: TextBatch) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return to_struct_array(token_ids=ids, decoded=broadcast_vocab.value.decode(ids))

    schema = "token_ids array<int>, decoded string"
    return with_udf_columns(
        documents, round_trip_batch, schema, text_column, chunk_bytes=LARGE_CHUNK_BYTES
    )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return a mask of the byte-level pre-tokenizer's word boundaries over all byte offsets, including the end.

    A word is a run of characters of the same class. The last whitespace character before a word is split from any
    preceding whitespace, and becomes part of that word if it is a space.
    """
    classes = texts.classify(_classify_character)
    is_text_boundary = np.zeros(len(classes) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (
        texts.octets[:-1] != SPACE
    )
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_boundary[1:-1]
    )
    starts_character = texts.starts_character
    while not (at_start := starts_character[last_whitespace]).all():
        last_whitespace -= ~at_start
    is_word_boundary[last_whitespace] = True
    for match in CONTRACTIONS.finditer(texts.data):
        start, end = match.span()
        if is_word_boundary[start] and not (
            is_text_boundary[start + 1] or is_text_boundary[end - 1]
        ):
            is_word_boundary[start + 1], is_word_boundary[end] = False, True
    return is_word_boundary


@cache
def _classify_character(character: str) -> int:
    """Classify a character using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != SPACE else next(fallback_chars)
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
