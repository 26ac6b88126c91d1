"""Helpers for ragged arrays stored as flat values and offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list independently, so that adjacent lists cannot affect its result."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class KeyIndex:
    """Hash index over sorted 64-bit keys. Only the keys are serialized; each worker builds the hash table once."""

    keys: np.ndarray

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return each query key's rank among the distinct keys, or -1 if it is missing."""
        return self._table[0].get_indexer(query_keys.view(self.keys.dtype))

    def find_all(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into ``query_keys`` and ``keys``."""
        ranks = self.find(query_keys)
        offsets = self._table[1]
        matched_indices = np.flatnonzero(ranks >= 0)
        starts = offsets[ranks[matched_indices]]
        match_counts = offsets[ranks[matched_indices] + 1] - starts
        return np.repeat(matched_indices, match_counts), concat_ranges(
            starts, match_counts
        )

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        starts = np.flatnonzero(changes(self.keys))
        return pd.Index(self.keys[starts]), np.append(starts, len(self.keys))

    def __reduce__(self) -> tuple:
        return KeyIndex, (self.keys,)
