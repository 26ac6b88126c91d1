"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine.

Each row is a block of 256 bits. A key's hash selects one block and sets two bits in each of its four
words. Building the filter is a bitwise OR aggregation, and a lookup is a join on the block index.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
)

from farelane.functions.nulls import key_hash, replace_nans_with_null
from farelane.schemas import INTEGER, schema
from farelane.session import Scratch
from farelane.storage.files import FileSystem

WORD_COLUMNS = tuple(f"word_{index}" for index in range(4))
BLOCK_SCHEMA = schema(block=INTEGER, **dict.fromkeys(WORD_COLUMNS, INTEGER))
# 16 bits per key gives a false positive rate of about 0.15%.
KEYS_PER_BLOCK = 16
# Cap broadcast filters at 16 MB. Beyond 8 million keys, the false positive rate increases instead.
MAX_SIEVE_BLOCKS = 2**19


@dataclass(frozen=True)
class BloomFilter:
    keys: Sequence[str]
    block_count: int
    blocks: DataFrame

    @classmethod
    def build(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys of ``rows``. Nulls compare as equal, and NaN is treated as null."""
        # The row count is an upper bound on the distinct key count and is much cheaper to compute.
        block_count = rows.count() // KEYS_PER_BLOCK + 1
        return cls(
            list(keys),
            block_count,
            _build_blocks(_hash_keys(replace_nans_with_null(rows), keys), block_count),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        settings = json.loads(
            FileSystem(spark, path).read_text(f"{path}/settings.json")
        )
        return cls(
            **settings, blocks=spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
        )

    def save(self, path: str) -> None:
        """Save to a new directory. Settings are written last, so a partially written filter cannot be loaded."""
        self.blocks.write.parquet(f"{path}/blocks")
        settings = json.dumps({"keys": self.keys, "block_count": self.block_count})
        FileSystem(self.blocks.sparkSession, path).create(
            f"{path}/settings.json", settings
        )

    def screen(self, rows: DataFrame) -> DataFrame:
        """Return each distinct key with its ``new_rows`` count. If ``maybe_seen`` is false, it is definitely new."""
        key_counts_df = (
            replace_nans_with_null(rows)
            .groupBy(*self.keys)
            .agg(F.count("*").alias("new_rows"))
        )
        return (
            key_counts_df.withColumn("_hash", key_hash(self.keys))
            .withColumn("block", _block(self.block_count))
            .join(self.blocks, "block", "left")
            .select(*key_counts_df.columns, _all_bits_set().alias("maybe_seen"))
        )


@dataclass(frozen=True)
class BroadcastBloomFilter:
    """A Bloom filter small enough to broadcast, used to prune non-matching rows before an exact join's shuffle.

    It is valid only while its scratch storage exists. Key columns must have the same types wherever it is used.
    """

    keys: Sequence[str]
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], scratch: Scratch
    ) -> BroadcastBloomFilter:
        """Build a filter from the keys of ``rows``."""
        return cls._of_hashes(_hash_keys(rows, keys), rows.count(), keys, scratch)

    @classmethod
    def of_repeats(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        scratch: Scratch,
        earlier: DataFrame | None = None,
    ) -> BroadcastBloomFilter:
        """Build a filter from keys of ``rows`` that are duplicated or also in ``earlier``. Only hashes are shuffled."""
        hashes_df = _hash_keys(rows, keys).withColumn("new", lit(True))
        if earlier is not None:
            hashes_df = hashes_df.union(
                _hash_keys(earlier, keys).withColumn("new", lit(False))
            )
        flagged_df = hashes_df.groupBy("_hash").agg(
            (bool_or("new") & (F.count("*") > 1)).alias("repeated")
        )
        duplicates_df, metrics = scratch.store_measuring(
            flagged_df.filter("repeated").select("_hash"), count=F.count("*")
        )
        return cls._of_hashes(duplicates_df, metrics["count"], keys, scratch)

    @classmethod
    def _of_hashes(
        cls, hashes_df: DataFrame, count: int, keys: Sequence[str], scratch: Scratch
    ) -> BroadcastBloomFilter:
        block_count = min(count // KEYS_PER_BLOCK + 1, MAX_SIEVE_BLOCKS)
        return cls(
            keys, block_count, scratch.store(_build_blocks(hashes_df, block_count))
        )

    def narrowed(self, passed: DataFrame, scratch: Scratch) -> BroadcastBloomFilter:
        """Build a filter from rows that passed this one. Its bits are a subset, so rejected rows stay rejected."""
        return replace(
            self,
            blocks=scratch.store(
                _build_blocks(_hash_keys(passed, self.keys), self.block_count)
            ),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        hashed_df = rows.withColumn("_hash", key_hash(self.keys)).withColumn(
            "_block", _block(self.block_count)
        )
        blocks_df = self.blocks.toDF(*(f"_{name}" for name in BLOCK_SCHEMA.names))
        joined_df = hashed_df.join(broadcast(blocks_df), "_block", "left")
        might_match = _all_bits_set(prefix="_")
        return joined_df.filter(might_match).select(*rows.columns), joined_df.filter(
            ~might_match
        ).select(*rows.columns)


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(key_hash(keys).alias("_hash"))


def _build_blocks(hashes_df: DataFrame, block_count: int) -> DataFrame:
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    return hashes_df.groupBy(_block(block_count).alias("block")).agg(*words)


def _all_bits_set(prefix: str = "") -> Column:
    """Return whether all of a key's bits are set in the joined block. Never null."""
    conditions = (
        col(prefix + word).bitwiseAND(mask) == mask
        for word, mask in _bit_masks().items()
    )
    return coalesce(reduce(and_, conditions), lit(False))


def _block(block_count: int) -> Column:
    return pmod("_hash", lit(block_count))


def _bit_masks() -> dict[str, Column]:
    """Return a mask of the key's two bits for each word. A second hash makes them independent of the block index."""

    def build_bit_sql(hash_index: int) -> str:
        return f"shiftleft(1L, int(shiftrightunsigned(xxhash64(_hash), {6 * hash_index}) & 63))"

    return {
        word: expr(f"{build_bit_sql(2 * index)} | {build_bit_sql(2 * index + 1)}")
        for index, word in enumerate(WORD_COLUMNS)
    }
