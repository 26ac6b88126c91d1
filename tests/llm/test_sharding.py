import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from farelane.llm.sharding import (
    assign_shards,
    find_splitters,
    grouped_sort_key,
    write_shards,
)
from tests.compare import data_files, values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, get_executed_plan


def group_by_shard(df):
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shard_sizes_are_balanced_despite_duplicate_skew(spark):
    rng = random.Random(0)
    texts = [
        "x" * rng.randrange(200) + str(index % 5000) if index % 3 else "é" * 50
        for index in range(30_000)
    ]
    shards = group_by_shard(
        assign_shards(
            make_documents(spark, texts),
            7,
            grouped_sort_key("text", "doc_id"),
            tolerance=0.002,
        )
    )
    sizes = np.array(
        [
            sum(len(row.text.encode()) + 1 for row in shards[shard_id])
            for shard_id in range(7)
        ]
    )
    assert np.abs(sizes / sizes.mean() - 1).max() <= 0.002
    ordered_texts = [row.text for shard_rows in shards.values() for row in shard_rows]
    assert sorted(ordered_texts) == sorted(texts)
    assert (
        sum(a != b for a, b in zip(ordered_texts, ordered_texts[1:]))
        == len(set(texts)) - 1
    )


def test_splitters_are_optimal_for_dense_and_extreme_keys(spark):
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *range(300), *(2**power for power in range(9, 62))]
    rows = sorted((key, rng.randint(1, 50)) for key in keys)
    cumulative_bytes = np.cumsum([0, *(size for _, size in rows)])
    targets = np.arange(1, 9) * cumulative_bytes[-1] / 9
    splitters, rows_below = find_splitters(
        spark.createDataFrame(rows, "key long, bytes long"), targets, np.zeros(8)
    )
    best_indices = [np.abs(cumulative_bytes - target).argmin() for target in targets]
    assert (splitters.tolist(), rows_below.tolist()) == (
        [rows[index][0] for index in best_indices],
        best_indices,
    )


def test_documents_are_shuffled_once(spark):
    docs = spark.range(100).select(
        col("id").alias("doc_id"), col("id").cast("string").alias("text")
    )
    plan = get_executed_plan(assign_shards(docs, 4))
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)


@pytest.mark.parametrize("key", [None, "NULL"])
def test_shard_files_contain_all_edge_case_rows_in_slot_order(spark, tmp_path, key):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
    )
    written_df = write_shards(docs, str(tmp_path / "shards"), 16, key=key and expr(key))
    assert values(written_df, "doc_id", "text") == values(docs)
    assert set(group_by_shard(written_df)) <= set(range(16))
    for path in data_files(tmp_path):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))
