"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from farelane.llm.texts import TextBatch

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Ünï ÇODE ñ 漢字 🙂 é nbsp line",
    "nul\0byte and\x1cseparators\x85here",
    "12345 !!! ...",
    "x" * 5_000,
    "again " * 300,
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **columns,
) -> DataFrame:
    """Build a documents DataFrame with three partitions, numbered from 0 unless ``ids`` is given."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)


def make_benchmark(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def make_text_batch(texts: Iterable[str | None]) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.string()))


def random_words(seed: int | str, count: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(seed: int | str, word_count: int) -> str:
    return " ".join(random_words(seed, word_count))


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
