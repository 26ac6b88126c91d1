"""Run vectorized Arrow code in Spark tasks, on batches bounded by a few megabytes or the size of the longest text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from farelane.llm.arrays import changes
from farelane.llm.rows import unique_column_name
from farelane.llm.texts import TextBatch
from farelane.session import ship_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-byte operations are fastest on chunks that fit in the CPU cache; per-distinct-word operations on larger chunks.
SMALL_CHUNK_BYTES = 1 << 18
LARGE_CHUNK_BYTES = 1 << 21
MAX_PENDING_COUNTS = 1_000_000


def to_valid_utf8(text_column: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(text_column).cast("binary")


def configure_python_workers(df: DataFrame) -> DataFrame:
    """Ship this package to the workers and limit the Arrow batch size unless already set. Return ``df`` unchanged."""
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, LARGE_CHUNK_BYTES)
    return df


def with_udf_columns(
    df: DataFrame,
    func: Callable[..., pa.Array],
    schema: str,
    text_column: Column | str,
    *extra_columns: Column | str,
    chunk_bytes: int = SMALL_CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func(texts, *extra_columns)`` as one struct per text.

    Only ``text_column`` and ``extra_columns`` are transferred from the JVM to Python.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        return pa.concat_arrays(
            [
                func(texts, *chunk.columns[1:])
                for texts, chunk in iter_chunks([batch], chunk_bytes)
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    udf = arrow_udf(process_batch, schema).asNondeterministic()
    struct_column = unique_column_name(df, "results")
    df = configure_python_workers(df).withColumn(
        struct_column, udf(to_valid_utf8(text_column), *extra_columns)
    )
    return df.withColumns(
        {
            field: col(struct_column)[field]
            for field in df.schema[struct_column].dataType.names
        }
    ).drop(struct_column)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[TextBatch, pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func(texts, chunk)`` over the chunks of a DataFrame that has a ``text`` column."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts, chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
            yield from func(texts, chunk)

    return (
        configure_python_workers(df)
        .withColumn("text", to_valid_utf8("text"))
        .mapInArrow(process_partition, schema)
    )


def aggregate_text_counts(
    df: DataFrame,
    func: Callable[[TextBatch, pa.RecordBatch], pa.Table],
    key_schema: str,
    chunk_bytes: int = LARGE_CHUNK_BYTES,
) -> DataFrame:
    """Sum the per-chunk ``count`` values from ``func(texts, chunk)``, grouped by the columns in ``key_schema``.

    Each task pre-aggregates its counts before the shuffle, so hot keys do not cause skew.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for texts, chunk in iter_chunks(batches, chunk_bytes):
            pending.append(func(texts, chunk))
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                pending = [_merge_counts(pa.concat_tables(pending))]
                if len(pending[0]) > MAX_PENDING_COUNTS // 2:
                    yield from pending.pop().to_batches(1 << 16)
        if pending:
            pending = [_merge_counts(pa.concat_tables(pending))]
            yield from pending.pop().to_batches(1 << 16)
        # Python workers are reused, so release the freed hash tables' memory before later tasks run.
        pa.default_memory_pool().release_unused()

    partial_counts = (
        configure_python_workers(df)
        .withColumn("text", to_valid_utf8("text"))
        .mapInArrow(aggregate_partition, f"{key_schema}, count long")
    )
    return partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def count_keys(
    df: DataFrame, extract_keys: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Return ``(key, count)`` for the 64-bit keys that ``extract_keys`` produces from the ``text`` column."""

    def count_chunk(texts: TextBatch, _chunk: pa.RecordBatch) -> pa.Table:
        return pa.table(
            list(np.unique(extract_keys(texts)[0], return_counts=True)),
            ["key", "count"],
        )

    return aggregate_text_counts(df, count_chunk, "key long")


def map_groups(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    group_key: str,
    *sort_columns: str,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. The key must be an integer and group sizes bounded."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            last_group_start = np.flatnonzero(changes(batch[group_key].to_numpy()))[-1]
            if last_group_start:
                yield func(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield func(pa.concat_batches(buffered))

    return (
        configure_python_workers(df)
        .repartition(group_key)
        .sortWithinPartitions(group_key, *sort_columns)
        .mapInArrow(process_partition, schema)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[TextBatch, pa.RecordBatch]]:
    """Split batches into chunks of consecutive rows with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = np.flatnonzero(
            changes((np.cumsum(lengths) - lengths) // chunk_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield TextBatch.of(batch["text"][start:end]), batch[start:end]


def _merge_counts(counts: pa.Table) -> pa.Table:
    """Sum the last column, ``count``, grouped by all other columns."""
    keys = counts.column_names[:-1]
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return totals.select([*keys, "count_sum"]).rename_columns(counts.column_names)
