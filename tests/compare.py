"""Compare Spark results with plain Python values or with DuckDB."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in sorted order (nulls last) as tuples, or as scalars if there is only one column."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    expected_counts = Counter(expected.collect())
    assert expected_counts, "comparing empty results proves nothing"
    assert Counter(actual.collect()) == expected_counts


def data_files(directory: str | Path) -> set[Path]:
    """Return the Parquet files under a directory. Spark never reuses names, so equal sets mean nothing was written."""
    return set(Path(directory).rglob("part-*.parquet"))


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_shuffled_rows(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle records written by a local session."""
    return _read_executor_counter(spark, "shuffleRecordsWritten")


def count_written_rows(spark: SparkSession) -> int:
    """Return the cumulative number of rows written to files by a local session."""
    return _read_executor_counter(spark, "recordsWritten")


def _read_executor_counter(spark: SparkSession, counter_name: str) -> int:
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().getCounters()[counter_name].getCount()


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order and float rounding error."""
    actual, expected = df.toArrow(), duck(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows, "comparing empty results proves nothing"
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-10,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            index = next(
                index
                for index, pair in enumerate(zip(actual[name], expected[name]))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(index, 1).to_pylist()
                == expected.slice(index, 1).to_pylist()
            )


def _sort_table(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 5) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
