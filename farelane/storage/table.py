"""Read, append to and overwrite partitions of a partitioned Parquet table.

Every replacement uses Spark's dynamic partition overwrite, so stored files change only after all
tasks have succeeded, and a failed job leaves the table unchanged. Spark then swaps the partition
directories one by one. An interruption at that point is harmless when the rows can be recomputed from
their source. Rows derived from the table itself cannot be, so :meth:`Table.rewrite` first writes them
to a staging directory and then moves them into place. Each partition has a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from itertools import compress
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from farelane.functions import isin_large_list
from farelane.functions.times import to_date
from farelane.periods import DaySet, Period
from farelane.schemas import DATE, INTEGER, TEXT, schema, drop_fields
from farelane.session import map_concurrently, create_small_dataframe
from farelane.storage.files import FileSystem

log = logging.getLogger(__name__)

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The commit log of Spark's streaming file sink. Spark only uses it when reading from the table root.
STREAM_METADATA_DIR = "_spark_metadata"
# Some clusters default to the v2 committer, which publishes files per task, so a failed append leaves partial output.
COMMITTER_V1_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}
DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}
# Parquet readers ignore files whose names start with an underscore.
EMPTY_MARKER = "_emptied"
DATA_DICTIONARY_FILE = "_columns.json"
# Compacting a partition is worth a shuffle when its average file size is below this threshold.
SMALL_FILE_BYTES = 256 * 1024


class WriteDistribution(Enum):
    """How rows are distributed across write tasks."""

    BY_SIZE = (
        auto()
    )  # Adaptive query execution splits skewed partitions and coalesces small ones.
    BY_PARTITION = (
        auto()
    )  # One file per partition, for aggregates that don't grow with the number of trips.
    AS_READ = auto()  # No shuffle, for input that is already clustered by partition.


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column. It is hidden from readers unless the schema includes it."""

    column: str
    kind: DataType
    value: Callable[[], Column]
    time_column: str | None = None

    @classmethod
    def by_day(cls, column: str, time_column: str) -> Partitioning:
        return cls(column, DATE, lambda: to_date(time_column), time_column)

    @classmethod
    def by_hash(cls, key: str, num_buckets: int = 64) -> Partitioning:
        return cls("bucket", INTEGER, lambda: pmod(xxhash64(key), lit(num_buckets)))


# Spark clears an unpartitioned directory before the overwrite job has even started. With a
# single constant partition the old rows stay until the new ones are fully written.
SINGLE_PARTITION = Partitioning("part", TEXT, lambda: lit("all"))


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name (``layer.table``), schema and storage layout.

    ``descriptions`` and ``primary_key`` are informational only; they are stored with the table. ``bookkeeping``
    columns are stored if the written rows include them, and are read only on request.
    """

    name: str
    schema: StructType
    partitioning: Partitioning = SINGLE_PARTITION
    spread: WriteDistribution = WriteDistribution.AS_READ
    descriptions: Mapping[str, str] = field(default_factory=dict)
    primary_key: Collection[str] = ()
    bookkeeping: StructType = field(default_factory=StructType)

    @property
    def short_name(self) -> str:
        """The table name without its layer prefix."""
        return self.name.partition(".")[2]

    @property
    def visible_columns(self) -> list[str]:
        """The columns exposed to SQL users: the schema's, plus any date partition column for partition pruning."""
        pruning_columns = (
            [self.partitioning.column] if self.partitioning.kind == DATE else []
        )
        return list(dict.fromkeys([*self.schema.names, *pruning_columns]))

    @property
    def stored_columns(self) -> list[str]:
        """The columns to preserve when rows are read and written back."""
        return [*self.schema.names, *self.bookkeeping.names]

    @property
    def dictionary(self) -> StructType:
        """The data dictionary: each documented column, with a ``comment`` and a ``primary_key`` flag as metadata."""
        columns = StructType()
        for name, description in self.descriptions.items():
            metadata = {"comment": description, "primary_key": name in self.primary_key}
            columns.add(
                StructField(name, self.schema[name].dataType, metadata=metadata)
            )
        return columns


class Table:
    """A :class:`TableSpec` bound to a storage path. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._column = spec.partitioning.column
        file_schema = schema(drop_fields(spec.schema, self._column), spec.bookkeeping)
        self._stored_schema = schema(
            file_schema, **{self._column: spec.partitioning.kind}
        )
        self._files = FileSystem(spark, path)

    def exists(self) -> bool:
        return bool(self._folders(self.path) or self._unfinished_rewrites())

    def without_shuffle(self) -> Table:
        """Return the same table with the write shuffle disabled, for rows already clustered by partition."""
        return Table(
            self.spark, self.path, replace(self.spec, spread=WriteDistribution.AS_READ)
        )

    def read(
        self,
        partitions: Collection | None = None,
        columns: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table as of the last write. Defaults to all partitions and the schema's columns."""
        df = self._stored_rows(partitions)
        for staging_dir, rewritten_partitions in self._unfinished_rewrites():
            if not self._files.exists(f"{staging_dir}/emptied"):
                df = df.filter(~self._among(rewritten_partitions))
            df = df.unionByName(self._scan(f"{staging_dir}/rows"))
        if partitions is not None:
            df = df.filter(self._among(partitions))
        return df.select(*(columns or self.spec.schema.names))

    def partitions(self, candidates: Collection | None = None) -> list[str]:
        """List the names of the partitions that were ever written, including those that are now empty."""
        return list(self._folders(self.path, candidates))

    def versions(self, partitions: Collection | None = None) -> dict[str, str]:
        """Map the name of each partition that has data files to a version hash that changes with every write."""
        partition_dirs = self._folders(self.path, partitions)
        listings = zip(
            partition_dirs,
            map_concurrently(self.spark, self._data_files, partition_dirs.values()),
        )
        # Hashing the file names is enough, since Spark never reuses a data file name.
        return {
            name: hashlib.sha256(" ".join(files).encode()).hexdigest()
            for name, files in listings
            if files
        }

    def well_packed(self, partitions: Collection) -> set[str]:
        """Return the names of the given partitions whose files are large enough to copy without compaction."""

        def has_large_files(partition_dir: str) -> bool:
            return self._files.size(partition_dir) > SMALL_FILE_BYTES * len(
                self._data_files(partition_dir)
            )

        partition_dirs = (
            {}
            if self.spec.spread is WriteDistribution.BY_PARTITION
            else self._folders(self.path, partitions)
        )
        return set(
            compress(
                partition_dirs,
                map_concurrently(self.spark, has_large_files, partition_dirs.values()),
            )
        )

    def stored_dictionary(self) -> StructType:
        """Load the data dictionary stored with the table, falling back to :attr:`TableSpec.dictionary`."""
        path = f"{self.path}/{DATA_DICTIONARY_FILE}"
        if not self._files.exists(path):
            return self.spec.dictionary
        return StructType.fromJson(json.loads(self._files.read_text(path)))

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return coalesce(
            self.spec.partitioning.value().cast("string"), lit(NULL_PARTITION)
        )

    def append(self, rows: DataFrame, partitions: Collection | None = None) -> None:
        """Append rows, optionally filtered to the given partitions."""
        self.finish_rewrites()
        self._settle(self._write(rows, partitions, self.path, "append"))

    @contextmanager
    def drafting(self, rows: DataFrame) -> Iterator[tuple[Table, list]]:
        """Write rows already clustered by partition to a temporary table, and yield it with its partition values.

        The temporary table is in a directory that this table's readers ignore, and is deleted on exit.
        """
        temp_table = Table(
            self.spark, f"{self.path}/_drafts/{uuid.uuid4().hex}", self.spec
        ).without_shuffle()
        try:
            yield temp_table, temp_table._write(rows, None, temp_table.path, "append")
        finally:
            self._files.remove(temp_table.path)

    def adopt(self, temp_table: Table, partitions: Collection) -> None:
        """Like :meth:`append`, but move in a temporary table's partition files instead of writing them again."""
        self.finish_rewrites()
        self._take_files(self._folders(temp_table.path, partitions), self._files.rename)

    def replace(self, rows: DataFrame, partitions: Collection | None = None) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        Rows that belong to other partitions are ignored, and a target partition that receives none is truncated.
        """
        self.finish_rewrites()
        existing_dirs = self._folders(self.path, partitions)
        written = self._write(rows, partitions, self.path, "overwrite")
        self._empty(existing_dirs.keys() - map(_partition_name, written))
        self._settle(written)

    def replace_period(self, rows: DataFrame, period: Period) -> None:
        """Delete exactly the period's rows from a table partitioned by day, and insert the new ones."""
        time_column = self.spec.partitioning.time_column
        if time_column is None:
            raise ValueError(f"{self.spec.name} is not partitioned by day")
        partial_days = period.partial_days
        if partial_days:
            in_period = period.contains(time_column)
            new_df = rows.filter(
                in_period & DaySet(partial_days).contains(time_column)
            ).select(*self.spec.schema.names)
            self.rewrite(
                self.read(partial_days).filter(~in_period).unionByName(new_df),
                partial_days,
            )
        self.replace(rows, [day for day in period.days if day not in partial_days])

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection | None = None,
        clustered_df: DataFrame | None = None,
    ) -> None:
        """Like :meth:`replace`, for rows derived from this table. An interruption at any point loses no data.

        The rewrite is committed once the rows are staged: readers see the staged rows in place of
        the target partitions, and the next write finishes publishing them.

        ``clustered_df`` holds additional rows already clustered by partition, which are written without a shuffle.
        """
        self.finish_rewrites()
        partition_names = (
            None
            if partitions is None
            else [_partition_name(value) for value in partitions]
        )
        staging_dir = f"{self.path}/_rewrites/{uuid.uuid4().hex}"
        self._write(
            rows, partition_names, f"{staging_dir}/rows", "append", clustered_df
        )
        self._files.create(
            f"{staging_dir}/partitions.json", json.dumps(partition_names)
        )
        self._bring_in(staging_dir, partition_names, self._files.rename)
        self._files.remove(f"{staging_dir}/partitions.json")
        self._files.remove(staging_dir)

    def finish_rewrites(self) -> None:
        """Complete interrupted rewrites. Staged files are copied, since an existing DataFrame may still read them."""
        for staging_dir, partition_names in self._unfinished_rewrites():
            self._bring_in(staging_dir, partition_names, self._files.copy)
            self._files.create(f"{staging_dir}/finished", "")
            log.warning(
                "finished a stopped rewrite of %s; %s can go after this run",
                self.spec.name,
                staging_dir,
            )

    def _unfinished_rewrites(self) -> list[tuple[str, list[str] | None]]:
        staging_dirs = [
            f"{self.path}/_rewrites/{name}"
            for name in self._files.names(f"{self.path}/_rewrites")
        ]
        return [
            (
                staging_dir,
                json.loads(self._files.read_text(f"{staging_dir}/partitions.json")),
            )
            for staging_dir in staging_dirs
            if self._files.exists(f"{staging_dir}/partitions.json")
            and not self._files.exists(f"{staging_dir}/finished")
        ]

    def _bring_in(
        self,
        staging_dir: str,
        partition_names: list[str] | None,
        transfer: Callable[[str, str], None],
    ) -> None:
        if not self._files.exists(f"{staging_dir}/emptied"):
            self._empty(partition_names)
            self._files.create(f"{staging_dir}/emptied", "")
        self._take_files(self._folders(f"{staging_dir}/rows"), transfer)

    def _take_files(
        self, partition_dirs: Mapping[str, str], transfer: Callable[[str, str], None]
    ) -> None:
        def transfer_partition(partition_dir: str) -> None:
            for name in self._data_files(partition_dir):
                transfer(
                    f"{partition_dir}/{name}",
                    f"{self.path}/{partition_dir.rpartition('/')[2]}/{name}",
                )

        map_concurrently(self.spark, transfer_partition, partition_dirs.values())
        self._settle(partition_dirs)

    def _write(
        self,
        rows: DataFrame,
        partitions: Collection | None,
        path: str,
        mode: str,
        clustered_df: DataFrame | None = None,
    ) -> list:
        """Write the rows that belong to the given partitions, and return the partition values written."""
        rows = self._with_partition(rows).filter(self._among(partitions))
        if self.spec.spread is WriteDistribution.BY_SIZE:
            rows = rows.hint("rebalance", self._column)
        elif self.spec.spread is WriteDistribution.BY_PARTITION:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, self._column
            )
        if clustered_df is not None:
            rows = (
                self._with_partition(clustered_df)
                .filter(self._among(partitions))
                .union(rows)
            )
        observation = Observation()
        # The struct preserves a null partition value, which collect_set would drop.
        rows = rows.observe(
            observation, collect_set(struct(self._column)).alias("partitions")
        )
        rows.write.options(**COMMITTER_V1_OPTIONS, **DYNAMIC_OVERWRITE_OPTIONS).parquet(
            path, mode, self._column
        )
        return [row[0] for row in observation.get["partitions"]]

    def _settle(self, written: Collection) -> None:
        """Finalize a write: ensure that readers can infer the schema, and store the data dictionary if missing."""
        if not written and not any(
            map(self._data_files, self._folders(self.path).values())
        ):
            self._no_rows().drop(self._column).write.parquet(
                f"{self.path}/{self._column}={NULL_PARTITION}", "append"
            )
        if self.spec.descriptions and not self._files.exists(
            f"{self.path}/{DATA_DICTIONARY_FILE}"
        ):
            self._files.create(
                f"{self.path}/{DATA_DICTIONARY_FILE}", self.spec.dictionary.json()
            )

    def _empty(self, partitions: Collection | None) -> None:
        """Truncate the given partitions in one Spark job, overwriting those that have data with a marker file."""
        if versions := self.versions(partitions):
            rows = [("", None if name == NULL_PARTITION else name) for name in versions]
            markers_df = create_small_dataframe(
                self.spark, rows, schema(value=TEXT, **{self._column: TEXT})
            )
            writer = markers_df.write.option(
                "mapreduce.output.basename", EMPTY_MARKER
            ).options(**DYNAMIC_OVERWRITE_OPTIONS)
            writer.mode("overwrite").partitionBy(self._column).text(self.path)

    def _data_files(self, partition_dir: str) -> list[str]:
        return [
            name
            for name in self._files.names(partition_dir)
            if not name.startswith(("_", "."))
        ]

    def _folders(
        self, root: str, partitions: Collection | None = None
    ) -> dict[str, str]:
        """Map partition name to path for the given partitions that have a directory under ``root``."""
        prefix = f"{self._column}="
        dir_names = [
            name for name in self._files.names(root) if name.startswith(prefix)
        ]
        partition_dirs = {
            unquote(name.removeprefix(prefix)): f"{root}/{name}" for name in dir_names
        }
        requested_names = (
            partition_dirs if partitions is None else map(_partition_name, partitions)
        )
        return {
            name: partition_dirs[name]
            for name in requested_names
            if name in partition_dirs
        }

    def _stored_rows(self, partitions: Collection | None) -> DataFrame:
        partition_dirs = self._folders(self.path, partitions)
        if not partition_dirs:
            return self._no_rows()
        if partitions is None or self._files.exists(
            f"{self.path}/{STREAM_METADATA_DIR}"
        ):
            return self._scan(self.path)
        # A filter alone would prune partitions, but only after listing every file in the table.
        return (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs.values())
        )

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(path)

    def _no_rows(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], self._stored_schema)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        # Select first so that a missing column raises an error; ``to`` alone would fill it with nulls.
        projected_df = rows.select(
            *self.spec.schema.names,
            *set(self.spec.bookkeeping.names).intersection(rows.columns),
        )
        return projected_df.withColumn(self._column, self.spec.partitioning.value()).to(
            self._stored_schema
        )

    def _among(self, partitions: Collection | None) -> Column:
        if partitions is None:
            return lit(True)
        partition_names = {_partition_name(value) for value in partitions}
        in_partitions = isin_large_list(
            self._column, partition_names - {NULL_PARTITION}
        )
        return when(isnull(self._column), NULL_PARTITION in partition_names).otherwise(
            in_partitions
        )


def _partition_name(value: Any) -> str:
    return NULL_PARTITION if value is None else str(value)
