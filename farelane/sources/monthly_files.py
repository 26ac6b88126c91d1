"""Read a directory of monthly trip files with differing schemas, skipping unusable files."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from farelane.functions.times import timestamp_lit
from farelane.operators.combine import union_all
from farelane.schemas import RAW_TRIP
from farelane.session import map_concurrently, create_small_dataframe
from farelane.sources.layouts import conform, unparsable_time_flags
from farelane.sources.manifest import MonthlyFile, extract_file_name
from farelane.storage.files import FileSystem

log = logging.getLogger(__name__)

PARQUET_MAGIC = b"PAR1"
SOURCE_PATH_COLUMN = "_metadata.file_path"
JOB_ERRORS = (Py4JJavaError, PySparkException)


def is_read_failure(error: Exception) -> bool:
    return "FAILED_READ_FILE" in str(error)


class MonthlyFiles:
    """Reader for the given monthly files in a directory (default: all). Each is a Parquet file or directory of parts.

    ``layouts`` holds the schema of each usable file, and ``skipped`` holds the reason each other file was skipped.
    Initialization reads only the Parquet footers.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        files: Iterable[MonthlyFile] | None = None,
    ):
        self.spark = spark
        self.folder = directory.rstrip("/")
        self.layouts: dict[MonthlyFile, StructType] = {}
        self.skipped: dict[str, str] = {}
        self._storage = FileSystem(spark, directory)
        available_files = set(
            filter(None, map(MonthlyFile.parse, self._storage.names(directory)))
        )
        requested_files = available_files if files is None else set(files)
        for file in sorted(requested_files - available_files):
            self._skip(file, "missing")
        files_to_read = sorted(requested_files & available_files)
        for file, file_schema in zip(
            files_to_read, map_concurrently(spark, self._read_layout, files_to_read)
        ):
            if file_schema is None:
                self._skip(file, "unreadable")
            else:
                self.layouts[file] = file_schema

    def scans(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield one scan per taxi type and schema, so plan size scales with the number of schemas rather than files.

        A single Parquet scan cannot read a column stored as an integer in one file and a double in another.
        """
        path_groups = defaultdict(list)
        for file, file_schema in self.layouts.items():
            path_groups[file.taxi_type, file_schema].append(self._path(file))
        for (taxi_type, file_schema), paths in path_groups.items():
            yield taxi_type, self.spark.read.schema(file_schema).parquet(*paths)

    def trips(self, extracted_at: datetime) -> DataFrame:
        """Read all usable files, adding ``source_file``. With none, return an empty DataFrame of the 16 raw columns."""
        lineage_columns = [extract_file_name(SOURCE_PATH_COLUMN).alias("source_file")]
        conformed_dfs = [
            conform(
                df, lit(taxi_type), timestamp_lit(extracted_at), keep=lineage_columns
            )
            for taxi_type, df in self.scans()
        ]
        return (
            union_all(conformed_dfs)
            if conformed_dfs
            else create_small_dataframe(self.spark, [], RAW_TRIP)
        )

    def skip_files_with_bad_times(self) -> None:
        """Skip any file that contains an unparsable timestamp. Reads only timestamp columns that need parsing."""
        invalid_path_dfs = [
            df.filter(reduce(or_, flags)).select(col(SOURCE_PATH_COLUMN).alias("path"))
            for _, df in self.scans()
            if (flags := unparsable_time_flags(df.schema))
        ]
        if invalid_path_dfs:
            file_names_df = (
                union_all(invalid_path_dfs).select(extract_file_name("path")).distinct()
            )
            for (name,) in sorted(file_names_df.collect()):
                self._skip(MonthlyFile.parse(name), "unparsable times")

    def skip_damaged_files(self) -> bool:
        """Fully decode each file and skip those with a valid footer but corrupt data. Return whether any were found.

        Storage errors are raised rather than treated as corruption, so an outage never drops a month of data.
        """
        files = list(self.layouts)
        corrupt_files = [
            file
            for file, is_corrupt in zip(
                files, map_concurrently(self.spark, self._is_damaged, files)
            )
            if is_corrupt
        ]
        for file in corrupt_files:
            self._skip(file, "unreadable")
        return bool(corrupt_files)

    def _path(self, file: MonthlyFile) -> str:
        return f"{self.folder}/{file.name}"

    def _skip(self, file: MonthlyFile, reason: str) -> None:
        log.warning("skipping %s: %s", self._path(file), reason)
        self.layouts.pop(file, None)
        self.skipped[file.name] = reason

    def _read_layout(self, file: MonthlyFile) -> StructType | None:
        if self._storage.tail(self._path(file), len(PARQUET_MAGIC)) not in (
            None,
            PARQUET_MAGIC,
        ):
            return None
        reader = self.spark.read.option("ignoreCorruptFiles", True)
        try:
            return reader.parquet(self._path(file)).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            if "TIMESTAMP(NANOS" not in str(error):
                raise
        # Spark can only read nanosecond timestamps as longs, which requires a session-wide setting.
        self.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
        return reader.parquet(self._path(file)).schema

    def _is_damaged(self, file: MonthlyFile) -> bool:
        """Return whether decoding fails both before and after a successful read of the file's raw bytes."""
        if self._decodes(file):
            return False
        self.spark.read.text(self._path(file)).write.save(format="noop", mode="append")
        return not self._decodes(file)

    def _decodes(self, file: MonthlyFile) -> bool:
        df = self.spark.read.schema(self.layouts[file]).parquet(self._path(file))
        try:
            df.write.save(format="noop", mode="append")
        except JOB_ERRORS as error:
            if is_read_failure(error):
                return False
            raise
        return True
