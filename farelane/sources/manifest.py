"""Build and parse the publisher's monthly file names: ``<taxi type>_tripdata_<YYYY>-<MM>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)

from farelane.functions import ColumnOrName
from farelane.periods import RunWindow
from farelane.schemas import DATE, TEXT, schema
from farelane.session import create_small_dataframe

MANIFEST_SCHEMA = schema(file_name=TEXT, taxi_type=TEXT, file_month=DATE)

_FILE_NAME_PATTERN = r"([^/]+)_tripdata_([1-9]\d{3}-(?:0[1-9]|1[0-2]))\.parquet"


@dataclass(frozen=True, order=True)
class MonthlyFile:
    taxi_type: str
    month: date

    @classmethod
    def parse(cls, name: str) -> MonthlyFile | None:
        match = re.fullmatch(_FILE_NAME_PATTERN, name)
        return cls(match[1], date.fromisoformat(f"{match[2]}-01")) if match else None

    @property
    def name(self) -> str:
        return f"{self.taxi_type}_tripdata_{self.month:%Y-%m}.parquet"


def list_required_files(
    taxi_types: Iterable[str], window: RunWindow
) -> list[MonthlyFile]:
    """List the files a run reads. Includes the window's end month because trips can arrive a month late."""
    return sorted(
        {
            MonthlyFile(taxi_type, month)
            for taxi_type in taxi_types
            for month in window.months
        }
    )


def build_manifest(spark: SparkSession, files: Iterable[MonthlyFile]) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(file.name, file.taxi_type, file.month) for file in files],
        MANIFEST_SCHEMA,
    )


def extract_file_name(path: ColumnOrName) -> Column:
    """Extract the monthly file name from an input path. A monthly file may be a directory of part files."""
    encoded = regexp_extract(path, f"/({_FILE_NAME_PATTERN})(/[^/]*)?$", 1)
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def extract_taxi_type(file_name: ColumnOrName) -> Column:
    return substring_index(file_name, "_tripdata_", 1)


def extract_file_month(file_name: ColumnOrName) -> Column:
    return regexp_extract(file_name, _FILE_NAME_PATTERN, 2).try_cast("date")
