"""Read small lookup tables from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.session import new_scratch_path
from farelane.sources.fetch import FETCH_TIMEOUT
from farelane.sources.transfer import copy_file, is_web_address
from farelane.storage.files import FileSystem

# RFC 4180 with a header row and no whitespace trimming.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a CSV file from a path or URL. Fails on a truncated download, header mismatch or malformed row.

    Only missing values are read as null. ``N/A`` and quoted empty strings are preserved.
    """
    if is_web_address(location):
        download_path = f"{new_scratch_path(spark, 'seed')}/seed.csv"
        copy_file(
            location,
            FileSystem(spark, download_path).qualified(download_path),
            FETCH_TIMEOUT,
        )
        location = download_path
    header = spark.read.options(**CSV_DIALECT).csv(location).columns
    if header != schema.names:
        raise ValueError(
            f"{location} has the header {header} instead of {schema.names}"
        )
    reader = spark.read.options(
        **CSV_DIALECT, mode="FAILFAST", enforceSchema=False, nullValue="\0"
    )
    return reader.schema(schema).csv(location)
