import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farelane.plans.staging import Lookups
from farelane.session import build_session
from farelane.storage.warehouse import Warehouse
from tests.builders import small_lookups


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("catalog"),
        # Use a time zone with a DST transition in the data's date range to catch time-zone-dependent behaviour.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the sample data directory for end-to-end query tests. ``TEST_SCALE`` overrides the scale factor."""
    return os.path.join(data_root, os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def lookups(spark) -> Lookups:
    return small_lookups(spark)
