"""User-defined checks written as scalar SQL queries."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from farelane.operators.sql import select_from
from farelane.schemas import BOOLEAN, INTEGER, TEXT, schema
from farelane.session import map_concurrently, create_small_dataframe

log = logging.getLogger(__name__)

QUERY_CHECK_RESULT = schema(
    check_name=TEXT, observed=INTEGER, expected=INTEGER, passed=BOOLEAN
)


@dataclass(frozen=True)
class QueryCheck:
    """A check that passes if ``query`` returns a single value equal to ``expected``. True counts as 1, false as 0."""

    name: str
    query: str
    expected: int

    def observe(self, run_query: Callable[[str], DataFrame]) -> int | None:
        """Return the result of ``run_query(query)``, or None if it fails or is not a single whole number."""
        try:
            return _collect_scalar_int(run_query(self.query))
        except (PySparkException, Py4JJavaError, ValueError) as error:
            log.warning(
                "check %s could not be evaluated: %s",
                self.name,
                str(error).strip().splitlines()[0],
            )
            return None


def run_query_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[QueryCheck]
) -> DataFrame:
    """Run the checks concurrently against the named tables. An invalid query fails only its own check."""

    def run_check(check: QueryCheck) -> tuple:
        observed = check.observe(partial(select_from, spark, tables))
        return check.name, observed, check.expected, observed == check.expected

    return create_small_dataframe(
        spark, map_concurrently(spark, run_check, checks), QUERY_CHECK_RESULT
    )


def _collect_scalar_int(df: DataFrame) -> int | None:
    rows = df.take(2)
    if len(rows) != 1 or len(rows[0]) != 1:
        raise ValueError("the query must give one row with one column")
    value = rows[0][0]
    if value is None:
        return None
    if not (
        isinstance(value, int | float | Decimal)
        and abs(value) < 2**63
        and value == int(value)
    ):
        raise ValueError(f"{value!r} is not a whole number")
    return int(value)
