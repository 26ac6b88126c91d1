"""Run user-supplied SQL against named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def select_from(
    spark: SparkSession, tables: Mapping[str, DataFrame], query: str
) -> DataFrame:
    """Run ``query`` with each DataFrame in ``tables`` exposed as a named CTE.

    The names are scoped to this query, so the session's views are unaffected. The query is wrapped
    in parentheses, so statements that modify data fail to parse.
    """
    subquery = f"(\n{query.strip().removesuffix(';')}\n)"
    if not tables:
        return spark.sql(subquery)
    bindings = {f"table_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    return spark.sql(
        f"WITH {ctes} " + subquery.replace("{", "{{").replace("}", "}}"), **bindings
    )
