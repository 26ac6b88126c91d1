"""Run ad hoc SQL queries against stored tables."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from farelane.functions import sql_text
from farelane.operators.sql import select_from
from farelane.storage.table import TableSpec
from farelane.storage.warehouse import CHECK_RESULTS, STANDARD_TABLES, Warehouse

QUERYABLE_TABLES = (*STANDARD_TABLES, CHECK_RESULTS)
_SQL_TOKEN_PATTERN = re.compile(
    r"""(['"])(?:\\.|(?!\1).)*\1|--[^\n]*|/\*.*?\*/|(?<![\w.])\w+\.\w+""", re.DOTALL
)


def query_warehouse(
    warehouse: Warehouse, query: str, specs: Iterable[TableSpec] = QUERYABLE_TABLES
) -> DataFrame:
    """Run a read-only query in which a table is ``staging.trips`` or ``staging_trips``, leaving the catalog alone.

    A table shows its partition date, so that a filter such as ``pickup_date = '2022-03-01'`` reads one folder.
    """
    tables = {
        spec.name: table
        for spec in find_referenced_tables(query, specs)
        if (table := warehouse[spec]).exists()
    }
    aliases = {name: name.replace(".", "_") for name in tables}
    dfs_by_alias = {
        aliases[name]: table.read(columns=table.spec.visible_columns)
        for name, table in tables.items()
    }
    query = _SQL_TOKEN_PATTERN.sub(
        lambda match: aliases.get(match[0].lower(), match[0]), query
    )
    return select_from(warehouse.spark, dfs_by_alias, query)


def find_referenced_tables(query: str, specs: Iterable[TableSpec]) -> list[TableSpec]:
    """Return the tables that a query may reference, to avoid listing files for unused tables."""
    return [
        spec
        for spec in specs
        if all(part in query.lower() for part in spec.name.split("."))
    ]


def register_views(
    warehouse: Warehouse, specs: Iterable[TableSpec] = QUERYABLE_TABLES
) -> list[str]:
    """Register each existing table as a catalog view of the same name, and return the view names.

    Afterwards, ``spark.sql("SELECT * FROM staging.trips")`` works in every session that shares the
    catalog. Views always reflect the current files.
    """
    tables = [table for spec in specs if (table := warehouse[spec]).exists()]
    for table in tables:
        database = table.spec.name.partition(".")[0]
        columns = ", ".join(table.spec.visible_columns)
        location = sql_text(warehouse.path("_catalog", database))
        escaped_path = table.path.replace("`", "``")
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {table.spec.name} AS SELECT {columns} FROM parquet.`{escaped_path}`"
        )
    return [table.spec.name for table in tables]
