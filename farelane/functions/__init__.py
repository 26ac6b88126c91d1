"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which may contain spaces, dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sql_text(value: str) -> str:
    """Escape and quote the value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def isin_large_list(expression: str, values: Collection[str]) -> Column:
    """Build a SQL ``IN`` predicate for large lists, where ``isin`` is slow as it sends values to the JVM one by one."""
    return (
        expr(f"{expression} IN ({', '.join(map(sql_text, sorted(values)))})")
        if values
        else lit(False)
    )
