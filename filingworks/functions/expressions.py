"""Helpers for defining columns as Spark SQL expression strings.

A SQL string reaches the JVM in one call, whereas the same expression built from ``Column``
objects takes several calls per node. On 29-column plans those calls dominate planning time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_sql_columns(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, evaluating each SQL expression against ``input_df``."""
    return input_df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def evaluate_once(expression: str) -> str:
    """Wrap an expression so that Spark evaluates it only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which
    multiplies the cost of parsing. The optimizer does not inline the output of a generator.
    """
    return f"explode(array({expression}))"


def non_blank(*columns: str) -> str:
    """Return a SQL predicate that is true if none of the string columns is null or empty."""
    return " AND ".join(f"{column} <> ''" for column in columns)


def is_blank(column: str) -> str:
    """Return a null-safe SQL predicate that is true if a string column is null or empty."""
    return f"({column} IS NULL OR {column} = '')"


def is_finite(expression: str) -> str:
    """Return a SQL predicate that is true if a double is neither infinite nor NaN (ordered above infinity in Spark)."""
    return f"abs({expression}) < double('inf')"


def coalesce_to_empty(*columns: str) -> dict[str, str]:
    """Return SQL expressions, keyed by column name, that replace nulls with empty strings."""
    return {column: f"coalesce({column}, '')" for column in columns}
