"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def double(value: float) -> str:
    """Format a double literal. A bare ``0.9`` parses as a decimal, which compares differently."""
    return f"{float(value)!r}D"


def is_finite(value: str) -> str:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"({value} > double('-Infinity') AND {value} < double('Infinity'))"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an exact-match ``IN`` predicate. ``values`` must be simple string constants."""
    return f"{column} IN ({', '.join(repr(value) for value in values)})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_column_exprs(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's type as DDL, so operators can pass through ids of any orderable type."""
    return df.schema[column].dataType.simpleString()
