"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dayshelf.columns import Columns


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(expression: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate over string values. Unlike ``isin``, this needs one JVM call for the whole list."""
    in_list = ", ".join(map(literal, values))
    return expr(f"({expression}) IN ({in_list})" if in_list else "false")


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using the keyword names as aliases."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def let(result: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, no matter how often ``result`` references it.

    Spark doesn't apply common subexpression elimination inside the lambdas of higher-order array functions.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def to_ddl(columns: Columns) -> str:
    """Convert a declared schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
