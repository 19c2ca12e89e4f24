"""Fast, exact quantity sums using fixed-point integers. All functions take and return SQL expression strings.

Spark sums decimals in a 28-digit aggregation buffer that it serialises on every update. Scaled by
10,000, any quantity fits in a 64-bit integer, which is just as exact and much faster to sum.
"""

from dayshelf.columns import QUANTITY_TYPE


def to_fixed_point(quantity_expr: str) -> str:
    """Convert a quantity to a fixed-point integer scaled by 10,000."""
    return f"bigint(({quantity_expr}) * 10000)"


def from_fixed_point(fixed_point_expr: str, sql_type: str = QUANTITY_TYPE) -> str:
    """Convert a fixed-point integer to a decimal, or null on overflow."""
    return f"try_cast({fixed_point_expr} * 0.0001 AS {sql_type})"


def sum_fixed_point(fixed_point_expr: str, sql_type: str = QUANTITY_TYPE) -> str:
    """Sum fixed-point integers and return the result as a decimal, or null on overflow."""
    return from_fixed_point(f"try_sum({fixed_point_expr})", sql_type)


def total(quantity_expr: str, sql_type: str = QUANTITY_TYPE) -> str:
    """Sum a decimal quantity using :func:`sum_fixed_point`."""
    return sum_fixed_point(to_fixed_point(quantity_expr), sql_type)
