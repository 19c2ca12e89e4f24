"""Monthly partitioning for daily tables and gap filling for sparse daily series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import datediff, lead


def month_bucket(date_expr: str) -> str:
    """Return SQL that truncates a date to its month, clamped to 2000-2049. Nulls map to the first month."""
    return f"trunc(least(greatest({date_expr}, DATE '2000-01-01'), DATE '2049-12-31'), 'month')"


def fill_calendar(
    df: DataFrame, series_key: Sequence[str], fill_values: Mapping[str, str]
) -> DataFrame:
    """Fill in the missing days between each series' first and last ``target_date``.

    The input must have one row per series and day. Each row is repeated up to the day before the next
    one, which avoids joining a calendar table. On the generated rows, the columns in
    ``fill_values`` take the given SQL expression; the others are forward-filled.
    """
    next_date = lead("target_date").over(
        Window.partitionBy(*series_key).orderBy("target_date")
    )
    spans = df.withColumn("span", datediff(next_date, "target_date"))
    column_exprs = {
        name: f"IF(step = 0, {name}, {value})" for name, value in fill_values.items()
    }
    column_exprs["target_date"] = "date_add(target_date, step)"
    return spans.selectExpr(
        "*", "explode(sequence(0, ifnull(span, 1) - 1)) AS step"
    ).selectExpr(*(f"{column_exprs.get(name, name)} AS {name}" for name in df.columns))
