"""Profile raw cell values in the exports and repair known data quality issues.

Cells are grouped and counted before parsing, so each distinct raw value is parsed only once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from dayshelf.columns import TENANT_COL
from dayshelf.functions.addresses import extract_postal_code_and_city
from dayshelf.functions.parsing import parse_status
from dayshelf.functions.text import canonical_key, fix_mojibake


def profile_raw_keys(cells: DataFrame) -> DataFrame:
    """Return each distinct row of ``cells`` with the canonical key of its ``raw_value`` and its ``cell_count``."""
    return _count_cells(cells).select(
        *cells.columns, canonical_key("raw_value").alias("canonical_key"), "cell_count"
    )


def profile_parsed_values(
    cells: DataFrame, parser: Callable[[str], Column], output_col: str
) -> DataFrame:
    """Return each distinct row with ``raw_value`` parsed into ``output_col``, a parse status and its ``cell_count``."""
    parsed = _count_cells(cells).withColumn(output_col, parser("raw_value"))
    return parsed.select(
        *cells.columns,
        output_col,
        parse_status("raw_value", output_col).alias("status"),
        "cell_count",
    )


def repair_names(lines: DataFrame, column: str, code_page: str) -> DataFrame:
    """Return each tenant's distinct names, fixing mojibake caused by decoding UTF-8 as ``code_page``."""
    names = lines.select(
        col("tenant").alias(TENANT_COL), col(column).alias("raw_name")
    ).filter("raw_name IS NOT NULL")
    return (
        _count_cells(names)
        .withColumn("reread", fix_mojibake(col("raw_name"), code_page))
        .selectExpr(
            TENANT_COL,
            "raw_name",
            "ifnull(reread, raw_name) AS product_name",
            "reread IS NOT NULL AS repaired",
            "cell_count AS line_count",
        )
    )


def repair_addresses(stores: DataFrame) -> DataFrame:
    """Return the postal code and city of normalised JSON stores, including addresses with both on one line."""
    fallback_columns = {
        f"shared_{name}": value
        for name, value in extract_postal_code_and_city(col("address_lines")).items()
    }
    return stores.withColumns(fallback_columns).selectExpr(
        "_source_file",
        "record_no",
        TENANT_COL,
        "number_store",
        "IF(postal_code != '', postal_code, shared_postal_code) AS postal_code",
        "IF(postal_code != '', city, shared_city) AS city",
        """CASE WHEN postal_code != '' THEN 'own_line'
                WHEN shared_postal_code != '' THEN 'shared_line'
                ELSE 'none' END AS found_by""",
    )


def _count_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*cells.columns).agg(count("*").alias("cell_count"))
