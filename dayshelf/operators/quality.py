"""Data quality checks. Each returns its results as a DataFrame; :func:`fail_if_any` raises an error on violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from dayshelf.columns import TENANT_COL
from dayshelf.config import MOVEMENT_RULES, JsonDialect, QualityRules
from dayshelf.functions.envelopes import get_field_names
from dayshelf.functions.text import extract_tenant_id
from dayshelf.operators.cells import row_position_exprs
from dayshelf.operators.documents import extract_master_records, get_required_fields
from dayshelf.operators.frames import conform_to_schema
from dayshelf.operators.movements import invalid_key_conditions

MAX_TEXT_LENGTH = 255

# Data contract for the app view: check name -> (columns, SQL predicate that is true for an invalid value).
APP_VIEW_RULES = {
    "null": (
        ("product_name", "number_product", "number_store", "store_name"),
        "{0} IS NULL",
    ),
    "too_long": (
        ("product_name", "store_name", "store_address"),
        f"length({{0}}) > {MAX_TEXT_LENGTH}",
    ),
    "not_int": (
        ("number_product", "number_store"),
        r"{0} IS NOT NULL AND IF({0} RLIKE r'\A[+-]?\d+\z', try_cast({0} AS int), NULL) IS NULL",
    ),
}

_DUPLICATE_KEYS_SCHEMA = {
    "table_name": "string",
    TENANT_COL: "string",
    "number_store": "string",
    "number_product": "string",
    "target_date": "date",
    "input_rows": "bigint",
    "kept_rows": "bigint",
}


class QualityError(Exception):
    """Raised when an enforced data quality check fails."""


def fail_if_any(violations: DataFrame, message: str) -> None:
    """Raise :class:`QualityError` with a sample row if ``violations`` is not empty."""
    if sample_row := violations.first():
        raise QualityError(f"{message}, for example {sample_row.asDict()}")


def find_non_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have more than one row, with their ``row_count``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count")).filter("row_count > 1")


def require_unique(dimension: DataFrame, key: str) -> None:
    """Raise if the dimension has duplicate keys, which would fan out fact rows in a join."""
    fail_if_any(
        find_non_unique_keys(dimension, [key]), f"a dimension repeats its {key}"
    )


def find_duplicate_lookup_keys(
    lookup: DataFrame, lookup_name: str, key_col: str
) -> DataFrame:
    """Return the non-null keys that are duplicated in a tenant's lookup table, including unreferenced keys."""
    return find_non_unique_keys(
        lookup.filter(f"{key_col} IS NOT NULL"), [TENANT_COL, key_col]
    ).selectExpr(
        f"'{lookup_name}' AS lookup_name",
        TENANT_COL,
        f"{key_col} AS lookup_key",
        "row_count",
    )


def required_field_coverage(
    documents: DataFrame, feed: str, dialect: JsonDialect
) -> DataFrame:
    """Report file and record coverage for each required field of a JSON master feed, per tenant.

    A field explicitly set to null counts as present. The check passes if any record contains the field.
    """
    records = extract_master_records(documents, feed, dialect).withColumn(
        "names", get_field_names("record")
    )
    per_file = (
        records.withColumn(
            "field_name", explode(lit(get_required_fields(feed, dialect)))
        )
        .groupBy(col("tenant").alias(TENANT_COL), "feed", "field_name", "source_file")
        .agg(
            count("record").alias("records"),
            expr("count_if(array_contains(names, field_name)) AS carriers"),
        )
    )
    return per_file.groupBy(TENANT_COL, "feed", "field_name").agg(
        expr("count(*) AS file_count"),
        expr("count_if(records = 0) AS files_without_records"),
        expr("count_if(records > 0 AND carriers = 0) AS files_lacking"),
        expr("sum(records) AS record_count"),
        expr("sum(carriers) AS records_with_field"),
        expr("sum(carriers) > 0 AS passed"),
    )


def find_empty_sales_files(
    listing: DataFrame, non_empty_files: DataFrame, suffix: str, rules: QualityRules
) -> DataFrame:
    """Return the listed sales exports with no matching ``_source_file`` in ``non_empty_files``."""
    exports = listing.filter(
        col("source_file").endswith(suffix) & rules.report_empty_sales
    )
    return (
        exports.withColumnRenamed("source_file", "_source_file")
        .join(
            non_empty_files.select("_source_file").distinct(),
            "_source_file",
            "left_anti",
        )
        .selectExpr(
            f"tenant AS {TENANT_COL}",
            "_source_file",
            "IF(has_header, 'header_only', 'zero_bytes') AS kind",
        )
    )


def summarize_duplicate_keys(
    df: DataFrame, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Return duplicate natural keys with their row counts before and after exact duplicates are removed."""
    row_counts = (
        df.repartition(*keys).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("copies").alias("input_rows"), count("*").alias("kept_rows")
    )
    return conform_to_schema(
        key_counts.filter("input_rows > 1").withColumn("table_name", lit(table_name)),
        _DUPLICATE_KEYS_SCHEMA,
    )


def find_rule_violations(
    movements: DataFrame, feed: str, rules: QualityRules
) -> DataFrame:
    """Return the rows of a movement feed that violate an enabled rule, each with its list of failed rules."""
    quantity_cols = [
        name for name in ("sales_qty", "delivery_qty") if name in movements.columns
    ]
    conditions = invalid_key_conditions(rules) | {
        "negative_qty": " OR ".join(f"{name} < 0" for name in quantity_cols)
    }
    enabled_rules = {
        name: conditions[name]
        for name in MOVEMENT_RULES
        if name in rules.movement_rules
    }
    failed_rules_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in enabled_rules.items()
    )
    return movements.filter(" OR ".join(enabled_rules.values()) or "false").selectExpr(
        f"'{feed}' AS feed",
        TENANT_COL,
        "_source_file",
        *row_position_exprs(movements),
        f"array_compact(CAST(array({failed_rules_sql}) AS array<string>)) AS failed_rules",
    )


def find_invalid_id_prefixes(lookup: DataFrame, kind: str) -> DataFrame:
    """Return the lookup rows whose global id is missing or not prefixed with the source tenant's id."""
    return (
        lookup.withColumn("id_tenant", extract_tenant_id(f"id_{kind}"))
        .filter("id_tenant IS DISTINCT FROM tenant")
        .selectExpr(
            f"'{kind}' AS kind",
            f"tenant AS {TENANT_COL}",
            "source_file AS _source_file",
            "line_no",
            f"id_{kind} AS global_id",
            f"number_{kind} AS local_number",
            "id_tenant",
        )
    )


def find_unmapped_numbers(daily: DataFrame) -> DataFrame:
    """Return the store and product numbers in daily movements that have no global id, with their volume."""
    unpivoted = daily.selectExpr(
        "*",
        "stack(2, 'product', number_product, id_product, 'store', number_store, id_store) AS (kind, local_number, id)",
    )
    return (
        unpivoted.filter("id IS NULL")
        .groupBy("kind", TENANT_COL, "local_number")
        .agg(
            count("*").alias("row_count"),
            F.min("target_date").alias("first_date"),
            F.max("target_date").alias("last_date"),
            F.sum("sales_qty").alias("sales_qty"),
            F.sum("delivery_qty").alias("delivery_qty"),
        )
    )


def audit_app_view(view: DataFrame) -> DataFrame:
    """Count checked and failed app view rows per tenant and rule in :data:`APP_VIEW_RULES`."""
    failure_conditions = {
        f"{column}_{check}": condition.format(column)
        for check, (columns, condition) in APP_VIEW_RULES.items()
        for column in columns
    }
    totals = view.groupBy(extract_tenant_id("id_store").alias(TENANT_COL)).agg(
        count("*").alias("checked_rows"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in failure_conditions.items()
        ),
    )
    by_rule = totals.unpivot(
        [TENANT_COL, "checked_rows"],
        list(failure_conditions),
        "rule_name",
        "failed_rows",
    )
    return by_rule.select(TENANT_COL, "rule_name", "checked_rows", "failed_rows")
