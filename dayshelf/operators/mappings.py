"""Map tenant-specific store and product numbers to global ids. ``kind`` is ``product`` or ``store``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dayshelf.columns import PRODUCT_KEY, TENANT_COL
from dayshelf.functions.text import extract_tenant_id
from dayshelf.operators.frames import keep_last_per_key, add_lineage_columns
from dayshelf.operators.lookups import join_by_product

MAPPING_KINDS = ("product", "store")


def get_mapping_entries(lookup: DataFrame, kind: str) -> DataFrame:
    """Return the lookup rows that have both an id and a number, with the tenant extracted from the id."""
    complete_rows = lookup.filter(
        f"id_{kind} IS NOT NULL AND number_{kind} IS NOT NULL"
    )
    return complete_rows.selectExpr(
        f"id_{kind}",
        f"string(number_{kind}) AS number_{kind}",
        "source_file",
        "line_no",
    ).withColumn(TENANT_COL, extract_tenant_id(f"id_{kind}"))


def get_mapping_pairs(lookup: DataFrame, kind: str) -> DataFrame:
    """Return the distinct (id, number) pairs."""
    return get_mapping_entries(lookup, kind).drop("source_file", "line_no").distinct()


def get_active_ids(lookup: DataFrame, kind: str) -> DataFrame:
    """Return the latest id per tenant and number. The files are edited manually; later rows correct earlier ones."""
    latest = keep_last_per_key(
        get_mapping_entries(lookup, kind),
        [TENANT_COL, f"number_{kind}"],
        ["source_file", "line_no"],
    )
    return latest.drop("source_file", "line_no")


def union_mappings(lookup: DataFrame, kind: str) -> DataFrame:
    """Return every (id, number) pair, with ``in_force`` flagging the active mappings used by lookups."""
    join_keys = [f"id_{kind}", f"number_{kind}", TENANT_COL]
    active_ids = get_active_ids(lookup, kind).withColumn("in_force", lit(True))
    return (
        get_mapping_pairs(lookup, kind)
        .join(active_ids, join_keys, "left")
        .fillna(False, "in_force")
    )


def filter_active_mappings(mapping: DataFrame) -> DataFrame:
    """Filter the output of :func:`union_mappings` to the rows that :func:`get_active_ids` returns."""
    return mapping.filter("in_force").drop("in_force")


def attach_id(df: DataFrame, active_ids: DataFrame, kind: str) -> DataFrame:
    """Add the active global id for each row's number, or null if it is unmapped."""
    return df.join(active_ids, [TENANT_COL, f"number_{kind}"], "left")


def attach_ids(
    df: DataFrame, product_ids: DataFrame, store_ids: DataFrame
) -> DataFrame:
    """Add ``id_product`` and ``id_store``."""
    return attach_id(join_by_product(df, product_ids, PRODUCT_KEY), store_ids, "store")


def attach_master_ids(
    versions: DataFrame, active_ids: DataFrame, kind: str, run_time: datetime
) -> DataFrame:
    """Build silver master data by prepending the global id to each merged version. Unmapped versions are kept."""
    resolved = add_lineage_columns(
        attach_id(versions, active_ids, kind),
        [f"id_{kind}", TENANT_COL, f"number_{kind}"],
        run_time,
    )
    return resolved.selectExpr(f"id_{kind}", *versions.columns)
