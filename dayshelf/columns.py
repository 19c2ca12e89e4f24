"""Key columns and numeric types shared by all layers."""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""A declared schema: an ordered mapping of column names to SQL types."""

TENANT_COL = "_customer_id"
PRODUCT_KEY = [TENANT_COL, "number_product"]
STORE_KEY = [TENANT_COL, "number_store"]

# Bronze and silver are keyed by each tenant's natural keys; gold is keyed by global ids.
SERIES_KEY = [TENANT_COL, "number_store", "number_product"]
SERIES_DAY_KEY = [*SERIES_KEY, "target_date"]
STORE_DAY_KEY = [TENANT_COL, "target_date", "number_store"]
STORE_PRODUCT_KEY = ["id_store", "id_product"]
STORE_PRODUCT_DAY_KEY = [*STORE_PRODUCT_KEY, "target_date"]

# Use decimals throughout so that floating-point error can't affect zero-stock checks.
QUANTITY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
PUBLISHED_DECIMAL_TYPE = "decimal(10,2)"
PUBLISHED_TOTAL_TYPE = "decimal(20,2)"
