"""Definitions of the eight feeds, each with its raw table and normaliser."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from dayshelf.config import MartConfig
from dayshelf.operators import normalize
from dayshelf.operators.cells import CellType, tenant_date_type
from dayshelf.sources.raw import RawSource


class Feed(NamedTuple):
    """A feed definition for one dialect. ``folder`` is the name of its landing folder."""

    raw_table: str
    dialect: str
    folder: str
    normalizer: Callable[..., DataFrame]

    def typed(
        self, raw: DataFrame, config: MartConfig, **extra_fields: tuple[str, CellType]
    ) -> DataFrame:
        """Normalise this feed's raw rows, flagging those that fail to parse."""
        if self.folder in MOVEMENT_FEEDS and (
            date_formats := config.date_forms(self.folder)
        ):
            extra_fields = {
                "target_date": ("date", tenant_date_type(date_formats))
            } | extra_fields
        return self.normalizer(raw, getattr(config, self.dialect), **extra_fields)


FEEDS = {
    "sales": Feed("csv_sales", "csv", "sales", normalize.csv_sales),
    "deliveries": Feed("csv_deliveries", "csv", "deliveries", normalize.csv_deliveries),
    "movements": Feed("json_movements", "json", "movements", normalize.json_movements),
    "csv_products": Feed("csv_products", "csv", "products", normalize.csv_products),
    "json_products": Feed("json_masters", "json", "products", normalize.json_products),
    "prices": Feed("json_masters", "json", "prices", normalize.json_prices),
    "csv_stores": Feed("csv_stores", "csv", "stores", normalize.csv_stores),
    "json_stores": Feed("json_masters", "json", "stores", normalize.json_stores),
}

MOVEMENT_FEEDS = ("sales", "deliveries", "movements")
SALES_FEEDS = ("sales", "movements")
DELIVERY_FEEDS = ("deliveries", "movements")
STORE_FEEDS = ("csv_stores", "json_stores")
# Store master feeds have only string columns, so they cannot produce parse errors.
PARSED_FEEDS = tuple(name for name in FEEDS if name not in STORE_FEEDS)


def prune_nested_fields(
    source: RawSource, **extra_fields: tuple[str, CellType]
) -> RawSource:
    """Return the source with only the nested fields used by the normalisers or ``extra_fields``."""
    return source.only_item_fields(
        {role for role, _ in (normalize.MOVEMENT_FIELDS | extra_fields).values()}
    )
