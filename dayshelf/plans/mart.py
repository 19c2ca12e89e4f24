"""Mart tables for reports and models, derived lazily from a raw source or read from a warehouse."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from dayshelf.columns import SERIES_DAY_KEY, TENANT_COL
from dayshelf.config import MartConfig
from dayshelf.operators import mappings, merge, movements, packs, star, stock
from dayshelf.operators.cells import CellType, filter_valid_rows
from dayshelf.operators.lookups import BUCKET_COLUMN, broadcast_if_small
from dayshelf.operators.monitoring import SalesStages
from dayshelf.plans.feeds import (
    DELIVERY_FEEDS,
    FEEDS,
    MOVEMENT_FEEDS,
    SALES_FEEDS,
    STORE_FEEDS,
    prune_nested_fields,
)
from dayshelf.plans.progress import LAYERS, require_finished
from dayshelf.plans.run import utc_now
from dayshelf.sources.raw import RawSource
from dayshelf.storage import tables
from dayshelf.storage.scratch import checkpoint, keep_table
from dayshelf.storage.warehouse import Warehouse


@dataclass
class Mart:
    """Produces the same rows as the stored layers, as a single plan that Spark can prune end to end."""

    source: RawSource
    time: datetime = field(default_factory=utc_now)

    @property
    def config(self) -> MartConfig:
        """The source's configuration."""
        return self.source.config

    def typed(self, feed: str, **extra_fields: tuple[str, CellType]) -> DataFrame:
        """Return all rows of a feed with typed columns, flagging rows that fail to parse."""
        raw_df = prune_nested_fields(self.source, **extra_fields).table(
            FEEDS[feed].raw_table
        )
        return FEEDS[feed].typed(raw_df, self.config, **extra_fields)

    def feed(self, feed: str, **extra_fields: tuple[str, CellType]) -> DataFrame:
        """Return the valid rows of a feed."""
        return filter_valid_rows(self.typed(feed, **extra_fields))

    def lines(self, feeds: tuple[str, ...] = MOVEMENT_FEEDS) -> DataFrame:
        """Return the deduplicated movement lines of the given feeds."""
        return merge.deduplicate_movements_by_day(*map(self.feed, feeds))

    def ids(self, entity_type: str) -> DataFrame:
        """Return the active product or store id mappings."""
        return mappings.get_active_ids(
            self.source.table(f"{entity_type}_map"), entity_type
        )

    @cached_property
    def product_ids(self) -> DataFrame:
        """The active product id for each tenant and product number."""
        return self.ids("product")

    @cached_property
    def store_ids(self) -> DataFrame:
        """The active store id for each tenant and store number."""
        return broadcast_if_small(self.ids("store"), self.source.table("store_map"))

    @cached_property
    def pack_rules(self) -> DataFrame:
        """The active rule for each tenant and pack."""
        raw_rules = self.source.table("pack_rules")
        return broadcast_if_small(packs.get_active_rules(raw_rules), raw_rules)

    @cached_property
    def enriched_products(self) -> DataFrame:
        """JSON products enriched with their list prices."""
        return merge.enrich_with_prices(self.feed("json_products"), self.feed("prices"))

    @cached_property
    def products_all(self) -> DataFrame:
        """The distinct product versions from the CSV and JSON feeds."""
        return merge.merge_products(
            self.feed("csv_products"), self.enriched_products, run_time=self.time
        )

    @cached_property
    def stores_all(self) -> DataFrame:
        """The distinct store versions from the CSV and JSON feeds."""
        return merge.merge_stores(*map(self.feed, STORE_FEEDS), run_time=self.time)

    @cached_property
    def days(self) -> DataFrame:
        """Sales and deliveries per series and day, including invalid rows."""
        return movements.aggregate_daily_movements(self.lines(), self.pack_rules)

    @cached_property
    def usable_days(self) -> DataFrame:
        """The daily movements that have a store, a product and a plausible date."""
        return movements.filter_valid_movements(self.days, self.config.quality)

    @cached_property
    def silver_daily(self) -> DataFrame:
        """The valid daily movements with the stockout flag and global ids."""
        return movements.silver_daily(
            self.usable_days, self.product_ids, self.store_ids, self.time
        )

    @cached_property
    def pack_lines(self) -> DataFrame:
        """Pack deliveries keyed by each pack's own product id."""
        deliveries = movements.filter_valid_movements(
            self.lines(DELIVERY_FEEDS), self.config.quality
        )
        return star.build_pack_delivery_rows(
            deliveries, self.pack_rules, self.product_ids, self.store_ids
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension."""
        return star.dim_product(
            mappings.attach_id(self.products_all, self.product_ids, "product")
        )

    @cached_property
    def dim_store(self) -> DataFrame:
        """The store dimension."""
        return star.dim_store(
            mappings.attach_id(self.stores_all, self.store_ids, "store")
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The valid daily totals with global ids, including pack-level quantities."""
        totals = movements.build_daily_ledger(
            movements.filter_valid_movements(self.lines(), self.config.quality),
            self.pack_rules,
        )
        return mappings.attach_ids(totals, self.product_ids, self.store_ids)

    @cached_property
    def fact_days(self) -> DataFrame:
        """The gap-filled fact table without prices, partitioned by store and product."""
        return star.fact_days_from_ledger(self.ledger)

    @cached_property
    def fact(self) -> DataFrame:
        """The gap-filled fact table with prices."""
        return star.fact_days_from_ledger(
            star.with_price(self.ledger, self.dim_product)
        )

    @cached_property
    def pair_spans(self) -> DataFrame:
        """The first and last date of each store-product pair in the fact table."""
        return star.pair_spans(self.ledger)

    @cached_property
    def ml_view(self) -> DataFrame:
        """The view for model training."""
        return star.ml_view(self.fact_days)

    @cached_property
    def app_view(self) -> DataFrame:
        """The app view. Its daily rows and store-product date ranges share one checkpoint of the ledger."""
        ledger = checkpoint(self.ledger.drop("from_packs_qty", "returned_qty"))
        daily_df = star.fact_days_from_ledger(ledger)
        date_ranges = star.pair_spans(ledger)
        return star.app_view(daily_df, date_ranges, self.dim_product, self.dim_store)

    def sales_stages(self) -> SalesStages:
        """Return the sales data at each pipeline stage. Deliveries don't affect sales quantities and aren't read."""
        sales = merge.union_movement_feeds(*map(self.feed, SALES_FEEDS))
        deduplicated_df = checkpoint(
            sales.groupBy(*sales.columns)
            .count()
            .select(*SERIES_DAY_KEY, "sales_qty", "count")
        )
        totals = movements.build_daily_ledger(
            merge.union_movement_feeds(deduplicated_df), self.pack_rules
        )
        daily_df = checkpoint(
            mappings.attach_ids(totals, self.product_ids, self.store_ids)
        )
        valid_df = movements.filter_valid_movements(daily_df, self.config.quality)
        return SalesStages(
            feed=deduplicated_df.selectExpr(
                TENANT_COL, "sales_qty * count AS sales_qty"
            ),
            bronze=deduplicated_df,
            rejected=movements.find_rejected_days(
                daily_df,
                movements.invalid_key_conditions(self.config.quality)
                | movements.UNMAPPED_CONDITIONS,
            ),
            silver=valid_df,
            gold=star.fact_days_from_ledger(valid_df),
        )


class PublishingMart(Mart):
    """A mart for jobs that write their output. Writes use many small tasks, so one shuffle can aggregate whole series."""

    @cached_property
    def lines_as_sent(self) -> DataFrame:
        """The successfully parsed lines of all movement feeds, including duplicates."""
        return merge.union_movement_feeds(*map(self.feed, MOVEMENT_FEEDS))

    @cached_property
    def usable_totals(self) -> DataFrame:
        """The bucketed ledger, before global ids are attached."""
        lines = movements.filter_valid_movements(
            self.lines_as_sent, self.config.quality
        )
        return movements.build_deduplicated_ledger(lines, self.pack_rules)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger plus the stockout flag, computed while the rows are still bucketed to avoid a sort."""
        flagged_df = stock.flag_stockouts(self.usable_totals)
        return mappings.attach_ids(flagged_df, self.product_ids, self.store_ids).drop(
            BUCKET_COLUMN
        )

    @cached_property
    def fact(self) -> DataFrame:
        prices = keep_table(self.dim_product.select("id_product", "price_current"))
        return star.fact_days_from_ledger(self.ledger, prices)


class StoredMart(Mart):
    """Reads the tables written by a refresh. Only lookups and fields not stored in bronze come from the source."""

    def __init__(self, source: RawSource, warehouse: Warehouse) -> None:
        super().__init__(source)
        require_finished(warehouse, LAYERS)
        self._read = warehouse.read
        self.enriched_products = self._read(tables.ENRICHED_PRODUCTS, missing_ok=True)
        self.silver_daily = self._read(tables.SALES_DAILY)
        self.dim_product = self._read(tables.DIM_PRODUCT)
        self.dim_store = self._read(tables.DIM_STORE)
        self.fact = self._read(tables.FACT)
        self.fact_days = self.fact.drop("price")
        self.pair_spans = self._read(tables.PAIR_SPANS)
        self.app_view = self._read(tables.APP_VIEW)

    def typed(self, feed: str, **extra_fields: tuple[str, CellType]) -> DataFrame:
        return (
            super().typed(feed, **extra_fields)
            if extra_fields
            else self._read(tables.FEEDS[feed])
        )

    def lines(self, feeds: tuple[str, ...] = MOVEMENT_FEEDS) -> DataFrame:
        sales = self._read(tables.SALES_ALL)
        deliveries = self._read(tables.DELIVERIES_ALL)
        if feeds == MOVEMENT_FEEDS:
            return merge.union_merged_movements(sales, deliveries)
        return merge.union_movement_feeds(
            {SALES_FEEDS: sales, DELIVERY_FEEDS: deliveries}[feeds]
        )

    def sales_stages(self) -> SalesStages:
        return SalesStages(
            feed=merge.union_movement_feeds(*map(self.feed, SALES_FEEDS)),
            bronze=self._read(tables.SALES_ALL),
            rejected=self._read(tables.UNUSABLE_MOVEMENTS).unionByName(
                self._read(tables.UNMAPPED_MOVEMENTS)
            ),
            silver=self.silver_daily,
            gold=self.fact,
        )
