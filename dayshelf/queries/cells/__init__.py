"""Profiling and parsing of raw export values: keys, dates, numbers, names, addresses and JSON envelopes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dayshelf.columns import TENANT_COL
from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.functions.parsing import parse_date, parse_number
from dayshelf.functions.sql_text import quoted
from dayshelf.operators import documents, profiling
from dayshelf.operators.frames import union_all
from dayshelf.operators.quality import fail_if_any
from dayshelf.plans.mart import Mart
from dayshelf.queries import open_source

_NUMBER_FIELDS = {
    "sales": ("quantity", "amount"),
    "deliveries": ("quantity",),
    "products": ("price", "moq"),
}


def canonical_keys(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map each distinct raw store or product number in the CSV movements to its canonical key."""
    source = open_source(spark, data_dir, config)

    def unpivot_keys(feed: str) -> DataFrame:
        key_cols = [
            col(quoted(config.csv.columns(feed)[entity_type])).alias(entity_type)
            for entity_type in ("store", "product")
        ]
        return source.table(f"csv_{feed}").unpivot(
            col("tenant").alias(TENANT_COL), key_cols, "kind", "raw_value"
        )

    return profiling.profile_raw_keys(
        union_all(map(unpivot_keys, ("sales", "deliveries")))
    )


def parse_feed_dates(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse each distinct raw date in the movement feeds and report its status. Strict mode fails on invalid dates."""
    source = open_source(spark, data_dir, config)
    dates_by_feed = {
        feed: source.table(f"csv_{feed}").select(
            quoted(config.csv.columns(feed)["date"])
        )
        for feed in ("sales", "deliveries")
    }
    movements = source.only_item_fields(["product"]).table("json_movements")
    entries = documents.extract_movement_entries(movements, config.json).filter(
        "present"
    )
    dates_by_feed["movements"] = entries.select(
        quoted(config.json.entries["date"].lower())
    )
    raw_dates = union_all(
        df.select(lit(feed), "*").toDF("feed", "raw_value")
        for feed, df in dates_by_feed.items()
    )
    return _validate_parsed_values(
        profiling.profile_parsed_values(raw_dates, parse_date, "target_date"),
        config,
        "a date is unreadable",
    )


def parse_locale_numbers(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Parse each distinct raw number in the CSV feeds and report its status. Strict mode fails on invalid numbers."""
    source = open_source(spark, data_dir, config)

    def unpivot_numbers(feed: str) -> DataFrame:
        numeric_cols = [
            quoted(config.csv.columns(feed)[field]) for field in _NUMBER_FIELDS[feed]
        ]
        return source.table(f"csv_{feed}").unpivot(
            [], numeric_cols, "column_name", "raw_value"
        )

    profile_df = profiling.profile_parsed_values(
        union_all(map(unpivot_numbers, _NUMBER_FIELDS)), parse_number, "parsed_value"
    )
    return _validate_parsed_values(profile_df, config, "a number is unreadable")


def unwrap_json_records(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extract the records from all JSON master data documents, regardless of envelope format."""
    return documents.build_record_catalog(
        open_source(spark, data_dir, config).table("json_masters"), config.json
    )


def repair_store_addresses(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Extract the postal code and city of each JSON store record, even when both are on one address line."""
    return profiling.repair_addresses(
        Mart(open_source(spark, data_dir, config)).feed("json_stores")
    )


def repair_name_encoding(
    spark: SparkSession, data_dir: str, config: MartConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the CSV product names, fixing mojibake from UTF-8 text decoded with the feed's code page."""
    products = open_source(spark, data_dir, config).table("csv_products")
    return profiling.repair_names(
        products, quoted(config.csv.columns("products")["name"]), config.csv.encoding
    )


def _validate_parsed_values(
    profile_df: DataFrame, config: MartConfig, message: str
) -> DataFrame:
    if config.quality.strict:
        fail_if_any(profile_df.filter("status = 'bad'"), message)
    return profile_df
