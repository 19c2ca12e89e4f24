"""Data mart configuration: tenants, the two export dialects and data quality rules."""

import codecs
import re
import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from decimal import Decimal
from typing import Any

DIALECTS = ("csv", "json")
RAW_LAYOUTS = ("landing", "staged")
MOVEMENT_RULES = (
    "no_date",
    "date_out_of_range",
    "no_store",
    "no_product",
    "negative_qty",
)
DEFAULT_DATE_FORMAT = "d.m.y"
DEFAULT_LOOKUP_FILES = {
    "product_map": "mappings/product*.parquet",
    "store_map": "mappings/store*.parquet",
    "pack_rules": "mappings/packs*.parquet",
}


def _validate_choices(
    label: str, values: Iterable[str], choices: Sequence[str]
) -> None:
    if unknown := sorted(set(values) - set(choices)):
        raise ValueError(
            f"unknown {label} {unknown[0]!r}; choose from {', '.join(choices)}"
        )


def _dict_field(**defaults: str) -> Any:
    return field(default_factory=lambda: dict(defaults))


@dataclass(frozen=True)
class CsvDialect:
    """CSV export format and the field-to-header mapping for each feed."""

    separator: str = ";"
    encoding: str = "cp1250"
    suffix: str = ".csv"

    # Header names as exported by the tenants' ERP system, in their usual order.
    sales: Mapping[str, str] = _dict_field(
        date="Datum",
        store="Kunde",
        product="Artikel",
        quantity="VK-Menge",
        amount="VK-Betrag",
    )
    deliveries: Mapping[str, str] = _dict_field(
        date="Datum",
        store="Kunde_Nummer",
        product="ArtNr",
        quantity="LI-Menge",
        batch="Lieferzeit",
    )
    products: Mapping[str, str] = _dict_field(
        product="ArtNr",
        name="Bezeichnung",
        group="Artikelgruppe",
        price="Preis",
        moq="Mindestbestellmenge",
    )
    stores: Mapping[str, str] = _dict_field(
        store="Nummer",
        name="Name",
        street="Straße",
        postal_code="PLZ",
        city="Ort",
        country="Land",
        state="Bundesland",
    )

    # Overrides for raw table column names, which default to the header in lower snake case.
    renamed: Mapping[str, str] = _dict_field(Name="filialname")

    def headers(self, feed: str) -> Mapping[str, str]:
        """Return the field-to-header mapping for a feed."""
        return getattr(self, feed)

    def required(self, feed: str) -> list[str]:
        """Return the headers required in every file of a feed. Only the sales amount is optional."""
        return [
            header
            for field_name, header in self.headers(feed).items()
            if field_name != "amount"
        ]

    def columns(self, feed: str) -> dict[str, str]:
        """Map each field of a feed to its raw table column name."""
        return {
            field_name: self.renamed.get(
                header, header.casefold().replace("-", "_").replace(" ", "_")
            )
            for field_name, header in self.headers(feed).items()
        }


@dataclass(frozen=True)
class JsonDialect:
    """JSON export format: the wrapper key and source field names for each feed."""

    suffix: str = ".json"

    # JSON keys as exported by the tenants' ERP system.
    wrappers: Mapping[str, str] = _dict_field(
        movements="Filiale",
        prices="Verkaufspreise",
        products="Artikel",
        stores="Filialliste",
    )
    entries: Mapping[str, str] = _dict_field(
        date="Datum", store="FilialNummer", items="ArtikelHistory"
    )
    items: Mapping[str, str] = _dict_field(
        product="ArtikelNummer",
        sold="Verkaufsmenge",
        delivered="Liefermenge",
        batch="LieferNummer",
        preordered="Kundenbestellmenge",
        first_sale="UhrzeitErsterVk",
        last_sale="UhrzeitLetzterVk",
    )
    prices: Mapping[str, str] = _dict_field(
        product="ArtikelNummer", price="ArtikelPreis"
    )
    products: Mapping[str, str] = _dict_field(
        product="ArtikelNummer",
        name="ArtikelName",
        group="Artikelgruppe",
        moq="BestellMindestEinheit",
        shelf_life="ArtikelHaltbarTage",
        unit="ArtikelMasseinheit",
        moq_unit="BestellMindestMasseinheit",
    )
    stores: Mapping[str, str] = _dict_field(
        store="FilialNummer", name="FilialName", address="FilialAnschrift"
    )

    def names(self, feed: str) -> Mapping[str, str]:
        """Map each field of a master data feed to its JSON key."""
        return getattr(self, feed)

    def required_in_movements(self) -> list[str]:
        """Return the fields required in a movement document that contains items."""
        item_fields = (
            self.items[field_name] for field_name in ("product", "sold", "delivered")
        )
        return [self.entries["date"], self.entries["store"], *item_fields]


@dataclass(frozen=True)
class FeedFileConfig:
    """A tenant's file location and format overrides for one feed.

    ``folder`` is relative to the tenant's folder. ``date_form`` specifies the order of day, month and year and their
    separator, such as ``m/d/y``; ISO dates are always accepted.
    """

    folder: str | None = None
    separator: str | None = None
    encoding: str | None = None
    date_form: str = DEFAULT_DATE_FORMAT

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w([^\w\s])\w\1\w", self.date_form) or sorted(
            self.date_form[::2]
        ) != ["d", "m", "y"]:
            raise ValueError(
                f"unknown date form {self.date_form!r}; write d, m and y with one mark between them"
            )

    @property
    def codec(self) -> str:
        """The Python codec name. UTF-8 maps to ``utf-8-sig`` to skip any byte order mark."""
        return (
            "utf-8-sig"
            if codecs.lookup(self.encoding).name == "utf-8"
            else self.encoding
        )


@dataclass(frozen=True)
class TenantFileConfig:
    """File locations and formats for one tenant.

    Each lookup is a list of paths relative to the tenant's folder, with optional wildcards in the file names. Every
    path must match a file; an empty list means that the tenant has no such lookup.
    """

    sales: FeedFileConfig = FeedFileConfig()
    deliveries: FeedFileConfig = FeedFileConfig()
    movements: FeedFileConfig = FeedFileConfig()
    products: FeedFileConfig = FeedFileConfig()
    prices: FeedFileConfig = FeedFileConfig()
    stores: FeedFileConfig = FeedFileConfig()
    product_map: Sequence[str] | str | None = None
    store_map: Sequence[str] | str | None = None
    pack_rules: Sequence[str] | str | None = None


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules. Violations are reported; with ``strict`` they fail the job."""

    strict: bool = False
    report_empty_sales: bool = True
    first_date: date = date(2018, 1, 1)
    last_date: date = date(2035, 12, 31)
    movement_rules: tuple[str, ...] = MOVEMENT_RULES

    def __post_init__(self) -> None:
        _validate_choices("movement rule", self.movement_rules, MOVEMENT_RULES)


@dataclass(frozen=True)
class StockoutRule:
    """Criteria for flagging a day with no opening stock as a stockout.

    The initial stock of a series is unknown, so its first day is not flagged by default.
    """

    min_sales: Decimal = Decimal("1.0")
    flag_first_day: bool = False


@dataclass(frozen=True)
class MartConfig:
    """Top-level data mart configuration.

    ``tenants`` maps each tenant to its dialect; if empty, all discovered tenants are processed. ``raw_layout``
    specifies whether the raw input is export files in ``landing`` folders or ``staged`` Parquet tables.
    ``landing`` holds per-tenant overrides of the default file locations and formats.
    If ``report_from`` points to an existing warehouse, reports read its tables instead of recomputing them.
    """

    tenants: Mapping[str, str] = field(default_factory=dict)
    raw_layout: str = "staged"
    report_from: str | None = None
    landing: Mapping[str, TenantFileConfig] = field(default_factory=dict)
    csv: CsvDialect = field(default_factory=CsvDialect)
    json: JsonDialect = field(default_factory=JsonDialect)
    quality: QualityRules = field(default_factory=QualityRules)
    stockout: StockoutRule = field(default_factory=StockoutRule)

    def __post_init__(self) -> None:
        _validate_choices("dialect", self.tenants.values(), DIALECTS)
        _validate_choices("raw layout", [self.raw_layout], RAW_LAYOUTS)

    def feed_files(self, tenant: str, feed: str) -> FeedFileConfig:
        """Return the file configuration for a tenant's feed."""
        return getattr(self.landing.get(tenant, TenantFileConfig()), feed)

    def file_format(self, tenant: str, feed: str, dialect: str) -> FeedFileConfig:
        """Like :meth:`feed_files`, but fall back to the dialect's separator and encoding where unset."""
        feed_config = self.feed_files(tenant, feed)
        default_encoding = self.csv.encoding if dialect == "csv" else "utf-8"
        return replace(
            feed_config,
            separator=feed_config.separator or self.csv.separator,
            encoding=feed_config.encoding or default_encoding,
        )

    def date_forms(self, feed: str) -> dict[str, str]:
        """Return a feed's non-default date formats, keyed by tenant."""
        date_formats = {
            tenant: self.feed_files(tenant, feed).date_form for tenant in self.landing
        }
        return {
            tenant: fmt
            for tenant, fmt in date_formats.items()
            if fmt != DEFAULT_DATE_FORMAT
        }

    def lookup_patterns(self, tenant: str, lookup: str) -> tuple[Sequence[str], bool]:
        """Return the glob patterns for a tenant's lookup, and whether the files are required.

        Pack rules are optional unless explicitly configured.
        """
        patterns = getattr(self.landing.get(tenant, TenantFileConfig()), lookup)
        if patterns is None:
            return [DEFAULT_LOOKUP_FILES[lookup]], lookup != "pack_rules"
        return [patterns] if isinstance(patterns, str) else patterns, True


DEFAULT_CONFIG = MartConfig()


def load_config(path: str) -> MartConfig:
    """Read a TOML file whose sections override the defaults."""
    with open(path, "rb") as file:
        return configure(**tomllib.load(file))


def configure(**overrides: Any) -> MartConfig:
    """Return the defaults with nested overrides, e.g. ``configure(quality={"strict": True})``."""
    landing = {
        tenant: _apply_overrides(TenantFileConfig(), settings)
        for tenant, settings in overrides.get("landing", {}).items()
    }
    return _apply_overrides(DEFAULT_CONFIG, overrides | {"landing": landing})


def _apply_overrides(current: Any, override: Any) -> Any:
    if is_dataclass(current):
        _validate_choices(
            "setting", override, [setting.name for setting in fields(current)]
        )
        return replace(
            current,
            **{
                name: _apply_overrides(getattr(current, name), value)
                for name, value in override.items()
            },
        )
    if isinstance(current, Mapping):
        return {**current, **override}
    if isinstance(current, Decimal):
        return Decimal(str(override))
    return tuple(override) if isinstance(current, tuple) else override
