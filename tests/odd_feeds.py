"""Generate random raw tables with frequent data quality issues of every kind. All data is synthetic."""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import (
    make_file_listing_row,
    make_mapping_rows,
    make_pack_rule,
    stage_tables,
)

CSV_TENANTS = ("1001", "1002", "0042")
JSON_TENANTS = ("1002", "1003")
FILES = ("2025-01-05_r00", "2025-01-05_R01", "2025-01-12 süd+1%", "2025-02-20_r00")

EDGE_CASE_KEYS = (
    None,
    "",
    " \t",
    "007",
    " 7　",
    "000",
    "a b",
    "A B",
    "-1",
    "+2",
    "٣",
    "0x7",
    "7'\\\n1",
    "9" * 25,
)
INVALID_DATES = ("30.02.2025", "2025-1-3", "01.01.0000", "x")
EDGE_CASE_DATES = (
    None,
    "",
    "1.1.0001",
    "31.12.2017",
    "2018-01-01",
    "2036-01-01",
    *INVALID_DATES,
)
INVALID_NUMBERS = ("1.234,5", "1e3", "NaN", "123456789", ",5")
EDGE_CASE_NUMBERS = (
    None,
    " ",
    "-2",
    "+1",
    "0",
    "0,00005",
    "-0.005",
    "99999999,99995",
    *INVALID_NUMBERS,
)
NAMES = (
    None,
    "",
    "Semmel",
    "semmel",
    " Käsetaler ",
    'Zopf; "groß"\n\\',
    "KĂ¤se",
    "🥐" * 255,
    "ß" * 256,
    "[neu] {x}",
)
ADDRESSES = (
    None,
    "",
    "Weg 1",
    "Weg 1\n01067",
    "Weg 1\r\n\r\n 1010 \r\nWien\r\nAT",
    "Weg 1\n01067\nDorf\nDE\nSN\nx",
)
INLINE_POSTCODE_ADDRESSES = (
    "Weg 1\n01067 Alt Dorf , DE",
    "123456 Weg, 1234 , 54321\tOrt",
)
TIMES_OF_DAY = (
    None,
    "06:45",
    " 18:30:15",
    "23:59:59",
    "24:00",
    "7:05",
    "12:60",
    "früh",
)
DEFAULT_HEADER = "Datum;Kunde;Artikel;VK-Menge;VK-Betrag"
HEADERS = (
    None,
    DEFAULT_HEADER,
    "Kasse;VK-Menge;Datum",
    "Kunde",
    "Datum;Datum",
    "a;b",
    ';"x;Artikel',
)


class FeedValueGenerator(Random):
    def mostly(self, common_values, edge_cases):
        return self.choice(edge_cases if self.random() < 0.12 else common_values)

    def key(self, max_key):
        return self.mostly(
            [str(number) for number in range(1, max_key + 1)], EDGE_CASE_KEYS
        )

    def date(self):
        day = date(2025, 2, 10) + timedelta(self.randrange(22))
        formatted_dates = (
            f"{day:%d.%m.%Y}",
            f" {day.day}.{day.month}.2025 99:99",
            f"{day}",
            f"{day}T06:30:00",
        )
        return self.mostly(formatted_dates, EDGE_CASE_DATES)

    def number(self):
        return self.mostly(
            ("1", "2", "2,0", "3.000", "5", "8", "0,675"), EDGE_CASE_NUMBERS
        )

    def maybe(self, value):
        return self.mostly([value], [None])

    def item(self):
        quantities = {
            name: self.number()
            for name in ("verkaufsmenge", "liefermenge", "kundenbestellmenge")
        }
        sale_times = {
            name: self.choice(TIMES_OF_DAY)
            for name in ("uhrzeiterstervk", "uhrzeitletztervk")
        }
        identifiers = {
            "artikelnummer": self.key(8),
            "liefernummer": self.choice((None, "1", "2")),
        }
        return self.maybe(quantities | sale_times | identifiers)

    def entry(self):
        items = [self.item() for _ in range(self.randrange(7))]
        history = self.maybe(items + items[:1])
        return self.maybe(
            {
                "datum": self.date(),
                "filialnummer": self.key(3),
                "artikelhistory": history,
            }
        )

    def line(self, feed):
        if feed == "sales":
            keys = {"datum": self.date(), "kunde": self.key(4), "artikel": self.key(8)}
            return keys | {"vk_menge": self.number(), "vk_betrag": self.number()}
        if feed == "deliveries":
            keys = {
                "datum": self.date(),
                "kunde_nummer": self.key(4),
                "artnr": self.key(8),
            }
            return keys | {
                "li_menge": self.number(),
                "lieferzeit": self.choice((None, "früh", "Früh", "05:00")),
            }
        if feed == "products":
            text_fields = {
                "artnr": self.key(7),
                "bezeichnung": self.choice(NAMES),
                "artikelgruppe": self.choice(NAMES[:4]),
            }
            return text_fields | {
                "preis": self.number(),
                "mindestbestellmenge": self.number(),
            }
        text_fields = {
            name: self.choice(NAMES)
            for name in ("filialname", "strasse", "ort", "land", "bundesland")
        }
        return text_fields | {"nummer": self.key(3), "plz": self.maybe("01067")}

    def record(self, feed):
        number = self.mostly([self.key(7)], (3, 4.5, True))
        fields = {
            "prices": {
                "ArtikelNummer": number,
                "ArtikelPreis": self.mostly([self.number()], (2, 1.5, 12345678.5)),
            },
            "products": {
                "ArtikelNummer": number,
                "ArtikelName": self.choice(NAMES),
                "Artikelgruppe": self.choice(NAMES[:4]),
                "BestellMindestEinheit": self.number(),
                "ArtikelHaltbarTage": self.number(),
            },
            "stores": {
                "FilialNummer": number,
                "FilialName": self.choice(NAMES),
                "FilialAnschrift": self.choice(ADDRESSES + INLINE_POSTCODE_ADDRESSES),
            },
        }[feed]
        return {name: value for name, value in fields.items() if self.random() > 0.05}

    def body(self, feed, wrapper):
        records = [
            self.mostly([self.record(feed)], (None, 5, "{}", []))
            for _ in range(self.randrange(10))
        ]
        envelopes = (
            {wrapper: records},
            {wrapper: self.record(feed)},
            {wrapper: {wrapper: records}},
            {wrapper: json.dumps(records)},
            {"z": {wrapper: records[:2]}, wrapper: [], "a": {wrapper: records[2:]}},
            [{wrapper: records[:3]}, 7, {"x": {wrapper: records[3:]}}],
        )
        text = json.dumps(
            self.choice(envelopes),
            ensure_ascii=self.random() < 0.5,
            indent=self.choice((None, 1)),
        )
        return self.mostly([text], (None, "", text[:-2], text + "]"))


def write_edge_case_feeds(data_dir, seed):
    """Stage all ten raw tables in ``data_dir`` with rows in random order, and return the directory path."""
    generator, tables = FeedValueGenerator(seed), {}
    for feed, size in (
        ("sales", 90),
        ("deliveries", 70),
        ("products", 10),
        ("stores", 4),
    ):
        tables[f"csv_{feed}"] = []
        for tenant in CSV_TENANTS:
            duplicate_pool = [generator.line(feed) for _ in range(size // 4)]
            for file in FILES:
                lines = [generator.line(feed) for _ in range(size)] + generator.choices(
                    duplicate_pool, k=size // 4
                )
                file_metadata = {"source_file": f"{tenant}/{feed}/{file}.csv"}
                tables[f"csv_{feed}"] += [
                    line | file_metadata | {"line_no": line_no}
                    for line_no, line in enumerate(lines, 1)
                ]
    tables["json_movements"] = [
        {
            "source_file": f"{tenant}/movements/{file}.json",
            "filiale": generator.maybe([generator.entry() for _ in range(size)]),
        }
        for tenant in JSON_TENANTS
        for file, size in zip(FILES, (40, 0, 40, 40), strict=True)
    ]
    tables["json_masters"] = [
        {
            "source_file": f"{tenant}/{feed}/{file}{part}.json",
            "feed": feed,
            "body": generator.body(feed, wrapper),
        }
        for tenant in JSON_TENANTS
        for feed, wrapper in (
            ("prices", "Verkaufspreise"),
            ("products", "Artikel"),
            ("stores", "Filialliste"),
        )
        for file in FILES
        for part in "abc"
    ]
    source_files = sorted(
        {row["source_file"] for rows in tables.values() for row in rows}
    )
    source_files += [
        f"1001/sales/empty{part}.{suffix}"
        for part in "abc"
        for suffix in ("csv", "CSV", "csv.tmp")
    ]
    tables["feed_files"] = [
        make_file_listing_row(
            source_file,
            generator.choice(HEADERS),
            datetime(2025, 1, 15) + timedelta(hours=generator.randrange(1400)),
        )
        for source_file in source_files
        if generator.random() > 0.1
    ]
    tables |= {"product_map": [], "store_map": [], "pack_rules": []}
    for tenant in ("1001", "1002", "1003"):
        for entity, base_id, max_key in (
            ("product", int(tenant) * 10**4, 7),
            ("store", int(f"{tenant}90000"), 3),
        ):
            pairs = [(number, base_id + number) for number in range(1, max_key + 1)]
            edge_case_ids = (
                None,
                12,
                base_id + 1,
                base_id + 2,
                base_id * 100,
                10020001,
            )
            pairs += [
                (
                    generator.choice((None, 0, -1, 2, 3, 4)),
                    generator.choice(edge_case_ids),
                )
                for _ in range(4)
            ]
            tables[f"{entity}_map"] += make_mapping_rows(
                entity, pairs + pairs[:1], tenant
            )
        factors = generator.choices((None, "0", "0.3333", "-1", "12"), k=5)
        tables["pack_rules"] += [
            make_pack_rule(generator.key(8), generator.key(8), factor, tenant)
            for factor in factors
        ]
    for name in ("product_map", "store_map", "pack_rules"):
        tables[name] = [
            row | {"line_no": line_no} for line_no, row in enumerate(tables[name], 1)
        ]
    return stage_tables(
        data_dir,
        **{name: generator.sample(rows, len(rows)) for name, rows in tables.items()},
    )
