"""Tests for reading and ingesting export files from the landing zone."""

import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from dayshelf.config import configure
from dayshelf.operators.documents import extract_entry_contents
from dayshelf.plans.incremental import refresh_incrementally
from dayshelf.plans.run import Run
from dayshelf.sources import csv_files
from dayshelf.sources.landing import LandingFolders
from dayshelf.storage import tables
from dayshelf.storage.warehouse import Warehouse
from dayshelf.streaming.ingest import ingest, summarize_sales_by_file
from tests.support import list_data_files, day, values

SALES_HEADER = "Datum;Kunde;Artikel;VK-Menge;VK-Betrag\n"


@pytest.fixture
def root(tmp_path):
    landing_dir = tmp_path / "landing [1] 100%"
    landing_dir.mkdir()
    return landing_dir


def write_landing_file(root, name, text, encoding="cp1250"):
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_bytes(text.encode(encoding))


def write_landing_lookup(root, name, **columns):
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), root / name)


def write_id_mappings(root, *tenants):
    for tenant in tenants:
        write_landing_lookup(
            root,
            f"{tenant}/mappings/product.parquet",
            id_product=[tenant * 10**4],
            number_product=[7],
        )
        write_landing_lookup(
            root,
            f"{tenant}/mappings/store.parquet",
            id_store=[tenant * 10**5],
            number_store=[2],
        )


def make_store_day(day_num, history):
    return {
        "Datum": f"{day_num}.1.2025",
        "FilialNummer": "2",
        "ArtikelHistory": history,
    }


def test_csv_reader_preserves_values_and_adds_lineage(spark, root):
    header = "ArtNr;Bezeichnung;Artikelgruppe;Preis;Mindestbestellmenge\n"
    write_landing_file(
        root,
        "1001/products/süd +1%.csv",
        header + '007; Kůrbis ;"a;""b""\n\nc\\";C:\\;""\n;;;;\n#1;x\n',
    )
    write_landing_file(root, "1001/products/old.csv.bak", header + "9;;;;\n")
    rows = (
        LandingFolders(spark, str(root))
        .table("csv_products")
        .orderBy("line_no")
        .collect()
    )
    assert rows == [
        (
            "1001/products/süd +1%.csv",
            1,
            "1001",
            "007",
            " Kůrbis ",
            'a;"b"\n\nc\\',
            "C:\\",
            None,
        ),
        ("1001/products/süd +1%.csv", 2, "1001", None, None, None, None, None),
        ("1001/products/süd +1%.csv", 3, "1001", "#1", "x", None, None, None),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, root, monkeypatch):
    write_landing_file(
        root,
        "1001/sales/a.csv",
        SALES_HEADER + "".join(f"d;k;a;{number};b\n" for number in range(1, 8)),
    )
    write_landing_file(
        root,
        "1001/sales/b.csv",
        "Kasse;VK-Menge;datum;Artikel\r\nx;1;x;a\r\nKasse;VK-Menge;datum;Artikel",
    )
    write_landing_file(root, "1002/sales/header_only.csv", SALES_HEADER)
    write_landing_file(root, "1002/sales/zero_bytes.csv", "")
    monkeypatch.setattr(csv_files, "LINES_PER_PORTION", 3)
    rows = values(
        LandingFolders(spark, str(root)).table("csv_sales"),
        "datum",
        "line_no",
        "vk_menge",
        "artikel",
    )
    assert rows[:2] == [(None, 1, "1", "a"), (None, 2, "VK-Menge", "Artikel")]
    assert rows[2:] == [("d", number, str(number), "a") for number in range(1, 8)]


def test_reads_wide_csv_with_custom_separator_and_encoding(spark, root):
    write_landing_file(
        root,
        "1001/stores/a.csv",
        "x," * 40 + "Straße\n" + "," * 40 + "Weg;1 🥐\n",
        "utf-8",
    )
    dialect = {"separator": ",", "encoding": "utf-8"}
    stores_df = LandingFolders(spark, str(root), configure(csv=dialect)).table(
        "csv_stores"
    )
    assert values(stores_df, "strasse") == ["Weg;1 🥐"]


def test_json_documents_are_read_with_declared_schema(spark, root):
    items = [{"ArtikelNummer": "007"}, None, {"ArtikelNummer": 8, "Neu": {}}]
    entries = [
        {"Datum": "a", "ArtikelHistory": items},
        None,
        {"FilialNummer": "ä", "ArtikelHistory": []},
        {},
    ]
    write_landing_file(
        root,
        "1003/movements/a.json",
        json.dumps({"Filiale": entries}, indent=1, ensure_ascii=False),
        "utf-8",
    )
    write_landing_file(
        root, "1003/movements/a.json.tmp", json.dumps({"Filiale": entries})
    )
    write_landing_file(root, "1003/prices/a.json", "{\n}")
    write_landing_file(root, "1003/stores/a.json", "")
    source = LandingFolders(spark, str(root))
    contents_df = extract_entry_contents(
        source.table("json_movements"), source.config.json
    )
    assert values(
        contents_df, "entry_no", "datum", "filialnummer", "product_numbers"
    ) == [
        (1, "a", None, ["007", None, "8"]),
        (3, None, "ä", []),
        (4, None, None, None),
    ]
    assert values(source.table("json_masters"), "feed", "body") == [
        ("prices", "{\n}"),
        ("stores", None),
    ]


def test_json_ingest_preserves_numeric_precision(spark, root, out_dir):
    item = {"LieferNummer": "🥐" * 9000, "Verkaufsmenge": 12345678.5}
    document = json.dumps({"Filiale": [{"ArtikelHistory": [item]}]}, ensure_ascii=False)
    write_landing_file(root, "1003/movements/a.json", document, "utf-8")
    write_landing_file(
        root,
        "1003/prices/a.json",
        json.dumps({"Verkaufspreise": [{"ArtikelPreis": 0.0001}]}, indent=1),
    )
    run = Run(Warehouse(spark, out_dir))
    source = LandingFolders(spark, str(root))
    for table in ("json_movements", "json_masters"):
        ingest(run, source, table)
    assert values(run.warehouse.read(tables.SALES_ALL), "sales_qty") == [12345678.5]
    assert values(run.warehouse.read(tables.FEEDS["prices"]), "price") == [
        Decimal("0.0001")
    ]


def test_lookup_rows_include_source_file_and_line_number(spark, root):
    write_id_mappings(root, 1001)
    rules = {
        "number_product_delivery": [29, 30],
        "number_product_sales": ["7", None],
        "factor": [1.5, 12.0],
    }
    write_landing_lookup(root, "1001/mappings/packs.parquet", **rules)
    lookup_df = LandingFolders(spark, str(root)).lookup_rows()
    assert values(
        lookup_df,
        "source_file",
        "line_no",
        "tenant",
        "id_store",
        "number_product_delivery",
        "factor",
    ) == [
        ("1001/mappings/packs.parquet", 1, "1001", None, "29", 1.5),
        ("1001/mappings/packs.parquet", 2, "1001", None, "30", 12),
        ("1001/mappings/product.parquet", 1, "1001", None, None, None),
        ("1001/mappings/store.parquet", 1, "1001", 100100000, None, None),
    ]


def test_only_configured_tenants_are_read_in_their_dialect(spark, root):
    for tenant in ("1001", "1002", "1003"):
        write_landing_file(root, f"{tenant}/sales/a.csv", SALES_HEADER + "d;k;a;1;b\n")
    source = LandingFolders(
        spark, str(root), configure(tenants={"1001": "csv", "1003": "json"})
    )
    assert values(source.table("csv_sales"), "tenant") == ["1001"]
    assert source.only_tenants(["1003"]).table("csv_sales").isEmpty()


def test_snapshot_ignores_files_added_later(spark, root):
    write_landing_file(root, "1001/sales/a [1].csv", SALES_HEADER + "d;k;a;1;b\n")
    snapshot = LandingFolders(spark, str(root)).snapshot()
    write_landing_file(root, "1001/sales/b.csv", SALES_HEADER + "d;k;a;1;b\n")
    for df in (snapshot.table("csv_sales"), snapshot.listing("sales")):
        assert values(df, "source_file") == ["1001/sales/a [1].csv"]


def test_missing_root_raises_file_not_found(spark, root):
    with pytest.raises(FileNotFoundError):
        LandingFolders(spark, str(root / "nowhere"))


def test_ingest_processes_each_file_once_regardless_of_name_order(spark, root, out_dir):
    warehouse = Warehouse(spark, out_dir)

    def run_ingest():
        ingest(
            Run(warehouse),
            LandingFolders(spark, str(root)),
            "csv_sales",
            files_per_batch=1,
        )
        return warehouse.read(tables.FEEDS["sales"])

    assert run_ingest().isEmpty()
    write_landing_file(
        root,
        "1001/sales/2.csv",
        SALES_HEADER + "1.1.2025;2;7;5;\n1.1.2025;2;7;5;\n1.1.2025;2;7;viel;\n",
    )
    write_landing_file(root, "1001/sales/3.csv.tmp", SALES_HEADER + "1.1.2025;2;7;5;\n")
    run_ingest()
    write_landing_file(root, "1001/sales/1.csv", "VK-Menge\n3\n")
    write_landing_file(root, "1002/sales/1.csv", "VK-Menge\n4\n")
    run_ingest()
    ingested_df = run_ingest()
    assert values(
        summarize_sales_by_file(warehouse),
        "_source_file",
        "run_no",
        "sales_qty",
        "last_date",
    ) == [
        ("1001/sales/1.csv", 3, 3, None),
        ("1001/sales/2.csv", 2, 10, day(1)),
        ("1002/sales/1.csv", 3, 4, None),
    ]
    assert values(ingested_df.filter("quarantined"), "line_no") == [0, 0, 3]
    write_id_mappings(root, 1001, 1002)
    assert refresh_incrementally(Run(warehouse), LandingFolders(spark, str(root))) == [
        "1001",
        "1002",
    ]
    assert values(warehouse.read(tables.FACT), "sales_qty") == [5]


def test_ingest_avoids_writing_one_file_per_task_and_tenant(spark, root, out_dir):
    num_tasks = spark.sparkContext.defaultParallelism
    tenants = range(1001, 1013)
    for tenant in tenants:
        for file_index in range(num_tasks):
            write_landing_file(
                root,
                f"{tenant}/sales/{file_index}.csv",
                SALES_HEADER + "1.1.2025;2;7;1;1\n",
            )
    config = configure(raw_layout="landing")
    warehouse = Warehouse(spark, out_dir)
    ingest(
        Run(warehouse, config), LandingFolders(spark, str(root), config), "csv_sales"
    )
    assert values(summarize_sales_by_file(warehouse), "row_count") == [
        1
    ] * num_tasks * len(tenants)
    assert len(
        list_data_files(warehouse.path(tables.FEEDS["sales"]))
    ) < num_tasks + len(tenants)
