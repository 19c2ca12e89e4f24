"""Tests for the warehouse, scratch space and configuration."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from dayshelf.cli import main
from dayshelf.config import DEFAULT_CONFIG, configure, load_config
from dayshelf.queries.catalog import all_queries
from dayshelf.storage.scratch import ScratchSpace, get_scratch_root
from dayshelf.storage.tables import Table
from dayshelf.storage.warehouse import Warehouse
from tests.support import list_data_files, session_settings, values

NOTES = Table("test", "notes", {"_customer_id": "string", "version": "int"})


def create_notes_df(spark, version, *tenants):
    return spark.sql(
        f"SELECT explode(:tenants) AS _customer_id, {version} AS version",
        {"tenants": list(tenants)},
    )


def test_scoped_overwrite_clears_selected_tenants_without_new_rows(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.overwrite(
        NOTES, create_notes_df(spark, 1, "0042", "42", "a/b=[c] %", "", "gone", "kept")
    )
    scoped_warehouse = warehouse.only_tenants(["0042", "a/b=[c] %", "", "gone", "new"])
    assert values(
        scoped_warehouse.overwrite(
            NOTES, create_notes_df(spark, 2, "0042", "new", "kept")
        ),
        "_customer_id",
    ) == ["0042", "new"]
    assert values(warehouse.read(NOTES), *NOTES.columns) == [
        ("0042", 2),
        ("42", 1),
        ("kept", 1),
        ("new", 2),
    ]


def test_full_overwrite_ignores_session_partition_overwrite_mode(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.overwrite(NOTES, create_notes_df(spark, 1, "1001", "1002"))
        assert values(
            warehouse.overwrite(NOTES, create_notes_df(spark, 2, "1001")), "version"
        ) == [2]


@pytest.mark.parametrize("partitions", [2, 1000])
def test_rows_are_repartitioned_by_tenant_before_writing(spark, out_dir, partitions):
    df = spark.range(0, 1000, numPartitions=20).selectExpr(
        "string(id % 3) AS _customer_id"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        Warehouse(spark, out_dir).overwrite(NOTES, df)
    assert len(list_data_files(out_dir)) == 3


def test_scratch_tables_use_shared_root_and_are_deleted_on_exit(spark):
    scratch_root = Path(urlsplit(get_scratch_root(spark)).path)
    with ScratchSpace(spark) as scratch:
        data_file = Path(urlsplit(scratch.store(spark.range(3)).inputFiles()[0]).path)
        assert data_file.exists() and scratch_root in data_file.parents
    assert not data_file.exists() and scratch_root.exists()


def test_example_config_matches_defaults():
    example_config = load_config(Path(__file__).parents[1] / "conf" / "mart.toml")
    assert example_config == configure(
        tenants=example_config.tenants, raw_layout="landing"
    )
    assert example_config.csv.sales == DEFAULT_CONFIG.csv.sales


@pytest.mark.parametrize(
    "mistake",
    [
        {"qualty": {}},
        {"tenants": {"1001": "xml"}},
        {"raw_layout": "x"},
        {"quality": {"movement_rules": ["no_dat"]}},
        {"landing": {"1001": {"sale": {}}}},
        {"landing": {"1001": {"sales": {"date_form": "d/d/y"}}}},
    ],
)
def test_invalid_config_is_rejected(mistake):
    with pytest.raises(ValueError, match="unknown"):
        configure(**mistake)


def test_cli_lists_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
