"""Tests for the nightly refresh: full, per-layer, per-tenant, resumed, incremental and per-day runs."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from dayshelf.plans.incremental import propagate_lookup_changes
from dayshelf.plans.progress import LayerNotReady
from dayshelf.sources.raw import LOOKUP_COLUMNS
from dayshelf.sources.staged import StagedTables
from dayshelf.storage.warehouse import Warehouse
from tests.support import (
    LOOKUPS,
    list_data_files,
    day,
    make_movement_document,
    make_sale_row,
    values,
)

TWO_TENANTS = {
    "csv_sales": [make_sale_row(1, 5), make_sale_row(3, 1)],
    "json_movements": [make_movement_document(1, (7, 2, 4))],
} | LOOKUPS


@dataclass(frozen=True)
class LookupOnlySource(StagedTables):
    def table(self, name):
        assert name in LOOKUP_COLUMNS, f"{name} must not be read"
        return super().table(name)


def list_warehouse_files(warehouse, path_component):
    return {
        file for file in list_data_files(warehouse.root) if path_component in file.parts
    }


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


def test_snapshot_excludes_files_arriving_during_refresh(spark, staged):
    snapshot = StagedTables(spark, staged(csv_sales=[make_sale_row(1, 1)])).snapshot()
    staged(csv_sales=[make_sale_row(2, 1, file="b")])
    assert values(snapshot.export_files(), "source_file") == values(
        snapshot.table("csv_sales"), "source_file"
    )
    assert snapshot.export_files().count() == 1
