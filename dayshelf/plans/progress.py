"""Progress tracking through a state file in the warehouse that lists the pending tenants for each step.

Per-table commit markers are not enough: after an interruption, tables that the run had not yet reached
still have the markers from the previous run.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from dayshelf.storage import files, tables
from dayshelf.storage.warehouse import Warehouse

LAYER_TABLES = {"bronze": tables.MERGED, "silver": tables.SILVER, "gold": tables.GOLD}
LAYERS = tuple(LAYER_TABLES)
# Appending a load to bronze is a separate step: if it is interrupted, either a retry or a rebuild repairs bronze.
INCREMENTAL_LOAD_STEP = "added load"
# Bronze loads that silver has not processed yet, each stored as "tenant/number".
NEW_LOADS_KEY = "new loads"
ALL_TENANTS = "*"

_PROGRESS_FILE = "progress.json"


class LayerNotReady(Exception):
    """Raised when a required layer is missing or partially written."""


def has_started(warehouse: Warehouse) -> bool:
    """Return whether any refresh has started in this warehouse."""
    return files.exists(warehouse.spark, warehouse.path(_PROGRESS_FILE))


def get_pending_steps(warehouse: Warehouse) -> dict[str, set[str]]:
    """Map each step to the tenants for which it was started or invalidated and has not completed since."""
    if text := files.read_text_file(warehouse.spark, warehouse.path(_PROGRESS_FILE)):
        return {NEW_LOADS_KEY: set()} | {
            step: set(tenants) for step, tenants in json.loads(text).items()
        }
    is_truncated = has_started(warehouse)
    return {NEW_LOADS_KEY: set()} | {
        step: {ALL_TENANTS} if is_truncated else set()
        for step in (INCREMENTAL_LOAD_STEP, *LAYERS)
    }


def get_unfinished_tenants(warehouse: Warehouse, layer: str) -> set[str]:
    """Return the tenants for which a layer is missing, partially written or older than its upstream layer."""
    if not all(map(warehouse.is_complete, LAYER_TABLES[layer])):
        return {ALL_TENANTS}
    pending = get_pending_steps(warehouse)
    return {tenant for step in _steps_completed_by(layer) for tenant in pending[step]}


def require_finished(warehouse: Warehouse, layers: Sequence[str]) -> None:
    """Raise :class:`LayerNotReady` if one of the layers is unfinished for any of the warehouse's tenants."""
    scope = _tenant_scope(warehouse)
    for layer in layers:
        unfinished = get_unfinished_tenants(warehouse, layer)
        if unfinished and (unfinished & scope or ALL_TENANTS in unfinished | scope):
            raise LayerNotReady(
                f"{layer} in {warehouse.root} is unfinished for tenants {sorted(unfinished)}"
            )


def get_first_unprocessed_loads(warehouse: Warehouse) -> dict[str, int]:
    """Return the first load number not yet processed by silver, for each tenant that has one."""
    parsed_loads = (
        load_id.rpartition("/")
        for load_id in get_pending_steps(warehouse)[NEW_LOADS_KEY]
    )
    return dict(
        sorted(
            ((tenant, int(load_no)) for tenant, _, load_no in parsed_loads),
            reverse=True,
        )
    )


@contextmanager
def building(warehouse: Warehouse, layer: str) -> Iterator[None]:
    """Mark a layer and its downstream layers as pending for the warehouse's tenants; mark it complete on success."""
    scope = _tenant_scope(warehouse)
    layer_index = LAYERS.index(layer)
    require_finished(warehouse, LAYERS[:layer_index])
    pending = get_pending_steps(warehouse)
    pending |= {step: pending[step] | scope for step in LAYERS[layer_index:]}
    _save_progress(warehouse, pending)
    yield
    pending |= {
        step: set() if ALL_TENANTS in scope else pending[step] - scope
        for step in _steps_completed_by(layer)
    }
    if layer == "silver":
        pending[NEW_LOADS_KEY] = {
            load_id
            for load_id in pending[NEW_LOADS_KEY]
            if not scope & {ALL_TENANTS, load_id.rpartition("/")[0]}
        }
    _save_progress(warehouse, pending)


@contextmanager
def adding_load(warehouse: Warehouse, numbers: Mapping[str, int]) -> Iterator[None]:
    """Mark a load as pending for the given tenants and as unprocessed by silver, which stays valid but lags bronze."""
    pending = get_pending_steps(warehouse)
    pending[NEW_LOADS_KEY] |= {
        f"{tenant}/{load_no}" for tenant, load_no in numbers.items()
    }
    _save_progress(
        warehouse,
        pending
        | {INCREMENTAL_LOAD_STEP: pending[INCREMENTAL_LOAD_STEP] | set(numbers)},
    )
    yield
    _save_progress(
        warehouse,
        pending
        | {INCREMENTAL_LOAD_STEP: pending[INCREMENTAL_LOAD_STEP] - set(numbers)},
    )


def _steps_completed_by(step: str) -> tuple[str, ...]:
    return (step, INCREMENTAL_LOAD_STEP) if step == "bronze" else (step,)


def _tenant_scope(warehouse: Warehouse) -> set[str]:
    return {ALL_TENANTS} if warehouse.tenants is None else set(warehouse.tenants)


def _save_progress(warehouse: Warehouse, pending: dict[str, set[str]]) -> None:
    text = json.dumps({step: sorted(tenants) for step, tenants in pending.items()})
    files.write_text_file(warehouse.spark, warehouse.path(_PROGRESS_FILE), text)
