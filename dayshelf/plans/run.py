"""Context shared by the steps of a job run."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.sql import DataFrame

from dayshelf.config import DEFAULT_CONFIG, MartConfig
from dayshelf.operators.quality import fail_if_any
from dayshelf.session import run_in_parallel
from dayshelf.storage.tables import Table
from dayshelf.storage.warehouse import Warehouse


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """The context of a run: its target warehouse, its configuration and the timestamp applied to all rows."""

    warehouse: Warehouse
    config: MartConfig = DEFAULT_CONFIG
    time: datetime = field(default_factory=utc_now)

    def only_tenants(self, tenants: Iterable[str] | None) -> Self:
        """Return a copy of this run scoped to the given tenants, or to all tenants if None."""
        return replace(self, warehouse=self.warehouse.only_tenants(tenants))

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps in parallel and return their results."""
        return run_in_parallel(self.warehouse.spark, *steps)

    def report(self, log_table: Table, violations: DataFrame) -> DataFrame:
        """Write a check's violations to a log table and return them. In strict mode, raise after logging any."""
        logged_df = self.warehouse.overwrite(log_table, violations)
        self.fail_if_strict(logged_df, f"see {self.warehouse.path(log_table)}")
        return logged_df

    def fail_if_strict(self, violations: DataFrame, message: str) -> None:
        """In strict mode, raise if there are any violations."""
        if self.config.quality.strict:
            fail_if_any(violations, message)

    def checked(self, check: Callable[[], Any], step: Callable[[], Any]) -> Any:
        """Run a step and its quality check, and return the step's result.

        In strict mode, the check runs first so that a violation prevents the write. Otherwise both run in parallel.
        """
        if self.config.quality.strict:
            check()
            return step()
        return self.together(check, step)[1]
