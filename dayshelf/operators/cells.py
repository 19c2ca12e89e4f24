"""Parse raw text cells into typed columns and quarantine invalid rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from dayshelf.columns import TENANT_COL
from dayshelf.functions.parsing import parse_clock, parse_date, parse_number
from dayshelf.functions.sql_text import literal, quoted
from dayshelf.functions.text import NON_SPACE, canonical_key, strip_to_null
from dayshelf.operators.frames import with_columns_evaluated_once
from dayshelf.schemas import FILE_FAULTS, FILE_FINDINGS, QUARANTINE


@dataclass(frozen=True)
class CellType:
    """Parsing and validation rules for a text cell.

    ``value`` and the conditions in ``faults`` are SQL templates over ``{raw}`` and ``{parsed}``. A row is
    quarantined when one of its cells meets a condition, with the fault's name recorded as the reason.
    """

    parse: Callable[[str], Column] | None = None
    value: str = "{parsed}"
    faults: tuple[tuple[str, str], ...] = ()


_PARSE_FAILED_CONDITION = "{parsed} IS NULL AND {raw} RLIKE r'{non_space}'"
_BAD_DATE = ("bad_date", _PARSE_FAILED_CONDITION)
_BAD_NUMBER = ("bad_number", _PARSE_FAILED_CONDITION)
_NOT_INTEGER = ("not_whole", "{parsed} != int({parsed})")
_FILE_ERROR_CONDITION = "reason IN ('unreadable', 'missing_field')"

TEXT = CellType(value="{raw}")
TEXT_OR_EMPTY = CellType(value="ifnull({raw}, '')")
STRIPPED = CellType(strip_to_null)
KEY = CellType(canonical_key)
DATE = CellType(parse_date, faults=(_BAD_DATE,))
NUMBER = CellType(parse_number, faults=(_BAD_NUMBER,))
NUMBER_OR_ZERO = CellType(parse_number, "ifnull({parsed}, 0)", (_BAD_NUMBER,))
INTEGER_OR_ZERO = CellType(
    parse_number, "int(ifnull({parsed}, 0))", (_BAD_NUMBER, _NOT_INTEGER)
)
LENIENT_NUMBER = CellType(parse_number)
LENIENT_TIME = CellType(parse_clock)

CellSchema = Mapping[str, tuple[str, CellType]]
"""Maps each output column to its raw source column and cell type."""


def tenant_date_type(tenant_formats: Mapping[str, str]) -> CellType:
    """Return a :data:`DATE` cell type with per-tenant date format overrides."""

    def parse(column: str) -> Column:
        parsed = parse_date(column)
        for date_format in sorted(set(tenant_formats.values())):
            tenants = [
                tenant
                for tenant, tenant_format in tenant_formats.items()
                if tenant_format == date_format
            ]
            parsed = when(
                col("tenant").isin(tenants), parse_date(column, date_format)
            ).otherwise(parsed)
        return parsed

    return replace(DATE, parse=parse)


def parse_cells(raw_df: DataFrame, schema: CellSchema) -> DataFrame:
    """Add a ``parsed_`` column for each cell that is present in ``raw_df`` and not yet parsed.

    Call this before exploding nested rows to parse parent cells once rather than once per child.
    """
    columns = raw_df.columns
    parsed_columns = {
        f"parsed_{name}": cell_type.parse(quoted(source))
        for name, (source, cell_type) in schema.items()
        if cell_type.parse and source in columns and f"parsed_{name}" not in columns
    }
    return with_columns_evaluated_once(raw_df, parsed_columns)


def cast_cells(
    raw_df: DataFrame, schema: CellSchema, position_cols: Sequence[str]
) -> DataFrame:
    """Cast raw cells to their types, keeping each row's tenant, source file and position in that file.

    No rows are dropped. Rows with invalid cells are flagged as ``quarantined`` and list them in ``bad_cells``,
    so a single pass over a feed yields both valid and quarantined rows. Rows that report
    file-level errors are also quarantined, at position 0.
    """
    value_exprs = []
    conditions = ["false"]
    error_exprs = ["array()"]
    for name, (source, cell_type) in schema.items():
        template_args = {
            "raw": quoted(source),
            "parsed": f"parsed_{name}",
            "non_space": NON_SPACE,
        }
        value_exprs.append(f"{cell_type.value.format(**template_args)} AS {name}")
        for reason, condition in cell_type.faults:
            conditions.append(condition.format(**template_args))
            error = f"struct({literal(source)}, {quoted(source)}, '{reason}')"
            error_exprs.append(
                f"CAST(IF({conditions[-1]}, array({error}), array()) AS {QUARANTINE['bad_cells']})"
            )
    quarantined = f"ifnull({' OR '.join(conditions)}, false)"
    bad_cells = f"CAST(IF({quarantined}, concat({', '.join(error_exprs)}), NULL) AS {QUARANTINE['bad_cells']})"
    if FILE_FAULTS in raw_df.columns:
        position_cols = [
            f"IF({FILE_FAULTS} IS NULL, {name}, 0) AS {name}" for name in position_cols
        ]
        quarantined = f"{FILE_FAULTS} IS NOT NULL OR {quarantined}"
        bad_cells = f"ifnull({FILE_FAULTS}, {bad_cells})"
    return parse_cells(raw_df, schema).selectExpr(
        *value_exprs,
        f"tenant AS {TENANT_COL}",
        "source_file AS _source_file",
        *position_cols,
        f"{bad_cells} AS bad_cells",
        f"{quarantined} AS quarantined",
    )


def filter_valid_rows(typed_df: DataFrame) -> DataFrame:
    """Filter out quarantined rows and drop the quarantine columns."""
    return typed_df.filter("NOT quarantined").drop(*QUARANTINE)


def row_position_exprs(typed_df: DataFrame) -> list[str]:
    """Return SQL expressions for ``record_no`` and ``item_no``, which locate a row of any feed in its source file."""
    columns = typed_df.columns
    record_col = next(
        name for name in ("line_no", "record_no", "entry_no") if name in columns
    )
    return [
        f"{record_col} AS record_no",
        "item_no" if "item_no" in columns else "0L AS item_no",
    ]


def get_parse_errors(typed_df: DataFrame, feed: str) -> DataFrame:
    """Return one row per invalid cell, with its location, raw value and error reason."""
    return _explode_errors(typed_df, feed).filter(f"NOT {_FILE_ERROR_CONDITION}")


def get_file_errors(typed_df: DataFrame, feed: str) -> DataFrame:
    """Return one row per file-level error: an ``unreadable`` file or a ``missing_field``."""
    file_errors = _explode_errors(typed_df, feed).filter(_FILE_ERROR_CONDITION)
    return file_errors.withColumnRenamed("raw_value", "detail").select(*FILE_FINDINGS)


def _explode_errors(typed_df: DataFrame, feed: str) -> DataFrame:
    return typed_df.filter("quarantined").selectExpr(
        f"'{feed}' AS feed",
        TENANT_COL,
        "_source_file",
        *row_position_exprs(typed_df),
        "inline(bad_cells)",
    )
