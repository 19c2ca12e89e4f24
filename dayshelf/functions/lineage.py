"""Key hashing and audit log formatting."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, expr, ifnull, lit, replace
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

LOG_SEPARATOR = " | "


def hash_keys(key_cols: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the key columns.

    ``xxhash64`` skips nulls, so each key is preceded by a null flag: ('a', null) must differ from (null, 'a').
    """
    return expr(
        "xxhash64({})".format(", ".join(f"{key} IS NULL, {key}" for key in key_cols))
    )


def format_log_line(
    schema: StructType, issue: str, logged_at: datetime, tags: Mapping[str, object]
) -> Column:
    """Format a row as a single log line: ``time | issue | column=value, ..., tag=value``."""
    field_pairs = [
        concat(lit(f"{field.name}="), _format_log_value(field)) for field in schema
    ]
    tag_pairs = [lit(f"{name}={value}") for name, value in tags.items()]
    prefix = lit(f"{logged_at:%Y-%m-%d %H:%M:%S}{LOG_SEPARATOR}{issue}{LOG_SEPARATOR}")
    return concat(prefix, concat_ws(", ", *field_pairs, *tag_pairs))


def _format_log_value(field: StructField) -> Column:
    text = col(field.name).cast("string")
    if not isinstance(field.dataType, NumericType | BooleanType):
        for character, escaped in (
            ("\\", r"\\"),
            ("'", r"\'"),
            ("\n", r"\n"),
            ("\r", r"\r"),
        ):
            text = replace(text, lit(character), lit(escaped))
        text = concat(lit("'"), text, lit("'"))
    return ifnull(text, lit("None"))
