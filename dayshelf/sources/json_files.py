"""Readers for JSON exports with one document per file. Document-level errors are reported in an extra row."""

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa

from dayshelf.config import FeedFileConfig, JsonDialect
from dayshelf.schemas import FILE_FAULTS


def read_movements(
    file: pa.NativeFile,
    dialect: JsonDialect,
    file_config: FeedFileConfig,
    entries_type: pa.DataType,
) -> Iterator[dict]:
    """Read a movement document as one row of the nested type ``entries_type``, with all leaf values as strings.

    Entries from multiple envelopes are concatenated, so their positions are unique within the file. A document
    yields no entries if it is invalid JSON or has another type where the schema expects a list or an object.
    """
    wrapper_key = dialect.wrappers["movements"]
    items_key = dialect.entries["items"]
    try:
        document = _parse_json(file.read().decode(file_config.codec))
        envelopes = _non_null_objects(
            document if isinstance(document, list) else [document], "the document"
        )
        entries = [
            entry
            for envelope in envelopes
            for entry in _as_list(envelope.get(wrapper_key), wrapper_key)
        ]
        store_days = _non_null_objects(entries, wrapper_key)
        items = [
            item
            for entry in store_days
            for item in _non_null_objects(
                _as_list(entry.get(items_key), items_key), items_key
            )
        ]
    except (ValueError, RecursionError) as error:
        yield {wrapper_key: [[None]], FILE_FAULTS: [[(None, str(error), "unreadable")]]}
        return
    try:
        entries_array = pa.array([entries], entries_type)
    except (pa.ArrowException, UnicodeError):
        entries_array = pa.array(
            [_coerce_to_strings(entries, entries_type)], entries_type
        )
    yield {wrapper_key: entries_array}

    present_fields = set().union(*envelopes, *store_days, *items)
    if missing_fields := sorted(
        {wrapper_key, *(dialect.required_in_movements() if items else ())}
        - present_fields
    ):
        yield {
            wrapper_key: [[None]],
            FILE_FAULTS: [[(name, None, "missing_field") for name in missing_fields]],
        }


def read_master(file: pa.NativeFile, file_config: FeedFileConfig) -> Iterator[dict]:
    """Read a master document into ``body`` as text (null for an empty file), since its envelope has no fixed schema."""
    body = file.read().decode(file_config.codec, "replace")
    yield {"body": [body or None]}
    try:
        _parse_json(body)
    except (ValueError, RecursionError) as error:
        yield {FILE_FAULTS: [[(None, str(error), "unreadable")]]}


def _parse_json(text: str) -> Any:
    """Parse JSON, keeping numbers as strings to avoid precision loss."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def _as_list(value: Any, name: str) -> list:
    if not isinstance(value, list | None):
        raise ValueError(f"{name} is not a list")
    return value or []


def _non_null_objects(values: list, name: str) -> list[dict]:
    """Return the non-null elements, raising ``ValueError`` if any of them is not an object."""
    if not set(map(type, values)) <= {dict, type(None)}:
        raise ValueError(f"{name} holds something other than objects")
    return [value for value in values if value is not None]


def _coerce_to_strings(value: Any, data_type: pa.DataType) -> Any:
    """Coerce leaf values to strings. Slow path for string fields holding booleans, nested values or invalid Unicode."""
    if value is None:
        return None
    if pa.types.is_list(data_type):
        return [_coerce_to_strings(element, data_type.value_type) for element in value]
    if pa.types.is_struct(data_type):
        return {
            field.name: _coerce_to_strings(value.get(field.name), field.type)
            for field in data_type
        }
    text = (
        value
        if isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )
    return text.encode(errors="replace")
