"""Extract records from JSON documents whose envelope structure varies between exports.

Envelopes are unwrapped with ``from_json``, which returns nested values as strings. On its own this is
lossy in two ways: a JSON-encoded string is indistinguishable from the object it encodes, and numbers are
round-tripped through a double (``12345678.5`` becomes ``1.23456785E7``). To avoid this, scalars are first
rewritten as marked strings: ``"abc"`` becomes ``"=abc"`` and ``1.50`` becomes ``"1.50="``. After that, only
objects start with ``{``, only arrays start with ``[``, and numbers keep their original digits. Records stay
marked; read them with :func:`extract_record_values`, :func:`unmark_value` and :func:`get_field_names`.

Public functions take column names. Private helpers take and return SQL expression strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dayshelf.functions.sql_text import to_ddl, let, literal

# Accept standard JSON only. Lift the string length limit, since one string may encode an entire array of records.
_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '2147483647')"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SCALAR = literal(rf'"({_STRING_CONTENT})"?|({_NUMBER})(?!\s*+:)')
_MARKED_SCALAR = literal(rf'"({_NUMBER})="|(")=({_STRING_CONTENT}")')


def unwrap_records(
    json_col: str, wrapper_key: str, id_fields: Sequence[str] = ()
) -> Column:
    """Extract a document's records in their original order. Invalid JSON yields an empty array.

    The document is one envelope or an array of envelopes. The value under ``wrapper_key`` is an array of
    records, a single record, or either of these as a JSON-encoded string. A single object missing any of
    the ``id_fields`` is treated as a nested wrapper rather than a record. If this yields no records,
    each field of the envelope is searched for ``{wrapper_key: [...]}``.
    """
    marked_names = (literal(f"={name}") for name in id_fields)
    is_record = " AND ".join(
        f"array_contains(json_object_keys(content), {name})" for name in marked_names
    )
    direct_records = let(
        f"IF(NOT ({is_record or 'true'}), {_extract_objects(_extract_field('content', wrapper_key))}, {_extract_objects(_as_json_array('content'))})",
        wrapped=_extract_field("envelope", wrapper_key),
        content=f"IF(startswith(wrapped, '='), {_parse_and_mark_json('substr(wrapped, 2)')}, wrapped)",
    )
    nested_records = f"flatten(transform({_extract_object_values('envelope')}, field -> {_extract_objects(_extract_field('field', wrapper_key))}))"
    records = let(
        f"IF(size(direct) > 0, direct, {nested_records})", direct=direct_records
    )
    return expr(
        let(
            f"flatten(transform({_extract_objects(_as_json_array('root'))}, envelope -> {records}))",
            root=_parse_and_mark_json(json_col),
        )
    )


def extract_record_values(record_col: str, field_names: Sequence[str]) -> Column:
    """Return a struct of the given fields' marked values, null where missing. Duplicate keys use the last value."""
    return expr(
        f"CAST({_extract_fields(record_col, field_names)} AS struct<{to_ddl(dict.fromkeys(field_names, 'string'))}>)"
    )


def unmark_value(value_col: str) -> Column:
    """Strip the markers from a value, returning strings unquoted and all other types as JSON text."""
    return expr(f"""CASE WHEN startswith({value_col}, '=') THEN substr({value_col}, 2)
                 WHEN endswith({value_col}, '=') THEN substring_index({value_col}, '=', 1)
                 ELSE regexp_replace({value_col}, {_MARKED_SCALAR}, '$1$2$3') END""")


def get_field_names(record_col: str) -> Column:
    """Return the distinct field names of a record, sorted in byte order."""
    return expr(
        f"transform(sort_array(array_distinct(json_object_keys({record_col}))), name -> substr(name, 2))"
    )


def _from_json(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, {literal(schema)}, {_JSON_OPTIONS})"


def _parse_and_mark_json(json_expr: str) -> str:
    """Mark the scalars in a JSON string. The result is null unless the input is exactly one valid JSON value."""
    # ``from_json`` ignores anything after the first value. Marked JSON contains no unquoted numbers,
    # so the sentinel 0 is the second element only if exactly one value precedes it.
    with_sentinel = (
        f"""'[' || regexp_replace({json_expr}, {_SCALAR}, '"$2=$1"') || ',0]'"""
    )
    return let(
        "IF(get(parts, 1) = '0', parts[0], NULL)",
        parts=_from_json(with_sentinel, "array<string>"),
    )


def _as_json_array(json_expr: str) -> str:
    return f"IF(startswith({json_expr}, '{{'), '[' || {json_expr} || ']', {json_expr})"


def _extract_objects(json_expr: str) -> str:
    """Extract the objects from a JSON array. Any other input yields an empty array."""
    elements = _from_json(json_expr, "array<string>")
    return f"filter(ifnull({elements}, array()), element -> startswith(element, '{{'))"


def _extract_fields(json_expr: str, field_names: Sequence[str]) -> str:
    return _from_json(json_expr, to_ddl({f"={name}": "string" for name in field_names}))


def _extract_field(json_expr: str, field_name: str) -> str:
    return f"{_extract_fields(json_expr, [field_name])}[{literal('=' + field_name)}]"


def _extract_object_values(json_expr: str) -> str:
    """Extract an object's values in document order. A duplicate key keeps its first position and its last value.

    A single sort groups duplicate keys, which avoids quadratic time in the number of fields.
    """
    first_occurrences = "filter(sorted, (member, at) -> member.name IS DISTINCT FROM get(sorted, at - 1).name)"
    last_occurrences = "filter(sorted, (member, at) -> member.name IS DISTINCT FROM get(sorted, at + 1).name)"
    index_pairs = f"sort_array(zip_with({first_occurrences}, {last_occurrences}, (head, tail) -> array(head.place, tail.place)))"
    return let(
        f"transform({index_pairs}, pair -> contents[pair[1]])",
        members=_from_json(json_expr, "map<string,string>"),
        sorted="sort_array(transform(map_keys(members), (key, index) -> struct(key AS name, index AS place)))",
        contents="map_values(members)",
    )
