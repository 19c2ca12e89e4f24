"""Render the SQL files in the query packages into statements that DuckDB can run on the raw tables.

Each file is a simple reference query, using default settings, that the tests compare the Spark job
against. A ``-- uses: a, b`` line makes other files' results available as CTEs, and calls such as
``$key(column)`` expand to the cell macros below.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_WHITESPACE_CHARS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_TIME_PATTERN = r"([ T]\d\d:\d\d(:\d\d)?)?"

# ``#`` is the column placeholder. Macros expand in order, so each may only use those defined after it.
_CELL_MACROS = {
    "bad_date": "(NOT $blank(#) AND $date(#) IS NULL)",
    "bad_number": "(NOT $blank(#) AND $number(#) IS NULL)",
    "key": r"nullif(regexp_replace($strip(#), '^0+(\d+)$', '\1'), '')",
    "date": rf"""CASE
        WHEN regexp_matches($strip(#), '^(\d+\.\d+\.)?0000') THEN NULL
        WHEN regexp_full_match($strip(#), '\d{{4}}-\d\d-\d\d{_TIME_PATTERN}')
            THEN try_strptime(left($strip(#), 10), '%Y-%m-%d')::DATE
        WHEN regexp_full_match($strip(#), '\d\d?\.\d\d?\.\d{{4}}{_TIME_PATTERN}')
            THEN try_strptime(regexp_extract($strip(#), '^[\d.]+'), '%d.%m.%Y')::DATE END""",
    "number": r"""CASE WHEN regexp_full_match($strip(#), '[+-]?\d{1,8}([.,]\d+)?')
        THEN round(left(replace($strip(#), ',', '.'), 20)::DECIMAL(38, 20), 4)::DECIMAL(18, 4) END""",
    "seconds": r"""CASE WHEN regexp_full_match($strip(#), '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        THEN epoch($strip(#)::TIME)::INT END""",
    "blank": "(coalesce($strip(#), '') = '')",
    "strip": "regexp_replace(#, '^[$space()]+|[$space()]+$', '', 'g')",
    "space": _WHITESPACE_CHARS,
}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL files."""
    return sorted(_load_sql_templates())


def render_statement(name: str, sql_text: str | None = None) -> str:
    """Render the complete statement for the named SQL file, or for ``sql_text`` in the same template format."""
    templates = _load_sql_templates() | ({name: sql_text} if sql_text else {})
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", templates[current], re.MULTILINE)),
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{templates[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    for macro, template in _CELL_MACROS.items():
        sql = re.sub(
            rf"\${macro}\(([\w.]*)\)",
            lambda match, template=template: template.replace("#", match[1]),
            sql,
        )
    return sql


@cache
def _load_sql_templates() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
