"""Load the DuckDB reference SQL in ``sql/``, which defines each query independently of Spark.

A file can select from another file's result by declaring it as a dependency in a header line such
as ``-- uses: location_context, flux_routes``. The form ``catalogue=timber_catalogue`` overrides
``catalogue`` with another file throughout the statement, and ``totals=(file)`` resolves that file
as a standalone statement.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable

from standledger.catalogue import default
from standledger.catalogue.formats import SECTIONS

_USES_PREFIX = "-- uses:"

_ENTRY_TYPE = """STRUCT(
    entry_no BIGINT, catalogue VARCHAR, section VARCHAR, name VARCHAR, members VARCHAR[],
    change_type VARCHAR, from_collection VARCHAR, to_collection VARCHAR,
    terms STRUCT(sign VARCHAR, collection VARCHAR)[], pool_collection VARCHAR)"""


def load_statement(name: str) -> str:
    """Load a SQL file as a self-contained statement."""
    return resolve_dependencies(_text(name))


def has_statement(name: str) -> bool:
    return _get_sql_file(name).is_file()


def resolve_dependencies(sql: str) -> str:
    """Make ``sql`` self-contained by prepending its dependencies as CTEs."""
    dependencies, body = _parse_uses_header(sql)
    ctes: dict[str, str] = {}
    _collect_ctes(dependencies, dependencies, ctes)
    if not ctes:
        return body
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql}\n)" for name, cte_sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{body}\n)"


def _collect_ctes(
    dependencies: Mapping[str, str], overrides: Mapping[str, str], ctes: dict[str, str]
) -> None:
    for name, file in dependencies.items():
        if file.startswith("("):
            ctes[name] = load_statement(file.strip("()"))
        elif name not in ctes:
            nested_dependencies, body = _parse_uses_header(
                _text(overrides.get(name, file))
            )
            _collect_ctes(nested_dependencies, overrides, ctes)
            ctes[name] = body


def _parse_uses_header(sql: str) -> tuple[dict[str, str], str]:
    lines = sql.strip().splitlines()
    header = [
        line.removeprefix(_USES_PREFIX)
        for line in lines
        if line.startswith(_USES_PREFIX)
    ]
    dependencies = [
        entry.strip().partition("=") for line in header for entry in line.split(",")
    ]
    return {name: file or name for name, _, file in dependencies}, "\n".join(
        lines[len(header) :]
    )


def _text(name: str) -> str:
    if name == "default_entries":
        return _default_entries_sql()
    return _get_sql_file(name).read_text(encoding="utf-8")


def _get_sql_file(name: str) -> Traversable:
    return files(__package__).joinpath(f"sql/{name}.sql")


def _default_entries_sql() -> str:
    """Return SQL that selects the built-in catalogue with the ``indicator_config`` schema."""
    sections = {
        "pool_collections": {
            n: {"members": m} for n, m in default.POOL_COLLECTIONS.items()
        },
        "fluxes": {
            n: dict(zip(SECTIONS["fluxes"], rule)) for n, rule in default.FLUXES.items()
        },
        "flux_collections": {
            n: {"members": m} for n, m in default.FLUX_COLLECTIONS.items()
        },
        "stock_changes": {
            n: {
                "terms": [
                    {"sign": sign, "collection": c}
                    for sign in terms
                    for c in terms[sign]
                ]
            }
            for n, terms in default.STOCK_CHANGES.items()
        },
        "pool_indicators": {
            n: {"pool_collection": c} for n, c in default.POOL_INDICATORS.items()
        },
    }
    base_row = {"catalogue": "default"} | {
        field: None for s in SECTIONS.values() for field in s
    }
    rows = [
        {**base_row, "entry_no": entry_no, "section": section, "name": name, **fields}
        for section, entries in sections.items()
        for entry_no, (name, fields) in enumerate(entries.items())
    ]
    return f"SELECT unnest('{json.dumps(rows)}'::JSON::{_ENTRY_TYPE}[], max_depth := 2)"
