"""Reference SQL definitions of the job outputs, used as documentation and in tests.

Each `<job>.sql` file sits next to the job's code and runs on DuckDB against views named after
the raw tables. It defines the expected result and is not optimized for scale. A `-- uses: a, b`
directive makes other definitions available as CTEs with those names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def list_definitions() -> list[str]:
    return list(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_definition_query(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
