"""Reference SQL that specifies each query's expected result, stored in each package's ``sql`` folder.

The specs are written for DuckDB, favouring clarity over performance, and the tests compare the Spark jobs'
output against them. A file declares its dependencies with a line such as ``-- uses: first, second``.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_specs(*extra_roots: Path) -> dict[str, str]:
    """Load each ``<package>/sql/<name>.sql`` as a single statement, with its dependencies inlined as CTEs."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_by_name = {
        path.stem: path.read_text("utf-8").strip()
        for root in roots
        for path in sorted(root.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses: (.*)", sql_by_name[name], re.MULTILINE)),
        )
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*resolve_dependencies(direct_dep), direct_dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]}\n)"
            for cte_name in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
