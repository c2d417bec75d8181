"""Reference definitions of the jobs' results, in plain DuckDB SQL over views named after the input tables.

The queries live in ``sql`` directories next to the jobs. They favour readability over performance and share
no code with the jobs, so they serve as both documentation and an independent test oracle. A directive such as
``-- uses: readings`` names files in ``plans/sql/shared`` to include as common table expressions (CTEs).
"""

import re
from importlib.resources import files

_PACKAGES = ("skyledger.plans", "skyledger.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL query for each job that has a definition, keyed by job name."""
    sql_files = (
        path
        for package in _PACKAGES
        for path in (files(package) / "sql").iterdir()
        if path.is_file()
    )
    return {
        path.name.removesuffix(".sql"): _prepend_ctes(path.read_text(encoding="utf-8"))
        for path in sorted(sql_files, key=lambda path: path.name)
    }


def _prepend_ctes(query: str) -> str:
    dependencies = _resolve_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_dependencies(query: str) -> dict[str, str]:
    """Return the shared queries that ``query`` transitively depends on, in topological order."""
    dependencies: dict[str, str] = {}
    for directive in _USES_PATTERN.findall(query):
        for name in directive.split(", "):
            body = (
                files("skyledger.plans") / "sql" / "shared" / f"{name}.sql"
            ).read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
