"""Reference SQL queries for DuckDB, used to validate the Spark jobs' results independently.

Each `.sql` file is stored next to the job it validates and works row by row, without the job's
optimisations. Dependencies on other files are declared in header comments:
`-- uses: first, second`.
"""

from collections.abc import Mapping
from pathlib import Path

_USES_PREFIX = "-- uses:"


def build_query(name: str, sql_files: Mapping[str, Path] | None = None) -> str:
    """Build the full query for `name`, with its dependencies as common table expressions."""
    queries = _resolve_dependencies(name, sql_files or find_sql_files(), {})
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def find_sql_files(folder: Path = Path(__file__).parent) -> dict[str, Path]:
    """Recursively find the SQL files under `folder`, keyed by file stem."""
    return {path.stem: path for path in folder.rglob("*.sql")}


def _resolve_dependencies(
    name: str, sql_files: Mapping[str, Path], resolved: dict[str, str]
) -> dict[str, str]:
    if name not in resolved:
        sql = sql_files[name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    _resolve_dependencies(dependency.strip(), sql_files, resolved)
        resolved[name] = sql
    return resolved
