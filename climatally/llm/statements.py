"""Reference queries that independently validate the corpus job results expressible in plain SQL."""

from pathlib import Path

from climatally.plans.statements import build_query, find_sql_files


def load_corpus_query(name: str) -> str:
    """Build a complete DuckDB query from the `.sql` file `name` in this package."""
    return build_query(name, find_sql_files(Path(__file__).parent))
