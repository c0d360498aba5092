"""The DuckDB statements that lie beside the jobs and state the same results."""

from __future__ import annotations

from pathlib import Path
from string import Template

_PLANS_DIR = Path(__file__).parent


def load_equivalent_sql(name: str) -> str:
    """The self-contained statement in ``<name>.sql``, over views named after the source tables."""
    (path,) = _PLANS_DIR.rglob(f"{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(text: str) -> str:
    """Replace each ``${name}`` by the statement of that name, as a subquery."""
    template = Template(text)
    parts = {
        name: f"(\n{load_equivalent_sql(name)})" for name in template.get_identifiers()
    }
    return template.safe_substitute(parts)
