"""DuckDB reference queries used to verify plan results independently."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def list_plans_with_sql() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_expected_sql(plan_name: str) -> str:
    """Load a plan's reference query, which expects views named after the source tables."""
    return _expand_includes((_SQL_DIR / f"{plan_name}.sql").read_text(encoding="utf-8"))


def _expand_includes(sql: str) -> str:
    """Expand ``{{name(a; b)}}`` to ``parts/name.sql``, substituting ``a``, ``b`` for @1, @2."""

    def render_include(match: re.Match) -> str:
        fragment = (
            (_SQL_DIR / "parts" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .rstrip()
        )
        for position, argument in enumerate((match[2] or "").split("; "), start=1):
            fragment = fragment.replace(f"@{position}", argument)
        return _expand_includes(fragment)

    return _INCLUDE_PATTERN.sub(render_include, sql)
