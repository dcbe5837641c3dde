"""DuckDB statements that restate what each query returns, for cross-checking.

Each ``<query>.sql`` file beside the module that computes the query holds one
SELECT over the raw tables (registered as views under their names).  The
staging and intermediate models are shared through ``staged_models.sql``,
which becomes the statement's WITH clause.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_PRELUDE = _PACKAGE / "operators" / "staged_models.sql"


def _find(name: str) -> Path:
    for folder in ("operators", "plans", "streaming", "sources"):
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(name)


def available() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    names = []
    for folder in ("operators", "plans", "streaming", "sources"):
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            if path != _PRELUDE:
                names.append(path.stem)
    return names


def with_models(body: str) -> str:
    """``body`` (one SELECT over the model names) with the models as its WITH clause."""
    prelude = "\n".join(
        line for line in _PRELUDE.read_text().splitlines() if not line.lstrip().startswith("--")
    )
    return f"WITH {prelude}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n) AS result"


def duckdb_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return with_models(_find(name).read_text())
