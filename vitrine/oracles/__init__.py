"""DuckDB SQL stating what some reports return, used to test the Spark jobs.

Each ``.sql`` file is named after the report it checks.  The statements run
over views named after the raw tables (``vendas_bronze``, ``estoques_bronze``,
``redes_sociais_bronze``, ``produtos``, ``estados``); the shared file
``silver_views.sql`` defines the three cleaned tables as DuckDB views first.
"""

from __future__ import annotations

from importlib import resources

SILVER_VIEWS = "silver_views"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Reports that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != SILVER_VIEWS)


def sql(name: str) -> str:
    """The report's statement, preceded by the silver view definitions as CTEs."""
    return _read(SILVER_VIEWS).strip().rstrip(",") + "\n" + _read(name)


def all_sql() -> dict[str, str]:
    """Every report's full statement, by report name."""
    return {n: sql(n) for n in names()}
