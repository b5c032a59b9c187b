"""Registry of plan entry points by name, with the equivalent SQL for their results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from deskmill.plans import (
    backfill,
    browse,
    canonical,
    dashboards,
    history,
    operations,
    quality,
    raw_zone,
    streams,
    warehouse,
)

PLAN_MODULES = (
    raw_zone,
    canonical,
    warehouse,
    history,
    backfill,
    quality,
    dashboards,
    browse,
    operations,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_DIR = files("deskmill.plans") / "sql"


def has_sql(plan_name: str) -> bool:
    """Return whether a plan has equivalent SQL. Plans that fit a model to the data do not."""
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def _parse_sql_directive(sql: str, directive: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []


def columns_without_sql(plan_name: str) -> list[str]:
    """Return the columns listed in the `-- omits:` directive of a plan's SQL.

    These hold hashes, generated IDs, approximations or serialized JSON.
    """
    return _parse_sql_directive((_SQL_DIR / f"{plan_name}.sql").read_text(), "omits")


def get_equivalent_sql(plan_name: str) -> str:
    """Return DuckDB SQL equivalent to running a plan with default parameters.

    The SQL favors readability over performance. Each file declares the CTEs it needs from
    `sql/shared` in a `-- uses: a, b` directive.
    """
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> str:
        for cte_name in _parse_sql_directive(sql, "uses"):
            if cte_name not in ctes:
                ctes[cte_name] = collect_ctes(
                    (_SQL_DIR / "shared" / f"{cte_name}.sql").read_text()
                )
        return sql

    query = collect_ctes((_SQL_DIR / f"{plan_name}.sql").read_text())
    if not ctes:
        return query
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query})"
