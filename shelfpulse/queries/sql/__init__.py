"""DuckDB SQL reference implementations of the named queries, not optimized for scale.

The tests compare each query with its reference SQL. A file may reference another by name, as if
it were a table. Similarity scoring and page parsing cannot be expressed in SQL, so statements
that depend on those results read them from tables supplied by the caller.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_statement(name: str, **overrides: str) -> str:
    """Build the SQL statement for the query ``name``, including its dependencies as CTEs.

    ``overrides`` maps file names to replacement SQL, such as a different topic filter.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_file = files(__name__) / f"{cte_name}.sql"
        if cte_name not in ctes and sql_file.is_file():
            sql = overrides.get(cte_name) or sql_file.read_text(encoding="utf-8")
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
