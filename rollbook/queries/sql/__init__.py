"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

The tests compare each query against the SQL file of the same name. A ``-- uses: a, b`` directive
exposes the results of those files as CTEs, and ``a as b`` substitutes file ``a`` for ``b``.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL files, including shared dependencies."""
    files = resources.files(__package__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def load_statement(name: str) -> str:
    """Build a self-contained statement from a SQL file, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str | None = None) -> None:
        if (alias or file_stem) not in ctes:
            sql = (resources.files(__package__) / f"{file_stem}.sql").read_text(
                encoding="utf-8"
            )
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(*dependency.split(" as "))
            ctes[alias or file_stem] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
