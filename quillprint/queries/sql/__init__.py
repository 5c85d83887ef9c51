"""Reference implementations of the reports in plain DuckDB SQL over the archive's tables.

The statements are deliberately naive, and the tests compare each report against its reference SQL.
A file's ``-- uses:`` line lists its dependencies, which are included as CTEs. ``name = file``
substitutes another file for ``name`` in everything that follows, so a single feature definition
can be reused with different subsets of posts.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(report_name: str) -> bool:
    """Return whether the report has a reference SQL file."""
    return files(__name__).joinpath(f"{report_name}.sql").is_file()


def build_statement(report_name: str) -> str:
    """Build a self-contained statement from the report's SQL, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, file_name: str) -> None:
        if cte_name in ctes:
            return
        sql = files(__name__).joinpath(f"{file_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                dependency_name, _, override_file = dependency.partition(" = ")
                add_cte(dependency_name, override_file or dependency_name)
        ctes[cte_name] = sql

    add_cte("answer", report_name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM answer"
