"""Analytics plans: functions from input DataFrames to result DataFrames.

Where a result can be stated as plain SQL over the input tables, the SQL is
kept beside the plans in ``sql/<name>.sql``; the tests run it in DuckDB and
compare it with the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL that states what query ``name`` returns, if there is one."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
