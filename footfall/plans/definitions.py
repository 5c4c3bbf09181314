"""Reference DuckDB SQL for the exact queries, not optimized for scale.

The statements in `sql/` share no code with the Spark queries, and the tests compare their results.
A file's first line may be `-- uses: a, b` to declare the CTEs in `sql/terms/` that it depends on.
"""

from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def _resolve_ctes(statement: str) -> dict[str, str]:
    """Recursively load the CTEs that a statement requires, in dependency order."""
    header = statement.partition("\n")[0]
    names = (
        header.removeprefix(_USES_DIRECTIVE).split(",")
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    ctes = {}
    for name in map(str.strip, names):
        cte_sql = (_SQL_FOLDER / "terms" / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= _resolve_ctes(cte_sql) | {name: cte_sql}
    return ctes


def with_ctes(statement: str) -> str:
    """Prepend the required CTEs so that the statement depends only on the raw tables."""
    ctes = [
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(statement).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def load_sql_definition(name: str) -> str:
    """Load `sql/<name>.sql` with its CTE dependencies resolved."""
    return with_ctes((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
