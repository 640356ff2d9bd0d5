"""Reference SQL definitions of the job results.

Each job with an exact result has a ``.sql`` file next to its code that expresses the result as
directly as possible. The SQL uses the DuckDB dialect, assumes default settings and is not optimised.
Spark never runs these files; the tests compare job output against them.

A first line of ``-- uses: a, b`` declares a file's dependencies. With ``a AS observation``,
subsequent definitions read ``a`` in place of that input table.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement that computes the named result from views named after the input tables."""
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        definition_name, _, replaced_table = reference.strip().partition(" AS ")
        sql = sql_files[definition_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency)
        ctes.setdefault(replaced_table or definition_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
