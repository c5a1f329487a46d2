"""Reference SQL definitions of each job's output, in the DuckDB dialect.

`<subject>/sql/<job>.sql` specifies a job's expected output, favoring simplicity over scalability.
The tests validate the Spark jobs against these definitions. A leading `-- uses: a, b` line declares
the other definitions that a file depends on.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return a self-contained query over the raw tables, with dependencies inlined as CTEs.

    Definitions are looked up in this package and in `extra_dirs`.
    """
    paths = {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in cte_bodies:
            return
        sql = paths[cte_name].read_text(encoding="utf-8").strip()
        if sql.startswith(_USES_DIRECTIVE):
            header, _, sql = sql.partition("\n")
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        cte_bodies[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
