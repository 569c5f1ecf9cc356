"""DuckDB reference SQL that the tests use to validate each query's output.

Each file is named after the result it computes. It reads the raw tables and the results of other
files, declaring those dependencies on its first line as `-- uses: a, b`.
"""

from importlib import resources

USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    return (resources.files(__name__) / f"{name}.sql").is_file()


def _read_statement(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    first_line = _read_statement(name).partition("\n")[0]
    deps = (
        first_line.removeprefix(USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(upstream for dep in deps for upstream in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_statement(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
