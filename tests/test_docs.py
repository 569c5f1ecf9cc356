from pathlib import Path

from marketlens import catalog, queries
from marketlens.cli import jobs, questions

ROOT = Path(__file__).resolve().parents[1]


def find_undocumented(names, doc_path: str) -> list[str]:
    text = (ROOT / doc_path).read_text(encoding="utf-8")
    return [name for name in names if f"`{name}`" not in text]


def test_every_query_table_and_command_is_documented():
    assert find_undocumented(queries.get_queries_by_name(), "docs/queries.md") == []
    assert find_undocumented(catalog.TABLES_BY_NAME, "docs/tables.md") == []
    assert (
        find_undocumented(
            (command.name for command in jobs.COMMANDS + questions.COMMANDS),
            "README.md",
        )
        == []
    )
