"""Check that the documentation covers every query and CLI command."""

from pathlib import Path

from terrashelf import cli
from terrashelf.queries.registry import all_queries, option_defaults

DOCS = Path(__file__).parents[1] / "docs"


def test_every_query_is_documented_with_description_and_options():
    doc_lines = (DOCS / "queries.md").read_text(encoding="utf-8").splitlines()
    for name, query in all_queries().items():
        options = ", ".join(f"`{option}`" for option in option_defaults(query))
        assert f"| `{name}` | {query.__doc__} | {options} |" in doc_lines


def test_every_command_is_documented():
    guide = (DOCS / "operations.md").read_text(encoding="utf-8")
    assert [name for name in cli.COMMANDS if f"`{name}" not in guide] == []
