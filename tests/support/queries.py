"""All library queries and their brute-force reference implementations, keyed by name."""

from pathlib import Path

import duckdb

from terrashelf.queries.registry import all_queries
from terrashelf.sources.schemas import TABLE_SCHEMAS
from tests.brute_force import (
    catalogs,
    inventory,
    invocations,
    items,
    layers,
    messages,
    usage,
)

QUERIES = all_queries()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (usage, items, catalogs, inventory, messages, invocations, layers)
    for name in QUERIES
    if hasattr(module, name)
}


def run_sql(sql: str, archive_dir: str, expected_columns: list[str]) -> list[tuple]:
    """Run a DuckDB query against an archive directory, check its column names and return the rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(archive_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        assert result.columns == expected_columns
        return result.fetchall()
