"""Helpers for comparing query results as multisets of rows."""

import json
import math
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

_RELATIVE_TOLERANCE = 1e-9


class CollectedResult:
    """A DataFrame's collected rows, schema and executed plan, reusable across assertions without recomputation."""

    def __init__(self, result: DataFrame):
        self.columns = result.columns
        self.dtypes = result.dtypes
        self._rows = result.collect()
        self.plan = result._jdf.queryExecution().executedPlan().toString()

    def collect(self) -> list:
        return self._rows


def rows_of(result: DataFrame | CollectedResult) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC and decimals to floats."""
    return [tuple(map(_normalize_value, row)) for row in result.collect()]


def assert_same_rows(result: DataFrame | CollectedResult, expected) -> None:
    """Assert that the result matches the expected rows, ignoring row order.

    Doubles are compared within a tolerance, and JSON columns are compared by parsed value.
    """
    sort_indices = [
        i
        for i, (name, dtype) in enumerate(result.dtypes)
        if dtype != "double" and not _is_json_column(name)
    ]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_indices])

    actual_rows = sort_rows(rows_of(result))
    expected_rows = sort_rows(tuple(map(_normalize_value, row)) for row in expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        mismatched_columns = [
            name
            for name, a, b in zip(result.columns, actual_row, expected_row, strict=True)
            if not _values_equal(a, b, name)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ ({len(actual_rows)} rows, {len(expected_rows)} expected):\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def _is_json_column(column: str) -> bool:
    return column == "body" or column.endswith("_json")


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return float(value) if isinstance(value, Fraction | Decimal) else value


def _values_equal(found, wanted, column: str = "") -> bool:
    if found == wanted:
        return True
    if _is_json_column(column) and isinstance(found, str) and isinstance(wanted, str):
        return documents_equal(json.loads(found), json.loads(wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=_RELATIVE_TOLERANCE, abs_tol=1e-12)
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _values_equal(found[key], wanted[key]) for key in found
        )
    return False


def documents_equal(found: dict, wanted: dict) -> bool:
    """Return whether two JSON objects are equal, ignoring the order of links after the first three."""

    def normalize_links(document):
        links = document.get("links", [])
        return document | {
            "links": links[:3] + sorted(links[3:], key=lambda link: link["href"])
        }

    return _values_equal(normalize_links(found), normalize_links(wanted))
