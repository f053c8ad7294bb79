"""Finding queries by name, and the SQL that states the same result where SQL can."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame

from terrashelf.queries import (
    catalogs,
    inventory,
    invocations,
    items,
    layers,
    messages,
    usage,
)

_DOMAINS = (usage, items, catalogs, inventory, messages, invocations, layers)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query, by its name."""
    return {
        name: function
        for domain in _DOMAINS
        for name, function in vars(domain).items()
        if inspect.isfunction(function)
        and function.__module__ == domain.__name__
        and not name.startswith("_")
    }


def option_defaults(query: Callable[..., DataFrame]) -> dict[str, Any]:
    """The options that a query takes after the session and the folder, with their defaults."""
    _, _, *options = inspect.signature(query).parameters.values()
    return {option.name: option.default for option in options}


def equivalent_sql() -> dict[str, str]:
    """DuckDB SQL over views named like the archive's tables, by the name of the query it checks."""
    return {
        name: prepend_ctes(f"SELECT * FROM {name}")
        for name in all_queries()
        if name in _load_relations()
    }


def prepend_ctes(select: str) -> str:
    """A SELECT, preceded by the definitions of the relations that it reads."""
    relations, needed = _load_relations(), {}

    def include_those_in(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in relations and name not in needed:
                include_those_in(relations[name])
                needed[name] = f"{name} AS MATERIALIZED (\n{relations[name]})"

    include_those_in(select)
    return "WITH " + ",\n".join(needed.values()) + f"\n{select}"


@cache
def _load_relations() -> dict[str, str]:
    """Each file in ``sql`` defines the relation of its name, and may read the others."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for domain in (resources.files(__package__) / "sql").iterdir()
        for file in domain.iterdir()
    }
