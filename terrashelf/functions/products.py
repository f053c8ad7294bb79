"""Match object keys to the configured products.

The product list is compiled into CASE expressions in configuration order, so the first match wins
and no join is needed.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from itertools import groupby
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrashelf.config import Product
from terrashelf.functions import keys
from terrashelf.functions.templates import extract_template_prefix

NO_PRODUCT = "(none)"

PrefixRule = Callable[[Column, str], Column]

_PRODUCT_LIST_SCHEMA = """array<struct<
    ord: bigint, name: string, description: string, suite: string, version: string, keywords: array<string>,
    providers: array<struct<name: string, roles: array<string>, url: string>>,
    extent: struct<spatial: array<double>, temporal: array<string>>
>>"""


def starts_with(key: Column, prefix: str) -> Column:
    """Match keys that start with the prefix. Used by jobs that scan the inventory."""
    return key.startswith(prefix)


def contains(key: Column, prefix: str) -> Column:
    """Match keys that contain the prefix. Used to assign a key to its configured product."""
    return key.contains(prefix)


def strictly_contains(folder: Column, prefix: str) -> Column:
    """Match folders that contain the prefix but are not equal to it.

    Used by the converter to skip a product's top-level folder, which holds its definition files.
    """
    return folder.contains(prefix) & (folder != prefix)


def contains_either_way(folder: Column, prefix: str) -> Column:
    """Match if either string contains the other. Used for catalogs, which can be above or below a product's prefix."""
    return folder.contains(prefix) | F.lit(prefix).contains(folder)


def first_match(
    text: Column,
    products: Sequence[Product],
    get_value: Callable[[Product], Any],
    rule: PrefixRule = contains,
) -> Column:
    """Return ``get_value(product)`` for the first product whose prefix satisfies ``rule``, or null."""
    return _build_case_when(
        (rule(text, product.prefix), get_value(product)) for product in products
    )


def _build_case_when(branches: Iterable[tuple[Column, Any]]) -> Column:
    case_expr = None
    for condition, value in branches:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(None) if case_expr is None else case_expr


def any_match(text: Column, products: Sequence[Product], rule: PrefixRule) -> Column:
    """Return whether any product's prefix satisfies ``rule``, as a balanced OR that allows predicate pushdown."""
    if len(products) <= 1:
        return rule(text, products[0].prefix) if products else F.lit(False)
    mid = len(products) // 2
    return any_match(text, products[:mid], rule) | any_match(text, products[mid:], rule)


def product_name(
    text: Column, products: Sequence[Product], rule: PrefixRule = contains
) -> Column:
    """Return the name of the first matching product, or null."""
    return first_match(text, products, lambda product: product.name, rule).cast(
        "string"
    )


def product_label(key: Column, products: Sequence[Product]) -> Column:
    """Return the name of the key's configured product, or ``(none)``."""
    return F.coalesce(product_name(key, products), F.lit(NO_PRODUCT))


def product_list(products: Sequence[Product]) -> Column:
    """Return the descriptive fields of all products as a constant array of structs."""
    return F.from_json(
        F.lit(json.dumps([asdict(product) for product in products])),
        _PRODUCT_LIST_SCHEMA,
    )


def product_details(
    text: Column, products: Sequence[Product], rule: PrefixRule = contains
) -> Column:
    """Return the ``product_list`` element for the first matching product, or null."""
    return product_list(products)[
        first_match(text, products, products.index, rule).cast("int")
    ]


def is_product_metadata(key: Column, products: Sequence[Product]) -> Column:
    """Return whether the key is a metadata file and starts with any product's prefix."""
    return keys.is_metadata(key) & any_match(key, products, starts_with)


def skip_reason(key: Column, products: Sequence[Product]) -> Column:
    """Return the reason the converter skips a key (``not_yaml`` or ``no_product``), or null."""
    has_stem = keys.is_metadata(key) & (keys.file_name(key) != keys.METADATA_SUFFIX)
    # Bind the folder to a lambda variable so that it is not recomputed for every product.
    in_product = F.exists(
        F.array(keys.folder_of(key)),
        lambda folder: any_match(folder, products, strictly_contains),
    )
    return F.when(~has_stem, "not_yaml").when(~in_product, "no_product")


def catalog_folders(key: Column, products: Sequence[Product]) -> Column:
    """Return one catalog folder per template of the key's product, top level first.

    A template that does not match gives an empty string; a key without a product gives null.
    """
    return _apply_product_layout(
        key,
        products,
        lambda product: product.templates,
        lambda templates: F.array(
            *(extract_template_prefix(key, template) for template in templates)
        ),
    ).cast("array<string>")


def parent_catalog_key(key: Column, products: Sequence[Product]) -> Column:
    """Return the key of the item's parent catalog, derived from its product's last template, or null."""
    folder = _apply_product_layout(
        key,
        products,
        lambda product: product.templates[-1],
        lambda template: extract_template_prefix(key, template),
    )
    return keys.build_catalog_key(F.nullif(folder.cast("string"), F.lit("")))


def _apply_product_layout(
    key: Column,
    products: Sequence[Product],
    get_layout: Callable[[Product], Any],
    apply_layout: Callable[[Any], Column],
) -> Column:
    """Apply the layout of the key's product. Consecutive products with equal layouts share one CASE branch."""
    groups = groupby(products, get_layout)
    return _build_case_when(
        (any_match(key, list(group), contains), apply_layout(layout))
        for layout, group in groups
    )
