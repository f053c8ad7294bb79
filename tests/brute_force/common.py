"""In-memory tables and helpers shared by the reference implementations."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
LAST_FULL_RUN = datetime(2020, 10, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)


class Tables:
    """Lazily loads an archive's Parquet tables, exposing each as an attribute holding a list of rows."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.site = self.site_config[0]
        self.products = sorted(self.product_config, key=lambda product: product.ord)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def deduplicate(rows, id_column):
    return list({getattr(row, id_column): row for row in rows}.values())


def trim(text):
    return text.strip(" \t\r\n")


def get_nested(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def read_time(text):
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parent_folder(key):
    return key.rpartition("/")[0]


def file_name(key):
    return key.rpartition("/")[2]


def is_image(key):
    return key.endswith((".TIF", ".tif", ".tiff"))


def item_key(key):
    return key.removesuffix(".yaml") + "_STAC.json"


def href(tables, key):
    return f"{tables.site.base_url}/{key}"


def find_product(tables, key):
    return next(
        (
            product
            for product in tables.products
            if key is not None and product.prefix in key
        ),
        None,
    )


def product_name(tables, key, default=None):
    product = find_product(tables, key)
    return product.name if product else default


def get_extent(tables, product, dimension):
    product_extent = get_nested(product.extent, dimension)
    return tables.site.extent[dimension] if product_extent is None else product_extent


def pad_to_length(values, length):
    return [*(values or []), *[None] * length][:length]


@cache
def template_prefix(template, key):
    """Match the template against each key prefix that is followed by a slash and more text, shortest first."""
    tokens = re.split(r"\{\w+:?(\d*)\}", template)
    pattern = "".join(
        f".{{{token or 1},}}" if i % 2 else re.escape(token)
        for i, token in enumerate(tokens)
    )
    prefixes = [key[:i] for i in range(len(key) - 1) if key[i] == "/"]
    for full_pattern in (f".+/{pattern}", pattern):
        for prefix in prefixes:
            if re.fullmatch(full_pattern, prefix, re.IGNORECASE | re.DOTALL):
                return prefix
    return None


def parent_key(tables, key):
    product = find_product(tables, key)
    prefix = product and template_prefix(product.catalog_structure[-1], key)
    return None if prefix is None else f"{prefix}/catalog.json"


def get_key_rule_violation(tables, key):
    if not key.endswith(".yaml") or file_name(key) == ".yaml":
        return "not_yaml"
    if not any(
        product.prefix in parent_folder(key) and product.prefix != parent_folder(key)
        for product in tables.products
    ):
        return "no_product"
    return None


def shortest_distances(edges, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in edges.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances
