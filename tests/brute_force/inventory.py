"""Reference implementations of the object inventory and key list queries."""

import re
from collections import Counter
from functools import cache

from tests.brute_force import common
from tests.brute_force.common import (
    parent_folder,
    group_by,
    item_key,
    product_name,
    read_time,
)


@cache
def current_objects(tables):
    return {
        key: max(
            rows,
            key=lambda row: (
                read_time(row.last_modified) or common.MIN_TIMESTAMP,
                row.version_id,
            ),
        )
        for key, rows in group_by(
            tables.object_inventory, lambda row: row.object_key
        ).items()
    }


def metadata_keys(tables):
    return [key for key in current_objects(tables) if key.endswith(".yaml")]


def dataset_keys(tables, after=None):
    prefixes = tuple(product.prefix for product in tables.products)
    return {
        row.object_key
        for row in tables.object_inventory
        if row.object_key.endswith(".yaml") and row.object_key.startswith(prefixes)
        if after is None
        or (read_time(row.last_modified) or common.MIN_TIMESTAMP) > after
    }


def loaded_objects(tables):
    version_counts = Counter(
        key
        for key, _ in {
            (row.object_key, row.version_id) for row in tables.object_inventory
        }
    )
    return [
        (
            key,
            row.version_id,
            row.size_bytes,
            row.etag or None,
            read_time(row.last_modified),
            version_counts[key],
        )
        for key, row in current_objects(tables).items()
    ]


def product_matches(tables):
    for key in metadata_keys(tables):
        matches_by_rule = [
            [p for p in tables.products if key.startswith(p.prefix)],
            [
                p
                for p in tables.products
                if p.prefix in parent_folder(key) and p.prefix != parent_folder(key)
            ],
            [p for p in tables.products if p.prefix in key],
            [p for p in tables.products if p.prefix in key or key in p.prefix],
            sorted(
                (p for p in tables.products if p.prefix in key),
                key=lambda p: (-len(p.prefix), p.ord),
            ),
        ]
        names = [matches[0].name if matches else None for matches in matches_by_rule]
        yield key, *names, len(set(names)) == 1


def item_parent_catalogs(tables):
    for key in metadata_keys(tables):
        name = product_name(tables, key)
        parent = common.parent_key(tables, key)
        yield key, item_key(key), name, parent, (
            "no_product" if name is None else "ok" if parent else "no_template"
        )


def item_sync_status(tables):
    objects = current_objects(tables)
    dataset_by_item = {
        item_key(key): key
        for key in objects
        if common.get_key_rule_violation(tables, key) is None
    }
    for item in set(dataset_by_item) | {
        key for key in objects if key.endswith("_STAC.json")
    }:
        dataset = dataset_by_item.get(item)
        dataset_modified_at, item_modified_at = (
            read_time(objects[key].last_modified) if key in objects else None
            for key in (dataset, item)
        )
        if item not in objects:
            status = "missing"
        elif dataset is None:
            status = "orphan"
        elif dataset_modified_at is None or item_modified_at is None:
            status = "unknown"
        else:
            status = "stale" if item_modified_at < dataset_modified_at else "fresh"
        yield item, dataset, dataset_modified_at, item_modified_at, status


def validate_key_lines(tables):
    for row in tables.key_lists:
        key = common.trim(row.line or "")
        if row.list_kind != "keys" or not key:
            continue
        product = common.find_product(tables, key)
        violations = {
            "full_url": key.startswith("s3:"),
            "not_yaml": not key.endswith(".yaml"),
            "no_product": product is None,
            "no_template": product
            and None
            in [common.template_prefix(t, key) for t in product.catalog_structure],
        }
        yield row.list_id, row.line_no, key, next(
            (reason for reason, violated in violations.items() if violated), None
        )


def key_list_rejects(tables):
    return [line for line in validate_key_lines(tables) if line[3]]


def storage_by_folder(tables):
    folder_rows = [
        (key[:end], row)
        for key, row in current_objects(tables).items()
        for end in range(len(key) + 1)
        if end == 0 or key[end - 1] == "/"
    ]
    for folder, pairs in group_by(folder_rows, lambda pair: pair[0]).items():
        rows = [row for _, row in pairs]
        last_modified = max(
            filter(None, (read_time(row.last_modified) for row in rows)), default=None
        )
        dataset_count = sum(row.object_key.endswith(".yaml") for row in rows)
        yield folder, folder.count("/"), len(rows), dataset_count, sum(
            row.size_bytes or 0 for row in rows
        ), last_modified


def duplicate_images(tables):
    images = [
        row
        for key, row in current_objects(tables).items()
        if common.is_image(key) and row.etag is not None and (row.size_bytes or 0) > 0
    ]
    for (etag, size), rows in group_by(
        images, lambda row: (row.etag, row.size_bytes)
    ).items():
        keys = [row.object_key for row in rows]
        products = {product_name(tables, key) for key in keys} - {None}
        if len(keys) > 1:
            yield etag, size, len(keys), min(keys), size * (len(keys) - 1), len(
                products
            )


def crowded_tiles_approx(tables):
    counts = Counter()
    for row in tables.object_inventory:
        if tile_match := re.search(r"(^|/)x_[^/]*/y_[^/]*/", row.object_key):
            counts[row.object_key[: tile_match.end() - 1]] += 1
    return [
        (folder, count)
        for folder, count in counts.items()
        if count * 500 >= counts.total()
    ]


def rows_by_product_and_kind(tables):
    def classify_key(key):
        kinds = {
            "image": common.is_image(key),
            "metadata": key.endswith(".yaml"),
            "item": key.endswith("_STAC.json"),
            "catalog": common.file_name(key) == "catalog.json",
        }
        return next((kind for kind, is_match in kinds.items() if is_match), "other")

    return group_by(
        tables.object_inventory,
        lambda r: (
            product_name(tables, r.object_key, "(none)"),
            classify_key(r.object_key),
        ),
    )
