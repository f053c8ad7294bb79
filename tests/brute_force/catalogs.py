"""Reference implementations of the catalog tree and published catalog queries."""

import json
from collections import Counter, defaultdict, namedtuple
from functools import cache

from tests.brute_force import common, inventory, messages
from tests.brute_force.common import (
    LAST_FULL_RUN,
    get_nested,
    parent_folder,
    group_by,
    href,
    json_object,
    pad_to_length,
)
from tests.brute_force.inventory import current_objects, dataset_keys

Step = namedtuple("Step", "catalog level parent target dataset")
Built = namedtuple("Built", "level parent members")
Link = namedtuple("Link", "catalog number rel href target")
ROOT_CATALOG_KEY = "catalog.json"


def get_key_prefixes(tables, key):
    return [
        common.template_prefix(template, key)
        for template in common.find_product(tables, key).catalog_structure
    ]


def steps(tables, keys):
    for key in set(keys):
        prefixes = get_key_prefixes(tables, key)
        if None not in prefixes:
            chain = [
                None,
                *(
                    f"{prefix}/catalog.json"
                    for prefix in [parent_folder(prefixes[0]), *prefixes]
                ),
                common.item_key(key),
            ]
            for i, level in enumerate(
                ["collection", *["mid"] * (len(prefixes) - 1), "item"], 1
            ):
                yield Step(chain[i], level, chain[i - 1], chain[i + 1], key)


def build(tables, keys):
    return {
        catalog: Built(
            catalog_steps[0].level,
            catalog_steps[0].parent,
            {step.target for step in catalog_steps},
        )
        for catalog, catalog_steps in group_by(
            steps(tables, keys), lambda step: step.catalog
        ).items()
        if len({(step.level, step.parent) for step in catalog_steps}) == 1
    }


@cache
def full_tree(tables):
    return build(tables, dataset_keys(tables))


def find_catalog_product(tables, catalog):
    folder = parent_folder(catalog)
    return next(
        (
            product
            for product in tables.products
            if product.prefix in folder or folder in product.prefix
        ),
        None,
    )


def suite_key(tables, collection):
    product = find_catalog_product(tables, collection)
    in_suite = product and product.product_suite and "/" in parent_folder(collection)
    return f"{collection.split('/')[0]}/catalog.json" if in_suite else None


def member_rel(node):
    return "item" if node.level == "item" else "child"


def build_catalog_links(tables, catalog, node):
    parent = node.parent or suite_key(tables, catalog)
    root = tables.site.root_catalog
    hierarchy_links = [
        ("self", href(tables, catalog)),
        ("parent", href(tables, parent) if parent else root),
        ("root", root),
    ]
    return hierarchy_links + [
        (member_rel(node), href(tables, member)) for member in sorted(node.members)
    ]


def document(tables, catalog, node):
    product = find_catalog_product(tables, catalog)
    fields = {
        "stac_version": "0.6.0",
        "id": parent_folder(catalog),
        "description": product and product.description,
    }
    if node.level == "collection":
        extent = product and {
            dimension: common.get_extent(tables, product, dimension)
            for dimension in ("spatial", "temporal")
        }
        fields |= {
            "id": product and product.name,
            "license": tables.site.license["short_name"],
            "extent": extent,
        }
        fields |= {
            name: value
            for name in ("keywords", "version", "providers")
            if (value := getattr(product, name, None))
        }
    return fields | {
        "links": [
            {"href": url, "rel": rel}
            for rel, url in build_catalog_links(tables, catalog, node)
        ]
    }


def catalog_prefixes(tables):
    for key in dataset_keys(tables):
        prefixes = get_key_prefixes(tables, key)
        for i, prefix in enumerate(prefixes):
            yield key, i, common.product_name(tables, key), prefix, None in prefixes


def catalog_parent_conflicts(tables):
    steps_by_placement = group_by(
        steps(tables, dataset_keys(tables)),
        lambda step: (step.catalog, step.level, step.parent or ""),
    )
    placement_counts = Counter(catalog for catalog, _, _ in steps_by_placement)
    for placement, catalog_steps in steps_by_placement.items():
        if placement_counts[placement[0]] > 1:
            yield *placement, len({step.dataset for step in catalog_steps}), min(
                step.dataset for step in catalog_steps
            )


def catalog_tree_build(tables):
    return [
        (key, node.level, *link)
        for key, node in full_tree(tables).items()
        for link in build_catalog_links(tables, key, node)
    ]


def catalog_build_from_key_lists(tables):
    valid_keys = [
        key
        for _, _, key, reason in inventory.validate_key_lines(tables)
        if reason is None
    ]
    return [
        (key, *node[:2], len(node.members), min(node.members), max(node.members))
        for key, node in build(tables, valid_keys).items()
    ]


def catalog_documents(tables):
    for key, node in full_tree(tables).items():
        if node.level != "collection":
            doc = document(tables, key, node)
            yield key, node.level, doc["id"], doc["description"], len(
                doc["links"]
            ), json.dumps(doc)


def collection_documents(tables):
    for key, node in full_tree(tables).items():
        if node.level == "collection":
            doc = document(tables, key, node)
            bounds = *pad_to_length(
                get_nested(doc, "extent", "spatial"), 4
            ), *pad_to_length(get_nested(doc, "extent", "temporal"), 2)
            optional_fields = ",".join(
                name for name in ("keywords", "version", "providers") if name in doc
            )
            parent = doc["links"][1]["href"]
            yield key, doc["id"], doc["description"], *bounds, parent, len(
                node.members
            ), optional_fields, json.dumps(doc)


def resolve(tables, catalog, url):
    if url and url.startswith(f"{tables.site.base_url}/"):
        return url[len(tables.site.base_url) + 1 :]
    if not url or "://" in url:
        return None
    if url.startswith("/"):
        return url[1:]
    path = parent_folder(catalog).split("/") if parent_folder(catalog) else []
    for segment in url.split("/"):
        path = (
            path
            if segment == "."
            else path[:-1] if segment == ".." else [*path, segment]
        )
    return "/".join(path)


def parse_links(tables, row):
    raw_links = get_nested(json_object(row.body), "links")
    pairs = (
        [(get_nested(link, "rel"), get_nested(link, "href")) for link in raw_links]
        if isinstance(raw_links, list)
        else []
    )
    key = row.catalog_key
    return [
        Link(key, i, rel, url, resolve(tables, key, url))
        for i, (rel, url) in enumerate(pairs)
    ]


def get_link_targets(links, *rels):
    return {link.target for link in links if link.rel in rels} - {None}


@cache
def current_rows(tables):
    return {
        row.catalog_key: row
        for row in sorted(
            tables.catalog_docs, key=lambda row: (row.written_at, row.write_id)
        )
    }


@cache
def stored_links(tables):
    return {key: parse_links(tables, row) for key, row in current_rows(tables).items()}


def stored_members(tables):
    return {
        key: get_link_targets(links, "child", "item")
        for key, links in stored_links(tables).items()
    }


def catalog_links(tables):
    return [link for links in stored_links(tables).values() for link in links]


def suite_catalog_links(tables):
    expected_links = Counter()
    for key, node in full_tree(tables).items():
        if node.level == "collection":
            suite = suite_key(tables, key)
            expected_links.update(
                [(ROOT_CATALOG_KEY, suite), (suite, key)]
                if suite
                else [(ROOT_CATALOG_KEY, key)]
            )
    stored = stored_links(tables)
    return [
        (key, child, count, child in get_link_targets(stored.get(key, []), "child"))
        for (key, child), count in expected_links.items()
    ]


def catalog_dry_run(tables):
    stored = stored_members(tables)
    tree = full_tree(tables)
    yield from ((key, "untouched", 0, 0) for key in stored if key not in tree)
    for key, node in tree.items():
        old_members = stored.get(key, set())
        action = (
            "create"
            if key not in stored
            else "same" if old_members == node.members else "change"
        )
        yield key, action, len(node.members - old_members), len(
            old_members - node.members
        )


def catalog_update_since(tables):
    stored = stored_members(tables)
    tree = build(tables, dataset_keys(tables, LAST_FULL_RUN))
    yield from (
        (key, "kept", len(members), 0)
        for key, members in stored.items()
        if key not in tree
    )
    for key, node in tree.items():
        action = "replaced" if key in stored else "created"
        yield key, action, len(node.members), len(stored.get(key, set()) - node.members)


def catalog_merge_since(tables):
    tree = build(tables, dataset_keys(tables, LAST_FULL_RUN))
    new_links = {
        (key, member_rel(node), member)
        for key, node in tree.items()
        for member in node.members
    }
    old_links = {
        (link.catalog, link.rel, link.target)
        for link in catalog_links(tables)
        if get_link_targets([link], "child", "item")
    }
    return [
        (
            *link,
            (
                "stored"
                if link not in new_links
                else "both" if link in old_links else "new"
            ),
        )
        for link in old_links | new_links
    ]


def catalog_repair(tables):
    keys = [
        key.removesuffix("_STAC.json") + ".yaml"
        for key in current_objects(tables)
        if key.endswith("_STAC.json")
    ]
    product_prefixes = tuple(product.prefix for product in tables.products)
    stored = stored_members(tables)
    tree = build(tables, [key for key in keys if key.startswith(product_prefixes)])
    for key in stored.keys() - tree.keys():
        if missing_members := stored[key].difference(
            current_objects(tables), stored, tree
        ):
            yield key, "prune", 0, len(missing_members)
    for key, node in tree.items():
        old_members = stored.get(key, set())
        if old_members != node.members:
            yield key, "change" if key in stored else "create", len(
                node.members - old_members
            ), len(old_members - node.members)


def purged_keys(tables, prefix):
    return sorted(
        key
        for key in current_objects(tables)
        if prefix in key and common.file_name(key) == ROOT_CATALOG_KEY
    )


def catalog_purge(tables):
    keys = purged_keys(tables, "fractional-cover/scene/v4.1.0/k9")
    version_counts = Counter(row.catalog_key for row in tables.catalog_docs)
    return [
        (key, i // 1000, version_counts[key], len(set(version_counts) - set(keys)))
        for i, key in enumerate(keys)
    ]


def product_catalog_rebuild(tables):
    prefix = "fractional-cover/scene/v4.1.0/k7"
    before = stored_members(tables)
    tree = build(
        tables, [key for key in dataset_keys(tables) if key.startswith(prefix)]
    )
    after = {key: before[key] for key in set(before) - set(purged_keys(tables, prefix))}
    after |= {key: node.members for key, node in tree.items()}
    for key in before | after:
        write_action = "rebuilt" if key in before else "created"
        action = write_action if key in tree else "kept" if key in after else "deleted"
        yield key, action, *(
            len(snapshot[key]) if key in snapshot else None
            for snapshot in (before, after)
        )


def catalog_refresh_stream(tables):
    latest_arrivals = messages.get_latest_arrivals(tables)
    for group_key, catalog_steps in group_by(
        steps(tables, latest_arrivals), lambda step: (step.catalog, step.level)
    ).items():
        keys = {step.dataset for step in catalog_steps}
        yield *group_key, len({step.target for step in catalog_steps}), len(keys), max(
            map(latest_arrivals.get, keys)
        )


def catalog_document_audit(tables):
    for key, row in current_rows(tables).items():
        doc, links = json_object(row.body), stored_links(tables)[key]
        array_fields = [
            get_nested(doc, "links"),
            get_nested(doc, "providers"),
            get_nested(doc, "extent", "spatial"),
        ]
        raw_links, providers, spatial = (
            value if isinstance(value, list) else None for value in array_fields
        )
        error_flags = {
            "unreadable": doc is None,
            "missing_field": None
            in (
                get_nested(doc, "stac_version"),
                get_nested(doc, "id"),
                get_nested(doc, "description"),
                raw_links,
            ),
            "bad_link": not all(link.href and link.rel for link in links),
            "no_self": key not in get_link_targets(links, "self"),
        }
        status = next(
            (name for name, has_error in error_flags.items() if has_error), "ok"
        )
        counts = (
            None if value is None else len(value) for value in (raw_links, providers)
        )
        yield key, status, get_nested(doc, "stac_version"), get_nested(
            doc, "id"
        ), get_nested(doc, "license"), *counts, *pad_to_length(spatial, 4)


def get_link_error(tables, link):
    if link.target is None:
        return None if link.href else "no_href"
    if link.rel == "item":
        return None if link.target in current_objects(tables) else "no_item"
    if link.target not in current_rows(tables):
        return "no_catalog"
    return (
        "unreadable_catalog"
        if json_object(current_rows(tables)[link.target].body) is None
        else None
    )


def catalog_broken_links(tables):
    for link in catalog_links(tables):
        if link.rel in ("parent", "root", "child", "item") and (
            error := get_link_error(tables, link)
        ):
            yield link.catalog, link.number, link.rel, link.target, error


def catalog_lost_links(tables):
    current_members = stored_members(tables)
    write_times = defaultdict(list)
    for row in tables.catalog_docs:
        for target in (
            get_link_targets(parse_links(tables, row), "child", "item")
            - current_members[row.catalog_key]
        ):
            write_times[row.catalog_key, target].append(row.written_at)
    return [
        (*link, max(times), len(times), link[1] in current_objects(tables))
        for link, times in write_times.items()
    ]


def uncatalogued_items(tables):
    stored_items = {
        key for key in current_objects(tables) if key.endswith("_STAC.json")
    }
    for item in stored_items - get_link_targets(catalog_links(tables), "item"):
        key = item.removesuffix("_STAC.json") + ".yaml"
        parent = common.parent_key(tables, key)
        yield item, common.product_name(tables, key), parent, parent in current_rows(
            tables
        )


def build_child_graph(tables):
    stored = stored_links(tables)
    return {
        key: get_link_targets(links, "child") & stored.keys() - {key}
        for key, links in stored.items()
    }


def catalog_crawl(tables):
    children = build_child_graph(tables)
    depths = (
        common.shortest_distances(children, ROOT_CATALOG_KEY)
        if ROOT_CATALOG_KEY in children
        else {}
    )
    for key in children:
        predecessors = [source for source in children if key in children[source]]
        bfs_parents = [
            source
            for source in predecessors
            if key in depths and depths.get(source) == depths[key] - 1
        ]
        yield key, depths.get(key), min(bfs_parents, default=None), len(predecessors)


def catalog_subtree_totals(tables):
    children = build_child_graph(tables)
    items = {
        key: get_link_targets(links, "item")
        for key, links in stored_links(tables).items()
    }
    for key in children:
        reachable = common.shortest_distances(children, key)
        yield key, len(reachable) - 1, len(items[key]), len(
            {item for catalog in reachable for item in items[catalog]}
        )


def trace_parent_chain(stored, start):
    path = [start]
    while path[-1] != ROOT_CATALOG_KEY:
        parents = [link.target for link in stored[path[-1]] if link.rel == "parent"]
        if not parents:
            return "no_parent", path
        if parents[0] not in stored or parents[0] in path:
            return "cycle" if parents[0] in path else "broken", path
        path.append(parents[0])
    return "root", path


def catalog_parent_chains(tables):
    for key in stored_links(tables):
        status, path = trace_parent_chain(stored_links(tables), key)
        yield key, status, path[-1], len(path) - 1
