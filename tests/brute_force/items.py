"""Reference implementations of STAC item generation and dataset quality checks."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from statistics import fmean
from urllib.parse import unquote_plus

from tests.brute_force import catalogs, common, geometry, inventory, messages
from tests.brute_force.common import (
    group_by,
    href,
    item_key,
    parent_key,
    product_name,
    read_time,
)
from tests.brute_force.datasets import current, get_valid_uploads, uploads
from tests.brute_force.usage import grid_tiles

MEDIA_TYPE = "image/vnd.stac.geotiff; cloud-optimized=true"


def dataset_metadata_table(tables):
    for u in uploads(tables):
        names = (
            u.text("platform", "code"),
            u.text("instrument", "name"),
            u.text("format", "name"),
        )
        timestamps = read_time(u.text("creation_dt")), u.exact_centre
        counts = (
            len(entries) if isinstance(entries, dict) else None
            for entries in (u.bands, u.sources)
        )
        yield u.upload_id, u.key, u.doc is not None, u.id, u.product_type, *names, u.system, *timestamps, *counts


def dataset_validation(tables):
    return [
        (u.upload_id, u.key, current(tables)[u.key] is u, u.status)
        for u in uploads(tables)
    ]


def item_bbox_datetime(tables):
    return [
        (u.key, *u.box, u.centre.isoformat(), u.centre)
        for u in get_valid_uploads(tables)
    ]


def item_footprints(tables):
    return [
        (u.key, ring_no, point_no, u.origin, *point)
        for u in get_valid_uploads(tables)
        for ring_no, ring in enumerate(u.footprint)
        for point_no, point in enumerate(ring)
    ]


def item_assets(tables):
    return [
        (u.key, band, path, MEDIA_TYPE, key)
        for u in get_valid_uploads(tables)
        for band, path, key in u.assets()
    ]


def is_convertible(tables, upload):
    return (
        upload.status == "ok"
        and not common.get_key_rule_violation(tables, upload.key)
        and parent_key(tables, upload.key)
    )


def item_hrefs(tables, upload):
    return href(tables, item_key(upload.key)), href(
        tables, parent_key(tables, upload.key)
    )


def item_json(tables, upload):
    site, (self_href, parent_href) = tables.site, item_hrefs(tables, upload)
    properties = {
        "datetime": upload.centre.isoformat(),
        "provider": site.contact_name,
        "license": site.license["name"],
        "copyright": site.license["copyright"],
        "product_type": upload.product_type,
        "homepage": site.homepage,
    }
    return json.dumps(
        {
            "id": upload.id,
            "type": "Feature",
            "bbox": upload.box,
            "geometry": {"type": "Polygon", "coordinates": upload.footprint},
            "properties": properties,
            "links": [
                {"href": self_href, "rel": "self"},
                {"href": parent_href, "rel": "parent"},
            ],
            "assets": {
                band: {"href": path, "type": MEDIA_TYPE}
                for band, path, _ in upload.assets()
            },
        }
    )


def item_documents(tables):
    return [
        (item_key(u.key), u.id, *item_hrefs(tables, u), item_json(tables, u))
        for u in get_valid_uploads(tables)
        if is_convertible(tables, u)
    ]


def failure(tables, bucket, key):
    upload = current(tables).get(key) if bucket == tables.site.bucket else None
    if upload is None:
        return "no_document"
    if parent_key(tables, key) is None:
        return "no_template"
    return None if upload.status == "ok" else upload.status


def item_conversion_stream(tables):
    for key, received_at in messages.get_latest_arrivals(tables).items():
        if failure(tables, tables.site.bucket, key) is None:
            u = current(tables)[key]
            footprint_stats = sum(map(len, u.footprint)), *map(
                fmean, zip(*u.footprint[0], strict=True)
            )
            metadata = u.upload_id, u.id, u.product_type, u.centre.isoformat(), *u.box
            yield item_key(key), *metadata, *footprint_stats, *item_hrefs(
                tables, u
            ), len(u.bands), received_at


def item_publish_stream(tables):
    for key in messages.get_latest_arrivals(tables):
        if not failure(tables, tables.site.bucket, key):
            u = current(tables)[key]
            yield item_key(key), "application/json", u.id, *item_hrefs(tables, u), len(
                u.bands
            ), item_json(tables, u)


def withdrawn_keys(tables):
    keys = inventory.current_objects(tables)
    return sorted(
        key
        for key in keys
        if key.endswith("_STAC.json")
        and f"{key[: -len('_STAC.json')]}.yaml" not in keys
    )


def item_withdrawal(tables):
    orphan_keys = withdrawn_keys(tables)
    remaining_count = sum(
        key.endswith("_STAC.json") for key in inventory.current_objects(tables)
    ) - len(orphan_keys)
    links_by_item = group_by(
        (link for link in catalogs.catalog_links(tables) if link.rel == "item"),
        lambda link: link.target,
    )
    for i, key in enumerate(orphan_keys):
        catalog_keys = [link.catalog for link in links_by_item.get(key, [])]
        yield key, len(catalog_keys), len(set(catalog_keys)), min(
            catalog_keys, default=None
        ), remaining_count, i // 1000


def dead_letter_stream(tables):
    for row in messages.deliveries(tables):
        reason = (
            failure(tables, row.bucket, row.key)
            if row.outcome == "accepted"
            else row.outcome
        )
        if reason not in (None, "no_records", "not_yaml", "no_product"):
            yield row.delivery_id, row.message_id, row.key, reason, row.receive_count >= 5


def dead_letter_redrive(tables):
    for key in messages.get_latest_arrivals(tables):
        if failure(tables, tables.site.bucket, key):
            is_decodable = not re.search("%(?![0-9a-fA-F]{2})", key)
            for retry_key in {key, unquote_plus(key) if is_decodable else key}:
                outcome = failure(tables, tables.site.bucket, retry_key) or "written"
                yield key, retry_key, (
                    "skipped"
                    if common.get_key_rule_violation(tables, retry_key)
                    else outcome
                )


def orphan_images(tables):
    referenced_keys = {
        f"{common.parent_folder(upload.key)}/{path}"
        for upload in current(tables).values()
        for band in (upload.bands.values() if isinstance(upload.bands, dict) else ())
        if isinstance(path := common.get_nested(band, "path"), str)
        and "://" not in path
    }
    return [
        (key, product_name(tables, key), row.size_bytes, read_time(row.last_modified))
        for key, row in inventory.current_objects(tables).items()
        if common.is_image(key) and key not in referenced_keys
    ]


def item_upsert_stream(tables):
    for key, versions in group_by(
        [u for u in uploads(tables) if is_convertible(tables, u)], lambda u: u.key
    ).items():
        u = max(versions, key=lambda version: version.order)
        metadata = (
            u.upload_id,
            u.uploaded_at,
            u.id,
            u.centre.isoformat(),
            u.box[0],
            len(u.bands),
        )
        yield item_key(key), *metadata, len(versions)


def item_backfill(tables):
    for item, key, _, _, status in inventory.item_sync_status(tables):
        if status in ("missing", "stale"):
            reason = failure(tables, tables.site.bucket, key)
            u = current(tables).get(key)
            item_fields = (None, None) if reason else (u.id, u.centre.isoformat())
            yield key, item, status, reason or "written", u and u.upload_id, *item_fields


def archive_publish_all(tables):
    dataset_keys = inventory.dataset_keys(tables)
    catalog_item_keys = {
        key
        for catalog in catalogs.build(tables, dataset_keys).values()
        if catalog.level == "item"
        for key in catalog.members
    }
    for name, keys in group_by(
        dataset_keys, lambda key: product_name(tables, key)
    ).items():
        skipped = {key for key in keys if common.get_key_rule_violation(tables, key)}
        failed = {
            key
            for key in set(keys) - skipped
            if failure(tables, tables.site.bucket, key)
        }
        written = set(keys) - skipped - failed
        linked = {key for key in keys if item_key(key) in catalog_item_keys}
        yield name, *map(
            len, (keys, skipped, failed, written, linked - written, written - linked)
        )


def item_search(tables):
    start = datetime(2010, 1, 1, tzinfo=UTC)
    end = datetime(2020, 1, 1, tzinfo=UTC)
    matches = [
        u
        for u in get_valid_uploads(tables)
        if is_convertible(tables, u)
        and geometry.boxes_intersect(u.box, (144.8, -30.5, 146, -28.9))
        and start <= u.centre < end
    ]
    for name, product_uploads in group_by(
        matches, lambda u: product_name(tables, u.key)
    ).items():
        for rank, u in enumerate(
            sorted(product_uploads, key=lambda u: (end - u.centre, item_key(u.key))), 1
        ):
            yield item_key(u.key), u.id, href(
                tables, item_key(u.key)
            ), name, u.centre, rank


def bbox_footprint_mismatches(tables):
    for u in get_valid_uploads(tables):
        ring_bbox = geometry.bounds(u.footprint[0])
        if (
            max(
                u.box[0] - ring_bbox[0],
                u.box[1] - ring_bbox[1],
                ring_bbox[2] - u.box[2],
                ring_bbox[3] - u.box[3],
            )
            > 0.1
        ):
            yield u.key, *ring_bbox, not geometry.boxes_intersect(ring_bbox, u.box)


def footprint_grid_cover(tables):
    mgrs_tiles = [
        (tile, geometry.bounds(tile.ring))
        for tile in grid_tiles(tables).values()
        if tile.source == "mgrs"
    ]
    for u in get_valid_uploads(tables):
        exterior_ring = u.footprint[0]
        ring_bbox = geometry.bounds(u.footprint[0])
        for tile, tile_bbox in mgrs_tiles:
            if geometry.boxes_intersect(
                ring_bbox, tile_bbox
            ) and geometry.rings_intersect(exterior_ring, tile.ring):
                yield u.key, tile.label, geometry.contains_point(
                    exterior_ring, tile.centre
                )


def duplicate_dataset_ids(tables):
    for dataset_id, group in group_by(
        sorted(get_valid_uploads(tables), key=lambda u: u.order), lambda u: u.id
    ).items():
        if len(group) > 1:
            yield dataset_id, len(group), len({u.product_type for u in group}), group[
                0
            ].key, group[-1].key


def dataset_lineage(tables):
    lineage_graph = defaultdict(set)
    for u in get_valid_uploads(tables):
        sources = u.sources.values() if isinstance(u.sources, dict) else []
        lineage_graph[u.id] |= {source for source in sources if isinstance(source, str)}
    return [
        (dataset_id, ancestor, distance, ancestor in lineage_graph)
        for dataset_id in lineage_graph
        for ancestor, distance in common.shortest_distances(
            lineage_graph, dataset_id
        ).items()
        if distance
    ]


def missing_assets(tables):
    objects = inventory.current_objects(tables)
    for u in get_valid_uploads(tables):
        missing = [
            (band, key, "empty" if key in objects else "absent")
            for band, _, key in u.assets()
            if key is not None and (key not in objects or objects[key].size_bytes == 0)
        ]
        yield from ((u.key, *asset, len(u.bands), len(missing)) for asset in missing)


def collection_observed_extents(tables):
    def is_less_than(value, bound):
        return None not in (value, bound) and value < bound

    for product in tables.products:
        product_uploads = [
            u
            for u in get_valid_uploads(tables)
            if common.find_product(tables, u.key) is product
        ]
        west, south, east, north = common.pad_to_length(
            common.get_extent(tables, product, "spatial"), 4
        )
        start, end = map(
            read_time,
            common.pad_to_length(common.get_extent(tables, product, "temporal"), 2),
        )
        yield (
            product.ord,
            product.name,
            len(product_uploads),
            *(
                agg((u.box[i] for u in product_uploads), default=None)
                for i, agg in enumerate((min, min, max, max))
            ),
            *(
                agg((u.centre for u in product_uploads), default=None)
                for agg in (min, max)
            ),
            sum(
                any(
                    map(
                        is_less_than,
                        (*u.box[:2], east, north),
                        (west, south, *u.box[2:]),
                    )
                )
                for u in product_uploads
            ),
            sum(
                is_less_than(u.centre, start) or is_less_than(end, u.centre)
                for u in product_uploads
            ),
        )


def catalog_time_coverage(tables):
    for parent, catalog_uploads in group_by(
        get_valid_uploads(tables), lambda u: parent_key(tables, u.key)
    ).items():
        days = sorted({u.day for u in catalog_uploads})
        gaps = [((next_day - day).days, day) for day, next_day in pairwise(days)]
        if parent is not None:
            longest_gap = max(gaps, key=lambda gap: gap[0], default=(None, None))
            yield parent, len(catalog_uploads), len(days), days[0], days[
                -1
            ], *longest_gap


def upload_burst_stream(tables):
    sorted_rows = sorted(tables.dataset_docs, key=lambda row: row.uploaded_at)
    for name, rows in group_by(
        sorted_rows, lambda row: product_name(tables, row.object_key)
    ).items():
        sessions = [[rows[0]]]
        for previous, row in pairwise(rows):
            if row.uploaded_at - previous.uploaded_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions if name is not None else []:
            key_counts = Counter(row.object_key for row in session)
            yield name, session[0].uploaded_at, session[-1].uploaded_at, len(
                session
            ), len(key_counts)
