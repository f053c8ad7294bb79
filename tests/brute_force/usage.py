"""Brute-force reference implementations for download statistics and tile grids."""

import re
from collections import Counter, namedtuple
from datetime import datetime
from decimal import Decimal
from functools import cache
from statistics import fmean

from tests.brute_force import common, datasets, geometry, inventory
from tests.brute_force.common import get_nested, group_by, is_image, json_object

Entry = namedtuple("Entry", "feed_id month folder hits bytes")
Tile = namedtuple("Tile", "label ord source count centre ring")
PathFacts = namedtuple("PathFacts", "product tile lat lon")


def parse_period(key):
    match = re.fullmatch(r"stats/(month|week)/(\d{6})\.json", key, re.ASCII)
    return (
        match.groups()
        if match and (match[1] == "week" or 1 <= int(match[2][4:]) <= 12)
        else ("other", None)
    )


def parse_counts(value):
    raw_counts = (
        [str(element) for element in value[:2]] if isinstance(value, list) else []
    )
    is_valid = len(raw_counts) == 2 and all(
        re.fullmatch("[0-9]{1,15}", text) for text in raw_counts
    )
    return [int(text) for text in raw_counts] if is_valid else None


def parse_members(body):
    members = get_nested(json_object(body), "Files")
    return members if isinstance(members, dict) else None


def parse_entries(feed_id, period, body):
    members = (parse_members(body) or {}).items()
    return [
        Entry(feed_id, period, path, *parse_counts(value))
        for path, value in members
        if is_image(path) and parse_counts(value)
    ]


def monthly_files(tables):
    return [
        (parse_period(row.file_key)[1], row)
        for row in tables.usage_files
        if parse_period(row.file_key)[0] == "month"
    ]


def get_latest_month(tables):
    return max((month for month, _ in monthly_files(tables)), default="")


@cache
def usage_entries(tables):
    return [
        entry
        for month, row in monthly_files(tables)
        for entry in parse_entries(row.feed_id, month, row.body)
    ]


def get_closed_month_entries(tables):
    latest_month = get_latest_month(tables)
    return [entry for entry in usage_entries(tables) if entry.month < latest_month]


def totals(entries):
    return sum(entry.hits for entry in entries), sum(entry.bytes for entry in entries)


def get_token(text, place, default=None):
    tokens = text.split("_")
    return tokens[place] if -len(tokens) <= place < len(tokens) else default


@cache
def path_facts(path):
    segments = [segment for segment in path.split("/") if segment not in ("", ".")]
    product = "/".join(segments[: 1 if segments[0] == "mangrove_cover" else 2])
    filename = segments[-1]
    tile = lat = lon = "<none>"
    match segments:
        case [
            "L2",
            "sentinel-2-nrt",
            *_,
            "NBAR" | "NBART" | "QA" | "SUPPLEMENTARY" | "LAMBERTIAN",
            _,
        ]:
            tile = get_token(segments[-3], -2, " <none>")[1:]
        case ["item_v2", *_] | ["hltc", _, _, *_]:
            tile = get_token(filename, 2, "<none>")
            lon = get_token(filename, 3)
            lat = get_token(filename.partition(".tif")[0], 4)
        case ["nidem", _, _, *_]:
            tile, lon, lat = (get_token(filename, index) for index in (1, 2, 3))
        case ["WOfS" | "fractional-cover" | "geomedian-australia", *_] | [
            "bare-earth",
            _,
            _,
            *_,
        ]:
            by_prefix = {segment[:2]: segment[2:] for segment in segments}
            tile = (
                f"{by_prefix['x_']},{by_prefix['y_']}"
                if {"x_", "y_"} <= set(by_prefix)
                else None
            )
        case ["weathering-intensity", *_] | [
            "projects" | "multi-scale-topographic-position",
            _,
            _,
            *_,
        ]:
            tile = lat = lon = " "
    return PathFacts(product, tile, lat, lon)


def product(entry):
    return path_facts(entry.folder).product


@cache
def grid_tiles(tables):
    tiles = {}
    for feature in sorted(tables.grid_features, key=lambda feature: feature.ord):
        labels = [
            label
            for field in ("label", "mgrs")
            if (label := get_nested(feature.properties, field)) is not None
        ]
        ring = (get_nested(feature.geometry, "coordinates") or [None])[0]
        if (
            labels
            and ring
            and all(None not in common.pad_to_length(point, 2) for point in ring)
        ):
            count = tiles[labels[0]].count + 1 if labels[0] in tiles else 1
            tiles[labels[0]] = Tile(
                labels[0],
                feature.ord,
                feature.source,
                count,
                geometry.centroid(ring),
                ring,
            )
    return tiles


def grid_tile_centroids(tables):
    return [(*tile[:4], *tile.centre) for tile in grid_tiles(tables).values()]


def usage_report_publish(tables):
    for (month, path), entries in group_by(
        get_closed_month_entries(tables), lambda e: (e.month, e.folder)
    ).items():
        path_info = path_facts(path)
        if tile := grid_tiles(tables).get(path_info.tile):
            path_info = path_info._replace(
                lon=f"{tile.centre[0]:.2f}", lat=f"{tile.centre[1]:.2f}"
            )
        report_date = datetime.strptime(month, "%Y%m").strftime("%d-%B-%Y")
        yield report_date, *path_info, str(
            max(entry.hits for entry in entries)
        ), f"{totals(entries)[1] / 1e9:.2f}", path


def usage_report_release(tables):
    first_run_tables = common.Tables(tables.folder)
    first_run_tables.usage_files = [
        row for row in tables.usage_files if row.landed_at < common.LAST_FULL_RUN
    ]
    for run_no, snapshot in enumerate([first_run_tables, tables], 1):
        for report_date, rows in group_by(
            usage_report_publish(snapshot), lambda row: row[0]
        ).items():
            _, products, *_, hits, sizes, folders = zip(*rows, strict=True)
            gb_hundredths = sum(int(Decimal(size) * 100) for size in sizes)
            counts = len(rows), len(set(products)), sum(map(int, hits))
            yield run_no, report_date, *counts, gb_hundredths, min(folders), max(
                folders
            )


def usage_file_audit(tables):
    latest_month = get_latest_month(tables)
    for row in tables.usage_files:
        (kind, period), members = parse_period(row.file_key), parse_members(row.body)
        status = (
            "unreadable"
            if json_object(row.body) is None
            else "no_files" if members is None else "ok"
        )
        image_stats = [
            value for path, value in (members or {}).items() if is_image(path)
        ]
        counts = (
            len(members or {}),
            len(image_stats),
            sum(parse_counts(value) is None for value in image_stats),
        )
        yield row.feed_id, row.file_key, kind, status, *counts, kind == "month" and status == "ok" and period < latest_month


def usage_path_tiles(tables):
    return {
        (entry.folder, *path_facts(entry.folder)[:2]) for entry in usage_entries(tables)
    }


def usage_path_coordinates(tables):
    return {
        (entry.folder, *path_facts(entry.folder)[2:]) for entry in usage_entries(tables)
    }


def usage_product_rollup(tables):
    grouping_sets = (
        lambda e: (product(e), e.month),
        lambda e: (product(e), "(all)"),
        lambda e: ("(all)", e.month),
        lambda e: ("(all)", "(all)"),
    )
    return [
        (
            *group_key,
            *totals(entries),
            len({e.folder for e in entries}),
            len({e.feed_id for e in entries}),
        )
        for key_fn in grouping_sets
        for group_key, entries in group_by(usage_entries(tables), key_fn).items()
    ]


def usage_top_files(tables):
    for group_key, entries in group_by(
        usage_entries(tables), lambda e: (product(e), e.month)
    ).items():
        files = [
            (path, *totals(path_entries))
            for path, path_entries in group_by(entries, lambda e: e.folder).items()
        ]
        files.sort(key=lambda file: (-file[2], -file[1], file[0]))
        yield from (
            (*group_key, rank, *file) for rank, file in enumerate(files[:10], 1)
        )


def exact_distinct_files(tables):
    return {
        group_key: (len(entries), len({entry.folder for entry in entries}))
        for prefix_length in (6, 4, 0)
        for group_key, entries in group_by(
            usage_entries(tables),
            lambda e: (product(e), e.month[:prefix_length] or "(all)"),
        ).items()
    }


def usage_product_trend(tables):
    file_months = [int(month) for month, _ in monthly_files(tables)] or [0]
    months = [
        str(month)
        for month in range(min(file_months), max(file_months))
        if 1 <= month % 100 <= 12
    ]
    for product_name, entries in group_by(
        get_closed_month_entries(tables), product
    ).items():
        hits, sizes = zip(
            *(totals([e for e in entries if e.month == month]) for month in months),
            strict=True,
        )
        for i, month in enumerate(months):
            hits_delta = hits[i] - hits[i - 1] if i else None
            yield product_name, month, hits[i], sizes[i], hits_delta, fmean(
                hits[: i + 1][-3:]
            ), sum(sizes[: i + 1])


def usage_tile_map(tables):
    tiles = grid_tiles(tables)
    matched_entries = [
        entry
        for entry in usage_entries(tables)
        if path_facts(entry.folder).tile in tiles
    ]
    for month, month_entries in group_by(matched_entries, lambda e: e.month).items():
        month_bytes = totals(month_entries)[1]
        for label, entries in group_by(
            month_entries, lambda e: path_facts(e.folder).tile
        ).items():
            top_product = min(
                (-totals(group)[0], name)
                for name, group in group_by(entries, product).items()
            )[1]
            share = totals(entries)[1] / month_bytes if month_bytes else None
            yield month, label, *tiles[label].centre, *totals(entries), len(
                {e.folder for e in entries}
            ), top_product, share


def usage_hotspots(tables):
    for month, entries in group_by(usage_entries(tables), lambda e: e.month).items():
        hits = Counter()
        for entry in entries:
            if match := re.fullmatch(
                r"(-?[0-9]{1,4}),(-?[0-9]{1,4})", path_facts(entry.folder).tile or ""
            ):
                hits[int(match[1]), int(match[2])] += entry.hits
        hot_tiles = {tile for tile in hits if hits[tile] * len(hits) >= hits.total()}
        adjacency = {
            (x, y): {(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)}
            & hot_tiles
            for x, y in hot_tiles
        }
        for tile in hot_tiles:
            component = common.shortest_distances(adjacency, tile)
            yield month, *tile, hits[tile], *min(component), len(component), sum(
                hits[member] for member in component
            )


def seasonal_profiles(tables):
    for label, entries in group_by(
        get_closed_month_entries(tables), lambda e: path_facts(e.folder).tile
    ).items():
        quarterly_hits = [
            sum(e.hits for e in entries if (int(e.month[4:]) - 1) // 3 == quarter)
            for quarter in range(4)
        ]
        if label in grid_tiles(tables) and sum(quarterly_hits) >= 50:
            yield label, sum(quarterly_hits), *(
                hits / sum(quarterly_hits) for hits in quarterly_hits
            )


def usage_by_band_and_year(tables):
    asset_lookup = {}
    for upload in sorted(
        datasets.get_valid_uploads(tables), key=lambda upload: upload.key
    ):
        for band, _, key in sorted(upload.assets()):
            asset_lookup.setdefault(
                key, ((upload.product_type, band, upload.day.year), upload.key)
            )
    matched_entries = [
        entry for entry in usage_entries(tables) if entry.folder in asset_lookup
    ]
    for group_key, entries in group_by(
        matched_entries, lambda e: asset_lookup[e.folder][0]
    ).items():
        yield *group_key, *totals(entries), len(
            {asset_lookup[e.folder][1] for e in entries}
        ), max(e.month for e in entries)


def cold_storage_by_product(tables):
    ever_accessed = {entry.folder for entry in usage_entries(tables) if entry.hits}
    recently_accessed = {
        entry.folder
        for entry in usage_entries(tables)
        if entry.hits and entry.month >= "202007"
    }
    sizes = {
        key: row.size_bytes or 0
        for key, row in inventory.current_objects(tables).items()
        if is_image(key)
    }
    for product_name, keys in group_by(
        sizes, lambda key: path_facts(key).product
    ).items():
        cold_keys = set(keys) - recently_accessed
        yield product_name, len(keys), sum(map(sizes.get, keys)), len(cold_keys), sum(
            map(sizes.get, cold_keys)
        ), len(set(keys) - ever_accessed)


def fetches_by_period(tables):
    formats = {"month": "%Y%m", "week": "%G%V"}
    valid_fetches = [
        row
        for row in common.deduplicate(tables.stats_fetches, "fetch_id")
        if row.period_kind in formats
    ]
    valid_fetches.sort(key=lambda row: (row.fetched_at, row.fetch_id))
    return group_by(
        valid_fetches,
        lambda row: (
            row.feed_id,
            row.period_kind,
            row.fetched_at.strftime(formats[row.period_kind]),
        ),
    )


def filter_successful_fetches(fetches):
    return [row for row in fetches if row.http_status == 200 and row.body is not None]


def stats_fetch_summary(tables):
    for group_key, rows in fetches_by_period(tables).items():
        success_times = [row.fetched_at for row in filter_successful_fetches(rows)]
        iso_year_mismatches = sum(
            r.period_kind == "week"
            and r.fetched_at.year != r.fetched_at.isocalendar().year
            for r in rows
        )
        yield *group_key, len(rows), len(success_times), max(
            success_times, default=None
        ), rows[-1].http_status, iso_year_mismatches


def stats_landing_stream(tables):
    latest_versions = {
        (row.feed_id, row.file_key): (row.landed_at, None, row.body)
        for row in tables.usage_files
    }
    for (feed_id, kind, period), rows in fetches_by_period(tables).items():
        upsert_key = (feed_id, f"stats/{kind}/{period}.json")
        for row in filter_successful_fetches(rows):
            if (
                upsert_key not in latest_versions
                or row.fetched_at >= latest_versions[upsert_key][0]
            ):
                latest_versions[upsert_key] = (row.fetched_at, row.fetch_id, row.body)
    return [(*upsert_key, *version) for upsert_key, version in latest_versions.items()]


def usage_totals_stream(tables):
    for (kind, period), files in group_by(
        stats_landing_stream(tables), lambda file: parse_period(file[1])
    ).items():
        period_entries = [
            entry
            for file in files
            if period
            for entry in parse_entries(file[0], period, file[4])
        ]
        for product_name, entries in group_by(period_entries, product).items():
            yield kind, period, product_name, len(entries), len(
                {entry.feed_id for entry in entries}
            ), *totals(entries)


def usage_unknown_paths(tables):
    objects = inventory.current_objects(tables)
    for path, entries in group_by(
        usage_entries(tables), lambda entry: entry.folder
    ).items():
        if path not in objects:
            normalized = "/".join(
                segment for segment in path.split("/") if segment not in ("", ".")
            )
            yield path, *totals(entries), max(entry.month for entry in entries), (
                normalized if normalized in objects else None
            )
