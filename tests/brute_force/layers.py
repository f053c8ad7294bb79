"""Reference implementations of the map layer queries, using a DOM parser."""

from collections import Counter, namedtuple
from functools import cache
from itertools import pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.common import SECOND, group_by, product_name, read_time, trim
from tests.brute_force.datasets import uploads

Observation = namedtuple(
    "Observation", "snapshot_id service_url fetched_at name latest age"
)


def get_child_elements(element, name):
    return [child for child in element.childNodes if child.localName == name]


def text_of(node):
    is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    return node.data if is_text else "".join(map(text_of, node.childNodes))


def get_child_texts(element, name):
    return [trim(text_of(child)) for child in get_child_elements(element, name)]


@cache
def all_layers(xml_text):
    try:
        return minidom.parseString(xml_text or "").getElementsByTagNameNS("*", "Layer")
    except ExpatError:
        return None


def named_layers(groups):
    """Yield (name, timestamps) for each named layer that is a direct child of one of the groups."""
    for layer in (
        child for group in groups for child in get_child_elements(group, "Layer")
    ):
        if any(get_child_texts(layer, "Name")):
            values = next(iter(get_child_texts(layer, "Dimension")), "").split(",")
            yield get_child_texts(layer, "Name")[0], [
                read_time(trim(value)) for value in values
            ]


def extract_observations(row, groups):
    for name, timestamps in named_layers(groups):
        age = timestamps[-1] and (row.fetched_at - timestamps[-1]) // SECOND
        yield Observation(
            row.snapshot_id, row.service_url, row.fetched_at, name, timestamps[-1], age
        )


def get_all_layer_observations(tables):
    return [
        obs
        for row in tables.capability_docs
        for obs in extract_observations(row, all_layers(row.xml_text) or [])
    ]


def layer_freshness_report(tables):
    return [obs[:2] + obs[3:] for obs in get_all_layer_observations(tables)]


def realtime_layer_freshness(tables):
    for row in tables.capability_docs:
        groups = [
            layer
            for layer in all_layers(row.xml_text) or []
            if "Near Real-Time" in get_child_texts(layer, "Title")
        ]
        yield from extract_observations(row, groups[:1])


def layer_date_gaps(tables):
    valid_snapshots = [
        row for row in tables.capability_docs if all_layers(row.xml_text) is not None
    ]
    for url, rows in group_by(valid_snapshots, lambda row: row.service_url).items():
        latest_snapshot = max(rows, key=lambda row: (row.fetched_at, row.snapshot_id))
        for name, layers in group_by(
            named_layers(all_layers(latest_snapshot.xml_text)), lambda layer: layer[0]
        ).items():
            timestamps = sorted(
                {
                    ts.replace(microsecond=0)
                    for _, layer_times in layers
                    for ts in layer_times
                    if ts
                }
            )
            intervals = [
                (start, end, (end - start) // SECOND)
                for start, end in pairwise(timestamps)
            ]
            duration_counts = Counter(interval[2] for interval in intervals)
            modal_duration = max(
                sorted(duration_counts), key=duration_counts.get, default=None
            )
            yield from (
                (url, name, *interval, modal_duration)
                for interval in intervals
                if interval[2] > modal_duration
            )


def layer_archive_lag(tables):
    uploads_by_product = group_by(
        [u for u in uploads(tables) if u.status == "ok"],
        lambda u: product_name(tables, u.key),
    )
    product_observations = [
        obs
        for obs in get_all_layer_observations(tables)
        if obs.name in {product.name for product in tables.products}
    ]
    for (snapshot_id, name), group in group_by(
        product_observations, lambda obs: (obs.snapshot_id, obs.name)
    ).items():
        layer_latest = max((obs.latest for obs in group if obs.latest), default=None)
        archive_latest = max(
            (
                u.centre
                for u in uploads_by_product.get(name, [])
                if u.uploaded_at <= group[0].fetched_at
            ),
            default=None,
        )
        yield snapshot_id, name, layer_latest, archive_latest, layer_latest and archive_latest and (
            archive_latest - layer_latest
        ) // SECOND


def layer_alert_stream(tables):
    valid_observations = [
        obs for obs in realtime_layer_freshness(tables) if obs.age is not None
    ]
    for (url, name), series in group_by(
        valid_observations, lambda obs: (obs.service_url, obs.name)
    ).items():
        is_stale = False
        for (fetched_at, snapshot_id), group in sorted(
            group_by(series, lambda obs: (obs.fetched_at, obs.snapshot_id)).items()
        ):
            age = min(obs.age for obs in group)
            if (age > 259200) != is_stale:
                is_stale = not is_stale
                yield snapshot_id, name, url, fetched_at, age, (
                    "raised" if is_stale else "cleared"
                )
