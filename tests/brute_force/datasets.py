"""Reference parser for metadata uploads, using PyYAML's loader."""

import math
from datetime import UTC
from functools import cache, cached_property

import yaml

from tests.brute_force import common, geometry
from tests.brute_force.common import get_nested, read_time


class StringTimestampLoader(yaml.CSafeLoader):
    """YAML loader that keeps unquoted timestamps as strings."""


StringTimestampLoader.add_constructor(
    "tag:yaml.org,2002:timestamp", lambda _, node: node.value
)


def is_number(value):
    return type(value) in (int, float) and math.isfinite(value)


def is_list_of(value, predicate):
    return isinstance(value, list) and len(value) > 0 and all(map(predicate, value))


def is_ring(value):
    return is_list_of(
        value, lambda point: is_list_of(point, is_number) and len(point) == 2
    )


class Upload:
    """A parsed dataset_docs row and its derived fields."""

    def __init__(self, row):
        self.upload_id = row.upload_id
        self.key = row.object_key
        self.uploaded_at = row.uploaded_at
        self.order = (row.uploaded_at, row.upload_id)
        try:
            parsed = yaml.load(row.yaml_text or "", StringTimestampLoader)
        except yaml.YAMLError:
            parsed = None
        self.doc = parsed if isinstance(parsed, dict) else None
        self.id, self.product_type = self.text("id"), self.text("product_type")
        self.bands = get_nested(self.doc, "image", "bands")
        self.sources = get_nested(self.doc, "lineage", "source_datasets")
        self.projection = get_nested(self.doc, "grid_spatial", "projection")
        self.system = self.text("grid_spatial", "projection", "spatial_reference")
        self.box = [
            get_nested(self.doc, "extent", "coord", corner, axis)
            for corner in ("ll", "ur")
            for axis in ("lon", "lat")
        ]
        self.exact_centre = read_time(self.text("extent", "center_dt"))
        self.centre = self.exact_centre and self.exact_centre.replace(microsecond=0)
        self.day = self.centre and self.centre.astimezone(UTC).date()
        self.origin = (
            "valid_data" if get_nested(self.projection, "valid_data") else "corners"
        )

    def text(self, *path):
        value = get_nested(self.doc, *path)
        return None if value is None or isinstance(value, dict | list) else str(value)

    @cached_property
    def rings(self):
        if self.origin == "valid_data":
            return get_nested(self.projection, "valid_data", "coordinates")
        corners = ("ll", "lr", "ur", "ul", "ll")
        return [
            [
                [
                    get_nested(self.projection, "geo_ref_points", corner, axis)
                    for axis in "xy"
                ]
                for corner in corners
            ]
        ]

    @cached_property
    def status(self):
        if self.doc is None:
            return "bad_yaml"
        has_bands = isinstance(self.bands, dict) and all(
            get_nested(band, "path") is not None for band in self.bands.values()
        )
        required_fields = (
            self.id,
            self.product_type,
            self.text("extent", "center_dt"),
            self.system,
        )
        if (
            None in required_fields
            or not all(map(is_number, self.box))
            or not has_bands
        ):
            return "missing_field"
        if self.centre is None:
            return "bad_time"
        if not is_list_of(self.rings, is_ring):
            return "bad_geometry"
        return (
            "ok" if geometry.get_inverse_projection(self.system) else "unsupported_crs"
        )

    @cached_property
    def footprint(self):
        inverse = geometry.get_inverse_projection(self.system)
        return [[list(inverse(*point)) for point in ring] for ring in self.rings]

    def assets(self):
        """Return (band, href, image key) for each band. The key is None for absolute URLs."""
        paths = {str(band): metadata["path"] for band, metadata in self.bands.items()}
        folder = common.parent_folder(self.key)
        return [
            (band, path, None if "://" in path else f"{folder}/{path}")
            for band, path in paths.items()
        ]


@cache
def uploads(tables):
    return [Upload(row) for row in tables.dataset_docs]


@cache
def current(tables):
    return {
        upload.key: upload
        for upload in sorted(uploads(tables), key=lambda upload: upload.order)
    }


def get_valid_uploads(tables):
    return [upload for upload in current(tables).values() if upload.status == "ok"]
