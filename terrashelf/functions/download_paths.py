"""Extract the product, tile and coordinates from the path of a downloaded image.

Each product family has its own folder layout and is identified by the first path segment. Some
families are only recognised in *deep* paths, those with more than two segments. The functions
expect paths normalised by ``normalize_path``.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrashelf.functions.keys import file_name, first_segment

# Usage report placeholders for an unknown location and for products without tiles.
UNKNOWN = "<none>"
UNTILED = " "


class ProductFamily(NamedTuple):
    """First path segments that identify a product family, either always or only in deep paths."""

    always: tuple[str, ...] = ()
    when_deep: tuple[str, ...] = ()

    def holds(self, path: Column) -> Column:
        """Return whether the path belongs to this family."""
        first = first_segment(path)
        return first.isin(*self.always) | (
            first.isin(*self.when_deep) & (_first_two_segments(path) != path)
        )


# Folder names that identify each product family.
SINGLE_SEGMENT_PRODUCT = "mangrove_cover"
SCENE_PRODUCT = "L2/sentinel-2-nrt"
SCENE_BAND_FOLDERS = ("NBAR", "NBART", "QA", "SUPPLEMENTARY", "LAMBERTIAN")
TIDAL = ProductFamily(always=("item_v2",), when_deep=("hltc",))
ELEVATION = ProductFamily(when_deep=("nidem",))
GRIDDED = ProductFamily(
    always=("geomedian-australia", "WOfS", "fractional-cover"),
    when_deep=("bare-earth",),
)
CONTINENTAL = ProductFamily(
    always=("weathering-intensity",),
    when_deep=("projects", "multi-scale-topographic-position"),
)


def normalize_path(path: Column) -> Column:
    """Remove empty and ``.`` segments from an image path. Only the few paths that have any are split."""
    needs_normalizing = (
        path.startswith("/")
        | path.startswith("./")
        | path.contains("//")
        | path.contains("/./")
    )
    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    return F.when(needs_normalizing, F.array_join(segments, "/")).otherwise(path)


def extract_product(path: Column) -> Column:
    """Return the product: the first two segments, or only the first for a single-segment product."""
    is_single_segment = path.startswith(f"{SINGLE_SEGMENT_PRODUCT}/")
    return F.when(is_single_segment, SINGLE_SEGMENT_PRODUCT).otherwise(
        _first_two_segments(path)
    )


def extract_tile(path: Column) -> Column:
    """Return the tile or coastal polygon that the file covers, formatted to match the grid labels."""
    tokens = _split_segment(file_name(path))
    is_scene = path.startswith(f"{SCENE_PRODUCT}/") & _segment_from_end(path, 2).isin(
        *SCENE_BAND_FOLDERS
    )
    scene_tile = F.substr(
        F.try_element_at(_split_segment(_segment_from_end(path, 3)), F.lit(-2)),
        F.lit(2),
    )
    grid_cell = F.concat(
        _extract_last_prefixed_value(path, "x_"),
        F.lit(","),
        _extract_last_prefixed_value(path, "y_"),
    )
    return (
        F.when(GRIDDED.holds(path), grid_cell)
        .when(is_scene, F.coalesce(scene_tile, F.lit(UNKNOWN)))
        .when(TIDAL.holds(path), F.coalesce(F.get(tokens, 2), F.lit(UNKNOWN)))
        .when(ELEVATION.holds(path), F.get(tokens, 1))
        .otherwise(_tile_placeholder(path))
    )


def extract_lat_lon(path: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude from a coastal file name as unvalidated strings.

    The latitude of an elevation file keeps the file extension, to match the published report.
    """
    name = file_name(path)
    tokens = _split_segment(name)
    stem_tokens = _split_segment(F.substring_index(name, ".tif", 1))
    is_tidal = TIDAL.holds(path)
    is_elevation = ELEVATION.holds(path)
    placeholder = _tile_placeholder(path)
    return (
        F.when(is_tidal, F.get(stem_tokens, 4))
        .when(is_elevation, F.get(tokens, 3))
        .otherwise(placeholder),
        F.when(is_tidal, F.get(tokens, 3))
        .when(is_elevation, F.get(tokens, 2))
        .otherwise(placeholder),
    )


def _tile_placeholder(path: Column) -> Column:
    return F.when(CONTINENTAL.holds(path), UNTILED).otherwise(UNKNOWN)


def _split_segment(segment: Column) -> Column:
    return F.split(segment, "_")


def _first_two_segments(path: Column) -> Column:
    return F.substring_index(path, "/", 2)


def _segment_from_end(path: Column, position: int) -> Column:
    return first_segment(F.substring_index(path, "/", -position))


def _extract_last_prefixed_value(path: Column, prefix: str) -> Column:
    """Return the value after ``prefix`` in the last segment that starts with it, ignoring the first segment."""
    return F.when(
        path.contains(f"/{prefix}"),
        first_segment(F.substring_index(path, f"/{prefix}", -1)),
    )
