"""Parse uploaded YAML dataset metadata into typed, validated rows.

A key's *current* upload is its latest one. A *valid* dataset is a current upload that passes validation;
there is no fallback to an older upload when the current one is invalid.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from terrashelf.functions.crs import parse_standard_crs
from terrashelf.functions.keys import folder_of
from terrashelf.functions.times import (
    parse_timestamp,
    truncate_to_seconds,
    format_with_offset,
)
from terrashelf.functions.yaml_text import YamlField, from_yaml
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.sources.schemas import UPLOAD_ORDER_COLUMNS

# The media type of every band asset in an item.
ASSET_MEDIA_TYPE = "image/vnd.stac.geotiff; cloud-optimized=true"
# Partner uploads take precedence on timestamp ties. The archive's own uploads have a null ``from_partner``.
LATEST_COMBINED_UPLOAD_ORDER = ("uploaded_at", "from_partner", "upload_id")
CORNERS = ("ll", "lr", "ul", "ur")

_TEXT = StringType()
_RINGS = ArrayType(ArrayType(ArrayType(DoubleType())))


def _corners_schema(*axes: str) -> StructType:
    point = StructType([StructField(axis, DoubleType()) for axis in axes])
    return StructType([StructField(corner, point) for corner in CORNERS])


FIELDS = (
    YamlField("dataset_id", "id", _TEXT),
    YamlField("product_type", "product_type", _TEXT),
    YamlField("platform", "platform.code", _TEXT),
    YamlField("instrument", "instrument.name", _TEXT),
    YamlField("file_format", "format.name", _TEXT),
    YamlField("creation_dt", "creation_dt", _TEXT),
    YamlField("from_dt", "extent.from_dt", _TEXT),
    YamlField("center_dt", "extent.center_dt", _TEXT),
    YamlField("to_dt", "extent.to_dt", _TEXT),
    YamlField("corners", "extent.coord", _corners_schema("lon", "lat")),
    YamlField("spatial_reference", "grid_spatial.projection.spatial_reference", _TEXT),
    YamlField(
        "tile_corners",
        "grid_spatial.projection.geo_ref_points",
        _corners_schema("x", "y"),
    ),
    YamlField("has_valid_data", "grid_spatial.projection.valid_data", BooleanType()),
    YamlField("valid_data", "grid_spatial.projection.valid_data.coordinates", _RINGS),
    YamlField("bands", "image.bands", MapType(_TEXT, StructType().add("path", _TEXT))),
    YamlField("sources", "lineage.source_datasets", MapType(_TEXT, _TEXT)),
)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Replace ``yaml_text`` with all ``FIELDS``, ``parse_error`` and ``unparsed_text``.

    A stored ``metadata_table`` is returned unchanged, so it can be used wherever uploads are expected.
    """
    if "parse_error" in uploads.columns:
        return uploads
    return uploads.select("*", F.inline(F.array(from_yaml("yaml_text", FIELDS)))).drop(
        "yaml_text"
    )


def metadata_table(uploads: DataFrame) -> DataFrame:
    """Parse uploads and add the ``parsed`` flag, timestamps, and band and source counts.

    ``is_current`` and the bounding box are also top-level columns, so filters on them can be pushed down.
    """
    return _with_is_current(uploads, parse_uploads).withColumns(
        {
            **_declared_bbox(),
            "parsed": F.col("parse_error").isNull(),
            "created_at": parse_timestamp(F.col("creation_dt")),
            "center_at": parse_timestamp(F.col("center_dt")),
            "band_count": F.array_size(F.map_keys("bands")),
            "source_count": F.array_size(F.map_keys("sources")),
        }
    )


def _all_not_null(*columns: str) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def validated_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads and add ``status``: the first validation error that prevents conversion, or ``ok``."""
    has_required_fields = _all_not_null(
        "dataset_id",
        "product_type",
        "center_dt",
        "spatial_reference",
        "bands",
        *(
            f"corners.{corner}.{axis}"
            for corner in ("ll", "ur")
            for axis in ("lon", "lat")
        ),
    ) & F.expr("forall(map_values(bands), band -> band.path IS NOT NULL)")
    has_rings = F.expr(
        """size(valid_data) > 0 AND forall(valid_data, ring -> size(ring) > 0 AND forall(ring, point ->
        size(point) = 2 AND get(point, 0) IS NOT NULL AND get(point, 1) IS NOT NULL))"""
    )
    has_tile_corners = _all_not_null(
        *(f"tile_corners.{corner}.{axis}" for corner in CORNERS for axis in "xy")
    )
    has_geometry = F.when(
        F.col("has_valid_data"), has_rings.eqNullSafe(True)
    ).otherwise(has_tile_corners)
    status = (
        F.when(F.col("parse_error").isNotNull(), "bad_yaml")
        .when(~has_required_fields, "missing_field")
        .when(parse_timestamp(F.col("center_dt")).isNull(), "bad_time")
        .when(~has_geometry, "bad_geometry")
        .when(parse_standard_crs("spatial_reference").isNull(), "unsupported_crs")
        .otherwise("ok")
    )
    return compute_once(parse_uploads(uploads), status=status)


def validation_report(uploads: DataFrame) -> DataFrame:
    """Return ``upload_id, object_key, is_current, status`` for every upload."""
    return _with_is_current(uploads, validated_uploads).select(
        "upload_id", "object_key", "is_current", "status"
    )


def _with_is_current(
    uploads: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    current_ids = get_latest_per_key(
        uploads, ["object_key"], UPLOAD_ORDER_COLUMNS
    ).select("upload_id", F.lit(True).alias("current"))
    flagged = parse(uploads).join(current_ids, "upload_id", "left")
    return flagged.withColumn("is_current", F.col("current").isNotNull()).drop(
        "current"
    )


def get_current_datasets(
    uploads: DataFrame, partner_uploads: DataFrame | None = None
) -> DataFrame:
    """Select and validate each key's latest upload, from the archive or a partner. Older ones are never parsed."""
    if partner_uploads is not None:
        aligned_partner_uploads = (
            parse_uploads(partner_uploads)
            if "parse_error" in uploads.columns
            else partner_uploads
        )
        all_uploads = uploads.unionByName(
            aligned_partner_uploads.withColumn("from_partner", F.lit(True)),
            allowMissingColumns=True,
        )
        return validated_uploads(
            get_latest_per_key(
                all_uploads, ["object_key"], LATEST_COMBINED_UPLOAD_ORDER
            )
        )
    if "is_current" in uploads.columns:
        return validated_uploads(uploads.where("is_current"))
    return validated_uploads(
        get_latest_per_key(uploads, ["object_key"], UPLOAD_ORDER_COLUMNS)
    )


def get_valid_datasets(uploads: DataFrame) -> DataFrame:
    """Return the current uploads whose status is ``ok``."""
    return get_current_datasets(uploads).where(F.col("status") == "ok")


def with_bbox_and_datetime(datasets: DataFrame) -> DataFrame:
    """Add the declared bounding box and the centre time, as a string with UTC offset (``datetime``) and a timestamp."""
    center_dt = F.col("center_dt")
    return datasets.withColumns(
        {
            **_declared_bbox(),
            "datetime": format_with_offset(center_dt),
            "center_at": truncate_to_seconds(parse_timestamp(center_dt)),
        }
    )


def _declared_bbox() -> dict[str, Column]:
    field_paths = {
        "west": "ll.lon",
        "south": "ll.lat",
        "east": "ur.lon",
        "north": "ur.lat",
    }
    return {side: F.col(f"corners.{path}") for side, path in field_paths.items()}


def assets(datasets: DataFrame) -> DataFrame:
    """Explode datasets into one row per band, adding ``band, href, media_type, asset_key, band_count``.

    ``asset_key`` is the image's expected key in the bucket, or null for an external image.
    """
    folder = folder_of(F.col("object_key"))
    with_band_count = compute_once(
        datasets.drop("band_count"),
        band_count=F.size("bands").cast("bigint"),
        _folder=folder,
    )
    href = F.col("file.path")
    asset_key = F.when(~href.contains("://"), F.concat("_folder", F.lit("/"), href))
    return (
        with_band_count.select("*", F.explode("bands").alias("band", "file"))
        .withColumns(
            {
                "href": href,
                "media_type": F.lit(ASSET_MEDIA_TYPE),
                "asset_key": asset_key,
            }
        )
        .drop("file", "_folder")
    )
