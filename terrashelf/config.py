"""Site settings and the ordered product list.

Configuration is maintained manually and does not grow with the archive. It is stored as plain objects
and compiled into column expressions, so matching a key to its product never requires a join.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The product list is embedded in every query plan, so its size is capped. The Spark setting overrides the limit.
MAX_PRODUCTS = 2000
MAX_PRODUCTS_SETTING = "spark.terrashelf.maxProducts"
# Tile corner order that produces a non-self-intersecting ring.
DEFAULT_CORNER_ORDER = ("ll", "lr", "ur", "ul")
# Alternative config file keys, mapped to their canonical names.
_ALIASES = {
    "aws-domain": "base_url",
    "root-catalog": "root_catalog",
    "aus-extent": "extent",
}


@dataclass(frozen=True)
class Extent:
    """Spatial (west, south, east, north) and temporal (start, end) bounds. None means unbounded."""

    spatial: tuple[float | None, ...] | None = None
    temporal: tuple[str | None, ...] | None = None

    def overridden_by(self, overrides: Mapping[str, Any] | None) -> Extent:
        """Return a copy of this extent with any spatial or temporal bounds from ``overrides`` applied."""
        spatial, temporal = (
            (overrides or {}).get(name) for name in ("spatial", "temporal")
        )
        return Extent(
            self.spatial if spatial is None else tuple(spatial),
            (
                self.temporal
                if temporal is None
                else tuple(_format_time_bound(bound) for bound in temporal)
            ),
        )


@dataclass(frozen=True)
class License:
    """License metadata. Items use the full name and copyright; collections use the short name."""

    name: str | None = None
    short_name: str | None = None
    copyright: str | None = None


@dataclass(frozen=True)
class Product:
    """A group of datasets that share a key prefix.

    ``templates`` holds one path template per catalog level, top level first. ``extent`` falls back to
    the site defaults. Empty optional fields are normalized to None.
    """

    ord: int
    name: str
    prefix: str
    description: str
    templates: tuple[str, ...]
    extent: Extent
    suite: str | None = None
    version: str | None = None
    keywords: tuple[str, ...] | None = None
    providers: tuple[Mapping[str, Any], ...] | None = None


@dataclass(frozen=True)
class ArchiveConfig:
    """Job configuration for one archive. If several products match, the first takes precedence.

    ``corner_order`` is the footprint vertex order for datasets that define no valid area. With ``any_crs``,
    the converters accept every supported CRS rather than only the archive's standard ones.
    """

    bucket: str
    base_url: str
    root_catalog: str
    homepage: str
    contact_name: str
    license: License
    extent: Extent
    products: tuple[Product, ...]
    corner_order: tuple[str, ...] = DEFAULT_CORNER_ORDER
    any_crs: bool = False

    @classmethod
    def from_mapping(
        cls, site: Mapping[str, Any], max_products: int = MAX_PRODUCTS
    ) -> ArchiveConfig:
        """Build the config from a mapping of site settings, with the product list under ``products``."""
        extent = Extent().overridden_by(site.get("extent"))
        products = [
            _parse_product(raw_product, position, extent)
            for position, raw_product in enumerate(site["products"], 1)
        ]
        if len(products) > max_products:
            raise ValueError(
                f"an archive may configure at most {max_products} products; see {MAX_PRODUCTS_SETTING}"
            )
        corner_order = tuple(site.get("corner_order", DEFAULT_CORNER_ORDER))
        if sorted(corner_order) != sorted(DEFAULT_CORNER_ORDER):
            raise ValueError(
                f"corner_order must name each of {', '.join(DEFAULT_CORNER_ORDER)} once"
            )
        raw_license = site["license"]
        return cls(
            bucket=site["bucket"],
            base_url=site["base_url"],
            root_catalog=site.get("root_catalog", f"{site['base_url']}/catalog.json"),
            homepage=site["homepage"],
            contact_name=site["contact_name"],
            license=License(
                raw_license.get("name"),
                raw_license.get("short_name"),
                raw_license.get("copyright"),
            ),
            extent=extent,
            products=tuple(sorted(products, key=lambda product: product.ord)),
            corner_order=corner_order,
            any_crs=bool(site.get("any_crs")),
        )

    @classmethod
    def from_yaml(
        cls, text: str, bucket: str | None = None, max_products: int = MAX_PRODUCTS
    ) -> ArchiveConfig:
        """Parse the config from YAML text. If provided, ``bucket`` overrides the configured bucket."""
        site = {
            _ALIASES.get(name, name): value
            for name, value in yaml.safe_load(text).items()
        }
        if "contact" in site:
            site["contact_name"] = site["contact"]["name"]
        try:
            return cls.from_mapping(
                site | {"bucket": bucket} if bucket else site, max_products
            )
        except KeyError as error:
            raise ValueError(f"the configuration lacks the setting {error}") from None

    @classmethod
    def from_tables(
        cls, site_config: DataFrame, product_config: DataFrame | None = None
    ) -> ArchiveConfig:
        """Load the config from the configuration tables, collecting at most one row over each table's limit."""
        sites = _collect_records(site_config, 2)
        if len(sites) != 1:
            raise ValueError("site_config must hold exactly one row")
        max_products = get_product_limit(site_config.sparkSession)
        products = (
            []
            if product_config is None
            else _collect_records(product_config, max_products + 1)
        )
        return cls.from_mapping({**sites[0], "products": products}, max_products)


def get_product_limit(spark: SparkSession) -> int:
    """Return the maximum number of products allowed by the session config."""
    return int(spark.conf.get(MAX_PRODUCTS_SETTING, str(MAX_PRODUCTS)))


def _collect_records(df: DataFrame, limit: int) -> list[dict[str, Any]]:
    return [
        json.loads(row_json)
        for (row_json,) in df.select(F.to_json(F.struct("*"))).take(limit)
    ]


def _parse_product(
    raw_product: Mapping[str, Any], position: int, default_extent: Extent
) -> Product:
    if not raw_product.get("catalog_structure"):
        raise ValueError(
            f"product {raw_product.get('name')!r} needs at least one catalog template"
        )
    return Product(
        ord=raw_product.get("ord", position),
        name=raw_product["name"],
        prefix=raw_product["prefix"],
        description=raw_product["description"],
        templates=tuple(raw_product["catalog_structure"]),
        extent=default_extent.overridden_by(raw_product.get("extent")),
        suite=raw_product.get("product_suite") or None,
        version=str(raw_product["version"]) if raw_product.get("version") else None,
        keywords=tuple(raw_product.get("keywords") or ()) or None,
        providers=tuple(raw_product.get("providers") or ()) or None,
    )


def _format_time_bound(bound: Any) -> str | None:
    """Format a time bound as a string for catalogs, since YAML parses unquoted timestamps into objects."""
    return bound.isoformat() if hasattr(bound, "isoformat") else bound
