"""Propose configuration for datasets that match no configured product.

A key's folder is parsed as a fixed prefix followed by segments that vary between datasets:
``name_<number>``, ``<number>_<number>``, a date or a year. Replacing their values with placeholders
gives the key's *layout*, and a prefix's templates are derived from its most common layout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.keys import folder_of
from terrashelf.functions.products import any_match, contains
from terrashelf.operators.evaluation import compute_once
from terrashelf.plans.inventory.objects import get_metadata_keys

_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"
# Maps the regex for each kind of variable segment to its replacement template.
_SEGMENT_TEMPLATES = {
    rf"([a-z]+)_{_NUMBER_PATTERN}": "$1_{$1}",
    rf"{_NUMBER_PATTERN}_{_NUMBER_PATTERN}": "{x}_{y}",
    r"\d{4}-\d\d-\d\d": "{year:4}-{month:2}-{day:2}",
    r"(?:19|20)\d\d": "{year:4}",
}
_VARIABLE_SEGMENT_PATTERN = f"(?:{'|'.join(_SEGMENT_TEMPLATES)})(?![^/])"


def propose_products(inventory: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Propose a ``catalog_structure`` for each unconfigured ``prefix``, with one template per variable level.

    ``fitting_count`` of the prefix's ``dataset_count`` datasets match the proposed layout. They would produce
    ``catalog_count`` item catalogs, the largest with ``largest_catalog`` items. ``level_sizes`` reports
    those two metrics per level, to help decide where to truncate the template list. Datasets without
    a folder cannot have a catalog, so they get an empty prefix and no templates.
    """
    key = F.col("object_key")
    folder = folder_of(key)
    parsed_keys = compute_once(
        get_metadata_keys(inventory.where(~any_match(key, config.products, contains))),
        prefix=F.regexp_extract(
            folder, rf"(?is)\A(.+?)(?:/{_VARIABLE_SEGMENT_PATTERN}|\z)", 1
        ),
        varying=F.regexp_extract(
            folder, rf"(?is)(?<=.)((?:/{_VARIABLE_SEGMENT_PATTERN})++)", 1
        ),
    )
    leaf_counts = parsed_keys.groupBy("prefix", "varying").agg(
        F.count("*").alias("datasets"), F.min(key).alias("example_key")
    )
    depths = "sequence(2, greatest(size(split(varying, '/')), 2))"
    level_paths = F.posexplode(
        F.expr(f"transform({depths}, n -> substring_index(varying, '/', n))")
    )
    exploded = leaf_counts.select(
        "*",
        _infer_layout(F.col("varying")).alias("layout"),
        level_paths.alias("level", "catalog"),
    )
    example_key = F.min("example_key").alias("example_key")
    catalogs = exploded.groupBy("prefix", "layout", "level", "catalog").agg(
        F.sum("datasets").alias("datasets"), example_key
    )
    sizes = F.struct(
        "level",
        F.count("*").alias("catalog_count"),
        F.max("datasets").alias("largest_catalog"),
    )
    by_level = catalogs.groupBy("prefix", "layout", "level")
    levels = by_level.agg(
        F.sum("datasets").alias("datasets"), sizes.alias("sizes"), example_key
    )
    sorted_sizes = F.sort_array(F.collect_list("sizes")).alias("sizes")
    layouts = levels.groupBy("prefix", "layout", "datasets").agg(
        sorted_sizes, example_key
    )

    most_common = F.max(F.struct("datasets", "layout", "sizes", "example_key"))
    proposals = layouts.groupBy("prefix").agg(
        F.sum("datasets").alias("dataset_count"), most_common.alias("best")
    )
    has_folder = F.col("prefix") != ""
    leaf_sizes = F.element_at("best.sizes", -1)
    metrics = {"fitting_count": F.col("best.datasets")}
    metrics |= {name: leaf_sizes[name] for name in ("catalog_count", "largest_catalog")}
    templates = _build_templates(F.col("prefix"), F.col("best.layout"))
    return proposals.select(
        "prefix",
        F.when(has_folder, F.to_json(templates))
        .otherwise("[]")
        .alias("catalog_structure"),
        "dataset_count",
        *(
            F.when(has_folder, metric).otherwise(0).alias(name)
            for name, metric in metrics.items()
        ),
        F.when(has_folder, F.to_json("best.sizes"))
        .otherwise("[]")
        .alias("level_sizes"),
        "best.example_key",
    )


def _infer_layout(variable_path: Column) -> Column:
    layout = F.lower(variable_path)
    for pattern, template in _SEGMENT_TEMPLATES.items():
        layout = F.regexp_replace(layout, f"(?<=/){pattern}(?![^/])", template)
    return layout


def _build_templates(prefix: Column, layout: Column) -> Column:
    """Build one template per layout level, or one for the prefix itself if the layout is empty.

    A template starting with a placeholder would match too early in the key, so the prefix is prepended.
    """
    levels = F.split(F.substr(layout, F.lit(2)), "/")
    template_prefix = F.when(
        layout.startswith("/{"), F.concat(prefix, F.lit("/"))
    ).otherwise("")
    templates = F.transform(
        levels,
        lambda _, i: F.concat(
            template_prefix, F.array_join(F.slice(levels, 1, i + 1), "/")
        ),
    )
    return F.when(layout == "", F.array(prefix)).otherwise(templates)
