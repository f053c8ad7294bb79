"""Spatial analysis of downloads: usage by tile, high-traffic regions and seasonal clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.graphs import connected_components
from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.usage.entries import with_tile
from terrashelf.plans.usage.totals import sum_hits_and_bytes
from terrashelf.workspace import checkpointed

QUARTERS = ("q1", "q2", "q3", "q4")

_GRID_CELL_PATTERN = r"\A-?\d{1,4},-?\d{1,4}\z"
_KMEANS_SEEDS = range(20)
_PROFILES_PER_TASK = 200_000


def aggregate_usage_by_tile(entries: DataFrame, tiles: DataFrame) -> DataFrame:
    """Aggregate monthly downloads by grid tile, with its centre, top product and share of the month's bytes."""
    per_file = with_tile(entries.groupBy("month", "folder").agg(*sum_hits_and_bytes()))
    per_product = per_file.groupBy("month", "spatial_id", "product").agg(
        *sum_hits_and_bytes(), F.count("*").alias("file_count")
    )
    per_tile = per_product.groupBy("month", "spatial_id").agg(
        *sum_hits_and_bytes(),
        F.sum("file_count").alias("file_count"),
        F.min_by("product", F.struct(-F.col("hits"), "product")).alias("top_product"),
    )
    usage_with_coords = per_tile.join(
        tiles.select(F.col("label").alias("spatial_id"), "lon", "lat"), "spatial_id"
    )
    # Each window partition has at most one row per grid tile.
    byte_share = F.try_divide("bytes", F.sum("bytes").over(Window.partitionBy("month")))
    return usage_with_coords.select(
        "month",
        "spatial_id",
        "lon",
        "lat",
        "hits",
        "bytes",
        "file_count",
        "top_product",
        byte_share.alias("byte_share"),
    )


def find_high_traffic_tiles(entries: DataFrame) -> DataFrame:
    """Return ``month, x, y, hits`` for numeric grid tiles whose hits are at or above the monthly mean."""
    tile_hits = (
        with_tile(entries)
        .groupBy("month", "spatial_id")
        .agg(F.sum("hits").alias("hits"))
    )
    cell = F.when(
        F.col("spatial_id").rlike(_GRID_CELL_PATTERN),
        F.split("spatial_id", ",").cast("array<int>"),
    )
    tiles = (
        compute_once(tile_hits, cell=cell)
        .where(F.col("cell").isNotNull())
        .groupBy("month", F.col("cell")[0].alias("x"), F.col("cell")[1].alias("y"))
        .agg(F.sum("hits").alias("hits"))
    )
    tiles = checkpointed(tiles)
    # Hits are integers, so hits >= ceil(mean) is equivalent to comparing against the exact mean.
    thresholds = tiles.groupBy("month").agg(
        F.expr("(sum(hits) + count(*) - 1) div count(*)").alias("threshold")
    )
    return (
        skew_aware_join(tiles, thresholds, "month", "inner")
        .where(F.col("hits") >= F.col("threshold"))
        .drop("threshold")
    )


def group_adjacent_tiles(tiles: DataFrame) -> DataFrame:
    """Group each month's tiles into regions connected by edges or corners, and add region totals.

    A region is identified by its first tile, ordered by x and then y.
    """
    nodes = checkpointed(
        tiles.select(F.struct("month", "x", "y").alias("node"), "hits")
    )
    preceding_neighbours = F.array(
        *(
            F.struct(
                "node.month",
                (F.col("node.x") + dx).alias("x"),
                (F.col("node.y") + dy).alias("y"),
            )
            for dx, dy in ((-1, -1), (-1, 0), (-1, 1), (0, -1))
        )
    )
    candidate_edges = nodes.select(
        F.col("node").alias("src"), F.explode(preceding_neighbours).alias("dst")
    )
    edges = candidate_edges.join(
        nodes.select(F.col("node").alias("dst")), "dst", "left_semi"
    )
    tiles_with_region = nodes.join(connected_components(edges), "node", "left").select(
        "node.*", "hits", F.coalesce("component", "node").alias("region")
    )
    region_totals = tiles_with_region.groupBy("region").agg(
        F.count("*").alias("region_tiles"), F.sum("hits").alias("region_hits")
    )
    return skew_aware_join(tiles_with_region, region_totals, "region").selectExpr(
        "month",
        "x",
        "y",
        "hits",
        "region.x AS region_x",
        "region.y AS region_y",
        "region_tiles",
        "region_hits",
    )


def build_seasonal_profiles(
    entries: DataFrame, tiles: DataFrame, min_hits: int = 50
) -> DataFrame:
    """Compute total hits and each calendar quarter's share for grid tiles with at least ``min_hits`` hits."""
    quarter = F.ceil(F.substring("month", 5, 2).cast("int") / 3)
    quarterly_shares = (
        F.try_divide(
            F.sum(F.when(quarter == number, F.col("hits")).otherwise(0)), F.sum("hits")
        ).alias(name)
        for number, name in enumerate(QUARTERS, 1)
    )
    profiles = (
        with_tile(entries)
        .groupBy("spatial_id")
        .agg(F.sum("hits").alias("hits"), *quarterly_shares)
    )
    tile_ids = tiles.select(F.col("label").alias("spatial_id"))
    return profiles.where(F.col("hits") >= min_hits).join(tile_ids, "spatial_id")


def cluster_profiles(profiles: DataFrame, cluster_count: int = 4) -> DataFrame:
    """Add ``cluster`` using k-means. Clusters are numbered from 0, ordered by their minimum ``spatial_id``."""
    profiles = checkpointed(profiles)
    distinct_profiles = profiles.groupBy(*QUARTERS).agg(
        F.count("*").alias("weight"), F.min("spatial_id").alias("first_tile")
    )
    clustered = _cluster_distinct_profiles(distinct_profiles, cluster_count)
    # Collects at most cluster_count rows to the driver.
    cluster_rows = clustered.groupBy("group").agg(F.min("first_tile")).collect()
    sorted_labels = [label for label, _ in sorted(cluster_rows, key=lambda row: row[1])]
    cluster_id = F.array_position(F.lit(sorted_labels), F.col("group")) - 1
    assignments = clustered.select(*QUARTERS, cluster_id.cast("int").alias("cluster"))
    return skew_aware_join(profiles, assignments, QUARTERS).select(
        *profiles.columns, "cluster"
    )


def _cluster_distinct_profiles(
    distinct_profiles: DataFrame, cluster_count: int
) -> DataFrame:
    """Assign each distinct profile a cluster label in ``group``, ensuring no cluster is empty."""
    profile_count = distinct_profiles.count()
    if profile_count <= cluster_count:
        return distinct_profiles.withColumn("group", F.col("first_tile"))
    # K-means initialization samples by row position, so fixed partitioning and ordering make it deterministic.
    sorted_profiles = distinct_profiles.repartition(
        profile_count // _PROFILES_PER_TASK + 1, *QUARTERS
    ).sortWithinPartitions(*QUARTERS)
    feature_vectors = checkpointed(
        sorted_profiles.withColumn("features", array_to_vector(F.array(*QUARTERS)))
    )
    for seed in _KMEANS_SEEDS:
        kmeans = KMeans(
            k=cluster_count,
            weightCol="weight",
            predictionCol="group",
            seed=seed,
            tol=1e-9,
            maxIter=1000,
        )
        model = kmeans.fit(feature_vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == cluster_count:
            return model.transform(feature_vectors)
    raise RuntimeError(
        f"k-means left a cluster empty with each of {len(_KMEANS_SEEDS)} seeds"
    )
