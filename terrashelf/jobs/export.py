"""Export stored items and catalogs to a bucket as JSON objects."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.operators.joins import skew_aware_join
from terrashelf.plans.catalogs.rendering import split_document_texts
from terrashelf.plans.items.documents import to_storage_objects
from terrashelf.sinks.append_log import Bookmark
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.files import quarantine, write_and_read_back
from terrashelf.sinks.item_store import ItemStore
from terrashelf.sinks.keyed_table import KeyedTable
from terrashelf.sinks.objects import repartition_by_object_count, put_json_objects
from terrashelf.sources.filesystem import qualify_path
from terrashelf.workspace import checkpointed


def export_documents(
    spark: SparkSession, target: str, bucket_root: str, full_export: bool = False
) -> DataFrame:
    """Write the target's items and catalogs under ``bucket_root`` and return their ``key, size_bytes``.

    Unless ``full_export`` is set, only documents stored since the last export to that root are
    written. Items are exported first so that new catalogs never link to a missing item. Keys that
    would escape the root or are invalid for the destination are quarantined. Objects are never
    deleted from the bucket.
    """

    def export_table(
        name: str, table: KeyedTable, read: Callable[[], DataFrame], to_chunks: Callable
    ) -> DataFrame:
        bookmark = Bookmark(
            table.log,
            f"{target}/exports/progress",
            f"{name} to {qualify_path(spark, bucket_root)}",
        )
        exported_commits = bookmark.marked()
        commits = table.log.commits()
        pending_commits = [
            commit for commit in commits if commit not in exported_commits
        ]
        # A compaction adds no new data, unless one of its source commits expired before being exported.
        known_commits = exported_commits.union(commits)
        data_commits = [
            commit
            for commit in pending_commits
            if not (merged := table.merged_into(commit)) or merged - known_commits
        ]
        documents = read()
        if exported_commits and not full_export:
            documents = skew_aware_join(
                documents,
                table.log.scan(data_commits).select(*table.key),
                table.key,
                "left_semi",
            )
        manifest = write_and_read_back(
            put_json_objects(to_chunks(documents), bucket_root),
            target,
            f"exports/{name}",
        )
        bookmark.mark_read(pending_commits)
        return manifest

    items = ItemStore(spark, target).items
    catalogs = CatalogStore(spark, target)
    manifest = export_table(
        "items",
        items,
        items.read,
        lambda df: repartition_by_object_count(to_storage_objects(df)),
    )
    manifest = manifest.union(
        export_table(
            "catalogs", catalogs.document_table, catalogs.parts, catalog_pieces
        )
    )
    quarantine(
        manifest.where(F.col("size_bytes").isNull()).select("key"),
        target,
        "unsafe_keys",
    )
    return manifest.where(F.col("size_bytes").isNotNull())


def catalog_pieces(parts: DataFrame) -> DataFrame:
    """Return ``key, text`` for catalog parts. Each multipart catalog gets its own task so it does not block others."""
    parts = checkpointed(parts.where(F.col("body").isNotNull()))
    is_multipart = F.col("part_count") > 1
    single_part = repartition_by_object_count(
        parts.where(~is_multipart).selectExpr("catalog_key AS key", "body AS text")
    )
    return (
        split_document_texts(parts.where(is_multipart))
        .toDF("key", "text")
        .union(single_part)
    )
