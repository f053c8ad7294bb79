"""Periodic, incremental catalog refresh driven by dataset notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.operators.joins import bloom_prefilter
from terrashelf.plans.catalogs.tree import (
    EDGE_COLUMNS,
    chain_steps,
    member_rel,
    summarise_catalogs,
)
from terrashelf.plans.items.messages import get_notified_datasets, classify_deliveries
from terrashelf.sinks.append_log import AppendLog, Bookmark
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.keyed_table import KeyedTable
from terrashelf.streaming.runner import compact_tables_if_needed, run_stream
from terrashelf.workspace import checkpointed, run_concurrently

_CATALOG_KEY_COLUMNS = ["catalog_key", "level"]
_LINK_KEY_COLUMNS = [*_CATALOG_KEY_COLUMNS, "target_key"]
_COUNTS_SCHEMA = "child_count bigint, dataset_count bigint, updated_at timestamp"


def refresh_catalogs(
    deliveries_df: DataFrame, config: ArchiveConfig, target: str, source: str = "queue"
) -> DataFrame:
    """Ingest the dataset notifications received since the last run, then write each affected catalog once.

    Existing links in the store are preserved. Returns one row per catalog and level, with the
    ``child_count`` and ``dataset_count`` derived from notifications and ``updated_at``, the time of the
    latest notification. Each delivery ``source`` has its own name and tracks its progress separately.
    """
    spark = deliveries_df.sparkSession
    dataset_log = AppendLog(
        spark,
        f"{target}/refresh/datasets",
        "object_key string, last_received_at timestamp",
    )
    count_store = _CatalogCountStore(spark, f"{target}/refresh")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        dataset_log.append(
            get_notified_datasets(
                classify_deliveries(repartition_small_scan(batch_df), config), config
            )
        )

    run_stream(deliveries_df, target, f"refresh-{source}", process_batch)

    bookmark = Bookmark(dataset_log, f"{target}/refresh/progress", "counts")
    if unread := bookmark.unread():
        notified_df = (
            dataset_log.scan(unread)
            .groupBy("object_key")
            .agg(F.max("last_received_at").alias("updated_at"))
        )
        chains_df = count_store.chains_of(checkpointed(notified_df), config)
        edges_df = checkpointed(chains_df.select(*EDGE_COLUMNS).distinct())
        members_df = edges_df.select(
            "catalog_key", member_rel().alias("rel"), "target_key"
        )
        CatalogStore(spark, target).merge(
            checkpointed(summarise_catalogs(edges_df)), members_df, config
        )
        count_store.count(chains_df)
        bookmark.mark_read(unread)
    return count_store.counts.read().drop("run_no")


class _CatalogCountStore:
    """State tables for the per-catalog counts and the chains and links that they already include.

    Each run commits by writing the counts last. Chains and links with a higher ``run_no`` than any
    count row come from an interrupted run and still need to be counted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def create_table(
            name: str,
            string_columns: list[str],
            key_columns: list[str],
            *extra_ddl: str,
        ) -> KeyedTable:
            schema = ", ".join(
                [
                    *(f"{column} string" for column in string_columns),
                    *extra_ddl,
                    "run_no bigint",
                ]
            )
            return KeyedTable(spark, f"{folder}/{name}", schema, key_columns)

        self.chains = create_table(
            "chains", ["object_key", *EDGE_COLUMNS], ["object_key"]
        )
        self.links = create_table("counted_links", _LINK_KEY_COLUMNS, _LINK_KEY_COLUMNS)
        self.counts = create_table(
            "counts", _CATALOG_KEY_COLUMNS, _CATALOG_KEY_COLUMNS, _COUNTS_SCHEMA
        )
        self.last_run = (
            self.counts.exists() and self.counts.read().agg(F.max("run_no")).first()[0]
        ) or 0

    def chains_of(self, notified_df: DataFrame, config: ArchiveConfig) -> DataFrame:
        """Return the datasets' catalog edges. Only new datasets, flagged ``is_new``, are matched against templates."""
        stored_df = self._counted(self.chains, notified_df)
        new_df = chain_steps(
            notified_df.join(stored_df, "object_key", "left_anti"), config
        ).where("problem IS NULL")
        existing_df = stored_df.join(notified_df, "object_key").withColumn(
            "is_new", F.lit(False)
        )
        return checkpointed(
            existing_df.unionByName(
                new_df.drop("problem").withColumn("is_new", F.lit(True))
            )
        )

    def count(self, chains_df: DataFrame) -> None:
        """Add the new links and datasets in ``chains_df`` to the per-catalog counts."""
        new_links_df = chains_df.where("is_new").select(*_LINK_KEY_COLUMNS).distinct()
        new_links_df = checkpointed(
            new_links_df.join(
                self._counted(self.links, new_links_df), _LINK_KEY_COLUMNS, "left_anti"
            )
        )
        datasets_df = chains_df.select(
            *_CATALOG_KEY_COLUMNS, "object_key", "updated_at", "is_new"
        ).distinct()
        combined_df = self._counted(self.counts, chains_df).join(
            chains_df.select(*_CATALOG_KEY_COLUMNS).distinct(),
            _CATALOG_KEY_COLUMNS,
            "left_semi",
        )
        increment_dfs = new_links_df.withColumn(
            "child_count", F.lit(1)
        ), datasets_df.withColumn("dataset_count", F.expr("int(is_new)"))
        for increment_df in increment_dfs:
            combined_df = combined_df.unionByName(
                increment_df, allowMissingColumns=True
            )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("child_count", "dataset_count")
        )
        counts_df = combined_df.groupBy(*_CATALOG_KEY_COLUMNS).agg(
            *sum_exprs, F.max("updated_at").alias("updated_at")
        )

        run_columns = {"run_no": F.lit(self.last_run + 1)}
        run_concurrently(
            chains_df.sparkSession,
            lambda: self.chains.upsert(
                chains_df.where("is_new").withColumns(run_columns)
            ),
            lambda: self.links.upsert(new_links_df.withColumns(run_columns)),
        )
        self.counts.upsert(counts_df.withColumns(run_columns))
        compact_tables_if_needed([self.chains, self.links, self.counts])

    def _counted(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Read rows from committed runs, Bloom-filtered to the keys in ``keys_df``. False positives may remain."""
        if not self.last_run:
            return table.read().limit(0).drop("run_no")
        return bloom_prefilter(
            table.read().where(F.col("run_no") <= self.last_run), keys_df, table.key
        ).drop("run_no")
