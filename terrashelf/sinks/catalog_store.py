"""Storage for catalog documents and a table of their links."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.json_edits import remove_array_elements
from terrashelf.operators.joins import broadcast_if_small, skew_aware_join
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.plans.catalogs import changes, published, rendering
from terrashelf.sinks.keyed_table import KeyedTable
from terrashelf.workspace import checkpointed, run_concurrently

# write_id and written_at distinguish imported versions and are null in rendered documents.
_DOCUMENTS_SCHEMA = "catalog_key string, write_id bigint, written_at timestamp, part_no int, part_count int, body string"
# level is null in imported catalogs. A catalog without links has a single placeholder row of nulls.
_LINKS_SCHEMA = (
    "catalog_key string, level string, rel string, href string, target_key string"
)


@dataclass(frozen=True)
class CatalogStore:
    """The ``catalogs/documents`` and ``catalogs/links`` tables under ``target``, both upserted by catalog key."""

    spark: SparkSession
    target: str
    links_per_part: int = rendering.LINKS_PER_PART

    @property
    def document_table(self) -> KeyedTable:
        """The parts of each catalog's document, or all its imported versions."""
        return KeyedTable(
            self.spark,
            f"{self.target}/catalogs/documents",
            _DOCUMENTS_SCHEMA,
            ["catalog_key"],
        )

    @property
    def link_table(self) -> KeyedTable:
        """The links in each catalog's current document."""
        return KeyedTable(
            self.spark, f"{self.target}/catalogs/links", _LINKS_SCHEMA, ["catalog_key"]
        )

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        """The document and link tables."""
        return self.document_table, self.link_table

    def adopt(self, versions: DataFrame) -> None:
        """Seed an empty store by importing previously published documents in the ``catalog_docs`` schema."""
        self.document_table.seed(
            versions.withColumns({"part_no": F.lit(0), "part_count": F.lit(1)})
        )

    def parts(self) -> DataFrame:
        """Return the parts of each catalog's current document."""
        return get_latest_per_key(
            self.document_table.read(),
            ["catalog_key", "part_no"],
            published.LATEST_WRITE_ORDER,
        )

    def links(self, config: ArchiveConfig) -> DataFrame:
        """Return ``catalog_key, level, rel, href, target_key`` for the links in all current documents."""
        self._index_adopted_links(config)
        return self.link_table.read()

    def write(
        self, catalogs: DataFrame, links: DataFrame, config: ArchiveConfig
    ) -> None:
        """Upsert ``catalogs`` as documents containing ``links``, leaving other catalogs unchanged."""
        self._index_adopted_links(config)
        writers = self.write_documents, self.write_links
        run_concurrently(
            self.spark,
            *(partial(writer, catalogs, links, config) for writer in writers),
        )

    def write_documents(
        self, catalogs: DataFrame, links: DataFrame, config: ArchiveConfig
    ) -> None:
        """Render and upsert only the documents. Use ``write`` to update both tables."""
        parts = rendering.render_parts(catalogs, links, config, self.links_per_part)
        self.document_table.upsert(
            parts.withColumns(dict.fromkeys(published.LATEST_WRITE_ORDER, F.lit(None)))
        )

    def write_links(
        self, catalogs: DataFrame, links: DataFrame, config: ArchiveConfig
    ) -> None:
        """Upsert only the links. Use ``write`` to update both tables."""
        self.link_table.upsert(rendering.all_links(catalogs, links, config))

    def merge(
        self, catalogs: DataFrame, members: DataFrame, config: ArchiveConfig
    ) -> None:
        """Rewrite ``catalogs`` with new ``members`` merged into their existing links."""
        merged_links = checkpointed(
            changes.merge_links(catalogs, self.links(config), members, config.base_url)
        )
        self.write(
            checkpointed(changes.with_child_count(catalogs, merged_links)),
            merged_links,
            config,
        )

    def unlink(self, dead_links: DataFrame, config: ArchiveConfig) -> None:
        """Remove links matching on ``catalog_key, rel, target_key``, regardless of how their hrefs are written.

        All other document content is preserved verbatim, and other catalogs are unchanged. The link
        table is updated last, so it still shows the pending removals after an interrupted run.
        """
        link_keys = ["catalog_key", "rel", "target_key"]
        part_keys = ["catalog_key", "part_no"]
        flagged_links = checkpointed(
            dead_links.select(*link_keys, F.lit(True).alias("is_dead")).distinct()
        )
        if flagged_links.isEmpty():
            return
        affected_catalogs = broadcast_if_small(
            flagged_links.select("catalog_key").distinct()
        )
        parts = checkpointed(
            skew_aware_join(self.parts(), affected_catalogs, "catalog_key", "left_semi")
        )
        matched_links = skew_aware_join(
            published.extract_document_links(parts, config.base_url),
            flagged_links,
            link_keys,
            "left_semi",
        )
        link_positions = matched_links.groupBy(*part_keys).agg(
            F.collect_list("link_no").alias("places")
        )
        updated_parts = parts.join(link_positions, part_keys, "left").withColumn(
            "body", remove_array_elements("body", "links", "places")
        )
        links = skew_aware_join(
            skew_aware_join(
                self.links(config), affected_catalogs, "catalog_key", "left_semi"
            ),
            flagged_links,
            link_keys,
        )
        remaining_links = checkpointed(links.where(F.col("is_dead").isNull()))
        nonempty_catalogs = remaining_links.select("catalog_key").distinct()
        empty_catalogs = (
            flagged_links.select("catalog_key")
            .distinct()
            .join(nonempty_catalogs, "catalog_key", "left_anti")
        )
        self.document_table.upsert(updated_parts)
        self.link_table.upsert(
            remaining_links.unionByName(empty_catalogs, allowMissingColumns=True)
        )

    def delete(self, catalog_keys: DataFrame) -> None:
        """Delete the given catalogs, including all their versions."""
        run_concurrently(
            self.spark,
            *(
                partial(table.delete, catalog_keys)
                for table in self.tables
                if table.exists()
            ),
        )

    def _index_adopted_links(self, config: ArchiveConfig) -> None:
        if self.document_table.exists() and not self.link_table.exists():
            links = published.extract_document_links(
                self.parts(), config.base_url, keep_empty=True
            )
            self.link_table.upsert(links.withColumn("level", F.lit(None)))
