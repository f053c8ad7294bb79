"""Jobs that build, update, repair and purge the catalogs in a store.

Catalogs are always written in batch, never per message, to avoid concurrent writes to the same document.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.config import ArchiveConfig
from terrashelf.functions.times import parse_time_argument
from terrashelf.operators.joins import skew_aware_join, bloom_prefilter
from terrashelf.operators.sequences import assign_batches
from terrashelf.plans.catalogs import changes
from terrashelf.plans.catalogs.published import is_member_link
from terrashelf.plans.catalogs.rendering import member_links
from terrashelf.plans.catalogs.tree import CatalogTree
from terrashelf.plans.inventory import key_lists, objects
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.files import quarantine, write_and_read_back
from terrashelf.sources.files import create_key_list, read_line_files
from terrashelf.workspace import checkpointed, run_concurrently

# Maximum number of keys per object store delete request.
DELETES_PER_BATCH = 1000


def build_catalogs(
    config: ArchiveConfig,
    store: CatalogStore,
    *,
    key_files: DataFrame | str | None = None,
    keys: Sequence[str] = (),
    inventory: DataFrame | None = None,
    from_date: str | None = None,
    merge: bool = False,
    strict: bool = False,
    dry_run: bool = False,
) -> CatalogTree:
    """Build the catalogs for a set of datasets and write them to the store.

    Datasets come from the first source provided: ``key_files`` (a path to text files with one key
    per line, or ``key_lists`` rows), then ``keys``, then ``inventory``. ``from_date`` filters the
    inventory to datasets modified after that date.

    By default each catalog overwrites the stored one, dropping links to datasets outside this run.
    ``merge`` preserves those links and should be used for incremental runs. Invalid lines, keys that
    do not match a template and conflicting catalogs are quarantined; with ``strict``, any of them
    fails the job before it writes. With ``dry_run``, nothing is written to the target.
    """
    modified_after = None if from_date is None else parse_time_argument(from_date)
    lines = (
        read_line_files(store.spark, key_files, "keys")
        if isinstance(key_files, str)
        else key_files
    )
    if lines is None and keys:
        lines = create_key_list(store.spark, keys)

    if lines is not None:
        tree = CatalogTree.build(key_lists.get_valid_keys(lines, config), config)
        rejected = {"key_lines": key_lists.get_rejected_lines(lines, config)}
    elif inventory is not None:
        tree = CatalogTree.build(
            objects.get_dataset_keys(inventory, config, modified_after), config
        )
        rejected = {}
    else:
        raise ValueError("give key files, keys or an inventory")
    if strict:
        if lines is not None and (line := rejected["key_lines"].first()):
            raise ValueError(
                f"no catalog can be built for {line.object_key!r}: {line.reason}"
            )
        tree.check()
    if not dry_run:
        _publish(tree, config, store, merge, **rejected)
    return tree


def _publish(
    tree: CatalogTree,
    config: ArchiveConfig,
    store: CatalogStore,
    merge: bool = False,
    **rejected: DataFrame,
) -> None:
    def write_catalogs() -> None:
        if merge:
            store.merge(tree.catalogs(), tree.members(), config)
        else:
            store.write(tree.catalogs(), member_links(tree.members(), config), config)

    run_concurrently(
        store.spark,
        write_catalogs,
        *_build_quarantine_actions(tree, store.target, **rejected),
    )


def _build_quarantine_actions(
    tree: CatalogTree, target: str, **rejected: DataFrame
) -> list[Callable[[], None]]:
    """Return callables that quarantine the tree's rejected keys and conflicts, plus any ``rejected`` rows."""
    rejected |= {
        "catalog_keys": tree.rejected_keys(),
        "catalog_conflicts": tree.conflicts(),
    }
    return [partial(quarantine, df, target, name) for name, df in rejected.items()]


def repair_catalogs(
    inventory: DataFrame, config: ArchiveConfig, store: CatalogStore
) -> DataFrame:
    """Restore missing links, remove dangling ones, and report the catalogs created, changed or pruned.

    Ancestor catalogs of the inventory's items are updated to list exactly those items, preserving
    license and external links. Other catalogs, such as manually maintained ones or those with no items
    left, are kept but have their dangling links removed. Correct catalogs are not rewritten.
    """
    tree = CatalogTree.build(
        objects.get_converted_dataset_keys(inventory, config), config
    )
    stored_links = store.links(config)
    actions = checkpointed(changes.dry_run_report(stored_links, tree))
    report = actions.where(F.col("action").isin("create", "change"))
    to_repair = skew_aware_join(tree.catalogs(), report, "catalog_key", "left_semi")
    links = checkpointed(
        changes.merge_links(
            to_repair,
            stored_links.where(~is_member_link()),
            tree.members(),
            config.base_url,
        )
    )
    catalogs = checkpointed(changes.with_child_count(to_repair, links))
    run_concurrently(
        store.spark,
        lambda: store.write_documents(catalogs, links, config),
        *_build_quarantine_actions(tree, store.target),
    )
    # Write links last, because the next repair uses them to detect unfinished work.
    store.write_links(catalogs, links, config)

    untouched = actions.where(F.col("action") == "untouched")
    untouched_links = skew_aware_join(
        stored_links.where(is_member_link()), untouched, "catalog_key", "left_semi"
    )
    existing_keys = (
        inventory.select("object_key")
        .union(actions.select("catalog_key"))
        .toDF("target_key")
    )
    valid_targets = bloom_prefilter(
        existing_keys, untouched_links, ["target_key"]
    ).distinct()
    dangling_links = checkpointed(
        skew_aware_join(untouched_links, valid_targets, "target_key", "left_anti")
    )
    store.unlink(dangling_links, config)
    return report.union(
        dangling_links.groupBy("catalog_key").agg(
            F.lit("prune"), F.lit(0), F.count_distinct("target_key")
        )
    )


def purge_catalogs(
    inventory: DataFrame, store: CatalogStore, product_prefix: str
) -> DataFrame:
    """Delete from the store every catalog in the inventory whose key contains ``product_prefix``.

    Returns ``object_key, batch_no`` and also writes it to ``delete_batches`` in the store's
    target, with one batch per bucket delete request. The final partial batch is included.
    """
    if not product_prefix or not product_prefix.strip("/ "):
        raise ValueError(
            "a product prefix is required; an empty one would purge every catalog"
        )
    catalog_keys = objects.catalog_keys(inventory, product_prefix)
    batched_keys = assign_batches(catalog_keys, DELETES_PER_BATCH, ["object_key"])
    batches = write_and_read_back(
        batched_keys.select("object_key", "batch_no"), store.target, "delete_batches"
    )
    store.delete(batches.select(F.col("object_key").alias("catalog_key")))
    return batches


def rebuild_product(
    inventory: DataFrame,
    config: ArchiveConfig,
    store: CatalogStore,
    product_prefix: str,
) -> CatalogTree:
    """Purge a product's catalogs and rebuild them from the keys that start with its prefix."""
    product_keys = objects.get_dataset_keys(inventory, config).where(
        F.col("object_key").startswith(product_prefix)
    )
    _, tree = run_concurrently(
        store.spark,
        lambda: purge_catalogs(inventory, store, product_prefix),
        lambda: CatalogTree.build(product_keys, config),
    )
    _publish(tree, config, store)
    return tree
