"""Ingestion of fetched statistics files and incremental updates to download totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.plans.usage import entries
from terrashelf.plans.usage.fetches import LATEST_FILE_ORDER, get_files_to_land
from terrashelf.plans.usage.totals import sum_hits_and_bytes
from terrashelf.sinks.stats_store import FILE_KEY_COLUMNS, PERIOD_COLUMNS, StatsStore
from terrashelf.streaming.runner import run_stream
from terrashelf.workspace import checkpointed, run_concurrently

# Placeholder period for files whose keys do not map to a valid period.
_NO_PERIOD = "none"
_VERSION_KEY_COLUMNS = (*FILE_KEY_COLUMNS, *LATEST_FILE_ORDER)


def ingest_fetches(
    fetches: DataFrame,
    target: str,
    existing_files: DataFrame | None = None,
    calendar_year_weeks: bool = False,
) -> DataFrame:
    """Ingest a stream of fetches, unparsed, into a store seeded with ``existing_files``."""
    landing_table = StatsStore(fetches.sparkSession, target).files
    if existing_files is not None:
        landing_table.seed(_to_landed_stats(existing_files), one_per_key=True)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        landing_table.upsert(get_files_to_land(batch_df, calendar_year_weeks))

    run_stream(fetches, target, "landing", ingest_batch, tables=[landing_table])
    return landing_table.read()


def ingest_files(files: DataFrame, target: str) -> DataFrame:
    """Ingest a stream of files that already have period keys."""
    landing_table = StatsStore(files.sparkSession, target).files
    run_stream(
        files,
        target,
        "file_landing",
        lambda batch_df, _: landing_table.upsert(_to_landed_stats(batch_df)),
        tables=[landing_table],
    )
    return landing_table.read()


def track_usage_totals(
    fetches: DataFrame, target: str, existing_files: DataFrame
) -> DataFrame:
    """Ingest a stream of fetches and maintain the ``usage_totals`` table by period and product.

    Each file version is parsed once into per-product subtotals. Each batch then re-aggregates the
    subtotals of the latest versions, for the affected periods only.
    """
    store = StatsStore(fetches.sparkSession, target)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        files = checkpointed(
            get_latest_per_key(
                get_files_to_land(batch_df), FILE_KEY_COLUMNS, LATEST_FILE_ORDER
            )
        )
        run_concurrently(
            store.spark,
            lambda: store.files.upsert(files, one_per_key=True),
            lambda: _update_totals(files, store),
        )

    store.files.seed(_to_landed_stats(existing_files), one_per_key=True)
    if not store.totals.exists():
        _update_totals(store.files.read(), store)
    run_stream(fetches, target, "usage_totals", ingest_batch, tables=store.tables)
    return store.totals.read()


def _to_landed_stats(files: DataFrame) -> DataFrame:
    files_with_period = entries.with_period(files).fillna({"period": _NO_PERIOD})
    return files_with_period.withColumn("fetch_id", F.lit(None).cast("bigint"))


def _update_totals(files: DataFrame, store: StatsStore) -> None:
    """Upsert the subtotals of ``files`` and recompute the totals for the affected periods."""
    commit = store.subtotals.upsert(_compute_subtotals(files), one_per_key=True)
    affected_periods = (
        store.subtotals.log.scan([commit]).select(*PERIOD_COLUMNS).distinct()
    )
    # Calendar periods are few enough to collect. Filtering on literals enables predicate pushdown.
    periods = affected_periods.agg(F.collect_set("period")).first()[0]
    subtotals = (
        store.subtotals.read()
        .where(F.col("period").isin(periods))
        .select(*PERIOD_COLUMNS, F.inline("subtotals"))
    )
    totals = subtotals.groupBy(*PERIOD_COLUMNS, "product").agg(
        F.sum("entry_count").alias("entry_count"),
        F.count("*").alias("feed_count"),
        *sum_hits_and_bytes()
    )
    store.totals.upsert(totals, clearing=affected_periods)


def _compute_subtotals(files: DataFrame) -> DataFrame:
    """Compute per-product subtotals for each file. Files without entries get an empty array to overwrite old values."""
    versions = files.where(F.col("period") != _NO_PERIOD).select(
        *_VERSION_KEY_COLUMNS, "body"
    )
    subtotal = F.struct(
        "product", F.count("*").alias("entry_count"), *sum_hits_and_bytes()
    ).alias("subtotal")
    by_product = (
        entries.with_product(entries.get_valid_entries(versions))
        .groupBy(*_VERSION_KEY_COLUMNS, "product")
        .agg(subtotal)
    )
    all_versions = by_product.unionByName(
        versions.drop("body"), allowMissingColumns=True
    )
    return all_versions.groupBy(*_VERSION_KEY_COLUMNS).agg(
        F.collect_list("subtotal").alias("subtotals")
    )
