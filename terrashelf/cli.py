"""Command-line interface with one subcommand per job, plus ``query`` to run any report by name."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from terrashelf.config import ArchiveConfig
from terrashelf.functions.times import normalize_time_input
from terrashelf.jobs import (
    catalogs,
    export,
    inventory,
    items,
    layers,
    publishing,
    replay,
    run_costs,
    usage_report,
    withdrawal,
)
from terrashelf.plans.items.messages import MESSAGES_PER_BATCH
from terrashelf.queries.registry import all_queries, option_defaults
from terrashelf.session import build_session
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.files import write_and_read_back
from terrashelf.sinks.inbox import INBOX, Inbox
from terrashelf.sinks.item_store import ItemStore
from terrashelf.sinks.stats_store import StatsStore
from terrashelf.sources import locations
from terrashelf.sources.archive import Archive
from terrashelf.streaming import catalog_refresh, conversion, landing

_MAX_DISPLAY_ROWS = 20
_CONVERTER_OPTIONS = "--bucket-root --crs-codes"


def _parse_timestamp_option(text: str) -> str:
    try:
        return normalize_time_input(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "--target": {"help": "the folder that the job keeps its tables and reports in"},
    "--config": {
        "help": "a YAML file, or a folder that holds the two configuration tables"
    },
    "--inventory": {
        "help": "the listing of the bucket: a .parquet table, a report, CSV files or current_objects"
    },
    "--uploads": {
        "help": "dataset metadata: a .parquet table, a bucket of YAML files or dataset_metadata"
    },
    "--partner-uploads": {
        "help": "partners' dataset metadata, to pool with the uploads: a .parquet table or a bucket"
    },
    "--crs-codes": {
        "help": "a Parquet table of further reference-system codes, for the setting any_crs"
    },
    "--published": {
        "help": "the catalogs that an empty store starts from: a .parquet table or a bucket"
    },
    "--messages": {
        "help": "queue deliveries: a .parquet table or JSON event files (default: the target's inbox)"
    },
    "--stats": {
        "help": "download statistics: a .parquet table, a folder of JSON files or landed_stats"
    },
    "--fetches": {"help": "a .parquet table of fetched statistics"},
    "--grids": {
        "help": "the tile grids: a .parquet table or a folder of .geojson files"
    },
    "--logs": {"help": "function logs: a .parquet table or a folder of .log files"},
    "--snapshots": {
        "help": "capability documents: a .parquet table or a folder of XML files"
    },
    "--key-file": {
        "help": "text files with a key per line; outranks keys and the inventory"
    },
    "--url-dumps": {"help": "text files with an object URL per line"},
    "--files": {"help": "the folder that holds the raw files"},
    "--archive": {"help": "the folder that holds the archive's tables"},
    "--bucket-root": {
        "help": "where the objects go, such as s3a://bucket or a shared folder"
    },
    "--bucket": {
        "help": "the archive's bucket, in place of the one in the configuration"
    },
    "--prefix": {"help": "the product's key prefix"},
    "--run-id": {
        "help": "names the run; under the same id, a later run only does what is new or changed"
    },
    "--from-date": {
        "type": _parse_timestamp_option,
        "help": "only datasets modified after this time",
    },
    "--as-of": {
        "type": _parse_timestamp_option,
        "help": "measure ages at this time and not when each snapshot was fetched",
    },
    "--batch-size": {
        "type": int,
        "default": MESSAGES_PER_BATCH,
        "help": "messages per batch",
    },
    "--every": {"help": "keep running and poll at this interval, such as '5 minutes'"},
    "--merge": {
        "action": "store_true",
        "help": "keep the links that stored catalogs already hold",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at an unusable key or a conflict, and quarantine nothing",
    },
    "--all-records": {
        "action": "store_true",
        "help": "convert every record of a message, not only the first",
    },
    "--everything": {
        "action": "store_true",
        "help": "also write what earlier exports have written",
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "set an option of the query",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "compute everything and write nothing",
    },
    "--realtime-only": {
        "action": "store_true",
        "help": "only the near-real-time group",
    },
    "--calendar-year-weeks": {
        "action": "store_true",
        "help": "name weeks by calendar year, not by ISO week-year",
    },
    "keys": {"nargs": "*", "help": "metadata keys; outrank the inventory"},
    "table": {
        "choices": sorted(locations.RAW_READERS),
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


@dataclass(frozen=True)
class _CommandContext:
    """Spark session, parsed options and input accessors for a single command invocation."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def config(self) -> ArchiveConfig:
        return locations.read_config(
            self.spark, self.options.config, self.options.bucket
        )

    @property
    def inventory(self) -> DataFrame | None:
        return self.read("object_inventory", self.options.inventory)

    @property
    def converter(self) -> conversion.Converter:
        options = self.options
        return conversion.Converter(
            ItemStore(self.spark, options.target),
            locations.create_upload_source(self.spark, options.uploads),
            self.config,
            all_records=getattr(options, "all_records", False),
            bucket_root=options.bucket_root,
            crs_codes=self.read("crs_codes", options.crs_codes),
        )

    @property
    def inbox(self) -> Inbox:
        return Inbox(self.spark, self.options.target)

    @property
    def source(self) -> str:
        return INBOX if self.options.messages is None else "queue"

    def read(self, table: str, location: str | None) -> DataFrame | None:
        return (
            None
            if location is None
            else locations.read_location(self.spark, table, location)
        )

    def deliveries(self) -> DataFrame:
        if self.options.messages is None:
            return self.inbox.stream()
        return locations.stream_location(
            self.spark, "queue_messages", self.options.messages
        )

    def open_catalogs(self, adopt: bool = True) -> CatalogStore:
        store = CatalogStore(self.spark, self.options.target)
        if adopt and self.options.published is not None:
            store.adopt(self.read("catalog_docs", self.options.published))
        return store


_Handler = Callable[[_CommandContext], DataFrame | str]
COMMANDS: dict[str, tuple[_Handler, list[str], list[str]]] = {}


def _command(
    name: str, required: str, optional: str = ""
) -> Callable[[_Handler], _Handler]:
    def register(handler: _Handler) -> _Handler:
        config_options = ["--bucket"] if "--config" in required else []
        COMMANDS[name] = (
            handler,
            required.split(),
            [*optional.split(), *config_options],
        )
        return handler

    return register


@_command("usage-report", "--stats --grids --target")
def _usage_report(call: _CommandContext) -> DataFrame:
    """Publish the CSV of downloads per image file and month."""
    return usage_report.publish_usage_report(
        call.spark, call.options.stats, call.options.grids, call.options.target
    )


@_command("land-fetches", "--fetches --target", "--stats --calendar-year-weeks")
def _ingest_fetches(call: _CommandContext) -> DataFrame:
    """Land newly fetched statistics under their period keys."""
    fetches_df = locations.stream_location(
        call.spark, "stats_fetches", call.options.fetches
    )
    existing_df = call.read("usage_files", call.options.stats)
    return landing.ingest_fetches(
        fetches_df, call.options.target, existing_df, call.options.calendar_year_weeks
    ).drop("body")


@_command("land-files", "--stats --target")
def _ingest_files(call: _CommandContext) -> DataFrame:
    """Land new statistics files that are already named by their period."""
    files_df = locations.stream_location(call.spark, "usage_files", call.options.stats)
    return landing.ingest_files(files_df, call.options.target).drop("body")


@_command("parse-metadata", "--uploads --target")
def _parse_metadata(call: _CommandContext) -> DataFrame:
    """Parse all dataset metadata into the table dataset_metadata, which other commands take as --uploads."""
    metadata_df = items.build_metadata_table(
        call.read("dataset_docs", call.options.uploads), call.options.target
    )
    return metadata_df.groupBy("parsed").count()


@_command("convert-all", "--config --uploads --target", "--partner-uploads --crs-codes")
def _convert_all(call: _CommandContext) -> DataFrame:
    """Convert all current dataset metadata to STAC items."""
    options = call.options
    uploads_df, partner_uploads_df = (
        call.read("dataset_docs", path)
        for path in (options.uploads, options.partner_uploads)
    )
    crs_codes_df = call.read("crs_codes", options.crs_codes)
    return (
        items.convert_all(
            uploads_df, call.config, options.target, partner_uploads_df, crs_codes_df
        )
        .groupBy("problem")
        .count()
    )


@_command(
    "convert",
    "--config --uploads --target",
    f"--messages --all-records --every {_CONVERTER_OPTIONS}",
)
def _convert(call: _CommandContext) -> DataFrame:
    """Convert the datasets that new messages announce."""
    converter = call.converter
    converter.run(call.deliveries(), call.source, call.options.every)
    return converter.store.batches.read().orderBy("batch_id", ascending=False)


@_command(
    "build-catalogs",
    "--config --target",
    "--inventory --key-file --from-date --published --merge --strict --dry-run keys",
)
def _build_catalogs(call: _CommandContext) -> DataFrame:
    """Build the catalogs of the datasets in a key file, on the command line or in the inventory."""
    options = call.options
    return catalogs.build_catalogs(
        call.config,
        call.open_catalogs(adopt=not options.dry_run),
        key_files=options.key_file,
        keys=options.keys,
        inventory=call.inventory,
        from_date=options.from_date,
        merge=options.merge,
        strict=options.strict,
        dry_run=options.dry_run,
    ).catalogs()


@_command("refresh-catalogs", "--config --target", "--messages")
def _refresh_catalogs(call: _CommandContext) -> DataFrame:
    """Add the datasets that new messages announce to their catalogs."""
    return catalog_refresh.refresh_catalogs(
        call.deliveries(), call.config, call.options.target, call.source
    )


@_command("repair-catalogs", "--config --inventory --target", "--published")
def _repair_catalogs(call: _CommandContext) -> DataFrame:
    """Rewrite the catalogs whose links differ from the items in the inventory."""
    return catalogs.repair_catalogs(call.inventory, call.config, call.open_catalogs())


@_command("purge-catalogs", "--inventory --prefix --target", "--published")
def _purge_catalogs(call: _CommandContext) -> DataFrame:
    """Take one product's catalogs out of the store, and list them in delete batches."""
    return catalogs.purge_catalogs(
        call.inventory, call.open_catalogs(), call.options.prefix
    )


@_command("rebuild-product", "--config --inventory --prefix --target", "--published")
def _rebuild_product(call: _CommandContext) -> DataFrame:
    """Purge one product's catalogs and build them anew."""
    return catalogs.rebuild_product(
        call.inventory, call.config, call.open_catalogs(), call.options.prefix
    ).catalogs()


@_command(
    "replay", "--config --target", "--inventory --from-date --batch-size --run-id keys"
)
def _replay(call: _CommandContext) -> str:
    """Announce existing datasets to the converter again."""
    options = call.options
    result = replay.replay_datasets(
        call.config,
        call.inbox,
        keys=options.keys,
        inventory=call.inventory,
        from_date=options.from_date,
        batch_size=options.batch_size,
        replay_id=options.run_id,
    )
    return f"sent {result.message_count} messages"


@_command("replay-urls", "--config --url-dumps --target", "--batch-size --run-id")
def _replay_urls(call: _CommandContext) -> str:
    """Announce the datasets in dumps of object URLs."""
    options, bucket = call.options, call.config.bucket
    result = replay.replay_url_dumps(
        options.url_dumps, bucket, call.inbox, options.batch_size, options.run_id
    )
    return f"sent {result.message_count} messages"


@_command(
    "backfill", "--config --inventory --uploads --target --run-id", _CONVERTER_OPTIONS
)
def _backfill(call: _CommandContext) -> DataFrame:
    """Replay and convert the datasets whose items are missing or stale."""
    outcomes_df = publishing.backfill_items(
        call.inventory, call.converter, call.options.run_id
    )
    return outcomes_df.groupBy("sync_status", "outcome").count()


@_command("redrive", "--config --uploads --target", _CONVERTER_OPTIONS)
def _redrive(call: _CommandContext) -> DataFrame:
    """Try the datasets in the dead letters again."""
    return publishing.redrive_dead_letters(call.converter).groupBy("outcome").count()


@_command(
    "publish-all",
    "--config --inventory --uploads --target --run-id",
    _CONVERTER_OPTIONS,
)
def _publish_all(call: _CommandContext) -> DataFrame:
    """Replay, convert and catalog a whole archive."""
    return publishing.publish_archive(
        call.inventory, call.converter, call.options.run_id
    )


@_command("withdraw-items", "--config --inventory --target", "--published --dry-run")
def _withdraw_items(call: _CommandContext) -> DataFrame:
    """Unlink and retire the items of deleted datasets, and list them in delete batches."""
    stores = ItemStore(call.spark, call.options.target), call.open_catalogs()
    return withdrawal.withdraw_items(
        call.inventory, call.config, *stores, call.options.dry_run
    )


@_command("export", "--target --bucket-root", "--everything")
def _export(call: _CommandContext) -> str:
    """Write the new and changed items and catalogs as JSON objects under their keys."""
    options = call.options
    exported_df = export.export_documents(
        call.spark, options.target, options.bucket_root, options.everything
    )
    return f"wrote {exported_df.count()} objects"


@_command("load-inventory", "--inventory --target")
def _load_inventory(call: _CommandContext) -> DataFrame:
    """Load an inventory report or CSV files into a table of current objects."""
    return inventory.load_inventory(
        call.spark, call.options.inventory, call.options.target
    )


@_command("run-costs", "--logs --target")
def _run_costs(call: _CommandContext) -> DataFrame:
    """Publish duration and price per memory size for each timing run."""
    costs_df = run_costs.publish_run_costs(
        call.spark, call.options.logs, call.options.target
    )
    return costs_df.orderBy("run_id", "memory_mb")


@_command("layer-freshness", "--snapshots --target", "--realtime-only --as-of")
def _layer_freshness(call: _CommandContext) -> DataFrame:
    """Report the latest date and the age of each map layer."""
    options = call.options
    snapshots_df = call.read("capability_docs", options.snapshots)
    report_df = layers.report_freshness(
        snapshots_df, options.target, options.realtime_only, options.as_of
    )
    name = "realtime_freshness" if options.realtime_only else "layer_freshness"
    return write_and_read_back(report_df, options.target, f"results/{name}")


@_command("compact", "--target")
def _compact(call: _CommandContext) -> str:
    """Merge the commits of the item, catalog and statistics stores."""
    for store_cls in (ItemStore, CatalogStore, StatsStore):
        for table in store_cls(call.spark, call.options.target).tables:
            table.compact()
    return "compacted"


@_command("import", "table --files --archive")
def _import(call: _CommandContext) -> str:
    """Add raw files to one of an archive's Parquet tables, for queries to read."""
    table = call.options.table
    path = Archive(call.spark, call.options.archive).path(call.options.table)
    call.read(table, call.options.files).write.mode("append").parquet(path)
    return f"added to {path}"


@_command("query", "name --archive", "--target --option")
def _query(call: _CommandContext) -> DataFrame:
    """Run any query by name. With a target, its result is kept there as results/NAME."""
    name = call.options.name
    target = call.options.target
    query = all_queries()[name]
    defaults = option_defaults(query)
    query_kwargs = {"target": target} if "target" in defaults else {}
    for option, _, raw_value in (
        setting.partition("=") for setting in call.options.option
    ):
        if option not in defaults:
            raise SystemExit(
                f"{name} has no option {option!r}; it has {', '.join(defaults) or 'none'}"
            )
        query_kwargs[option] = (
            raw_value
            if isinstance(defaults[option], str | None)
            else json.loads(raw_value)
        )
    result_df = query(call.spark, call.options.archive, **query_kwargs)
    return (
        result_df
        if target is None
        else write_and_read_back(result_df, target, f"results/{name}")
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        "terrashelf", description="Run the jobs of a satellite image archive."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in (*required, *optional):
            required_kwargs = (
                {"required": argument in required} if argument.startswith("--") else {}
            )
            subparser.add_argument(argument, **_ARGUMENTS[argument], **required_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its status message or the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("terrashelf").setLevel(logging.INFO)
    result = options.handler(
        _CommandContext(SparkSession.getActiveSession() or build_session(), options)
    )
    if isinstance(result, str):
        print(result)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=80)
