"""End-to-end CLI tests on raw files laid out as in a bucket. All files are synthetic."""

import base64
import json
from pathlib import Path

import pytest

from terrashelf.cli import main
from terrashelf.sinks.catalog_store import CatalogStore
from terrashelf.sinks.item_store import ItemStore
from terrashelf.sinks.stats_store import StatsStore
from terrashelf.sources.files import read_line_files
from terrashelf.sources.tables import read_output
from tests.brute_force import usage
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.odd_archive import polygon, square
from tests.support.rows import (
    make_capabilities_xml,
    catalog,
    make_layer_xml,
    log,
    make_message_body,
    metadata,
    make_realtime_group_xml,
    make_report_line,
    stats,
)
from tests.support.settings import LARGE_DATA_CONF, session_settings

CONFIG = Path(__file__).parents[1] / "examples" / "archive.yaml"
BUCKET = "example-imagery"
TILE = "cover/scenes/v4/x_1/y_2"
FIRST = f"{TILE}/2015/é a+b%20.yaml"
SECOND = f"{TILE}/year=2016/b.yaml"


@pytest.fixture
def files(tmp_path):
    def write_files(folder, contents):
        for key, text in contents.items():
            (tmp_path / folder / key).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / key).write_text(text, encoding="utf-8")
        return tmp_path / folder

    return write_files


@pytest.fixture
def run(spark, target, capsys):
    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}"
            for name, value in {"target": target, **options}.items()
        ]
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def bucket(files):
    existing = catalog(("item", "old_STAC.json"))
    return files(
        "a bucket",
        {
            FIRST: metadata("first"),
            SECOND: metadata("second"),
            f"{TILE}/catalog.json": existing,
        },
    )


@pytest.fixture
def listing(files):
    rows = [
        (FIRST, "2019-01-01"),
        (SECOND, "2021-01-01"),
        (f"{TILE}/catalog.json", "2019-01-01"),
    ]
    return files(
        "listing",
        {
            "0.csv": "".join(
                f'"{key}","v1","{BUCKET}","9","{day}","e"\n' for key, day in rows
            )
        },
    )


def read_item_link_names(path):
    return sorted(
        link["href"].rpartition("/")[2]
        for link in json.loads(path.read_bytes())["links"][3:]
    )


def test_publish_all_and_export_write_items_and_catalogs(
    run, bucket, listing, tmp_path
):
    assert "ground_cover" in run(
        "publish-all",
        config=CONFIG,
        inventory=listing,
        uploads=bucket,
        run_id="first run",
    )
    assert run("export", bucket_root=tmp_path / "out put") == "wrote 5 objects\n"
    item = json.loads(
        (tmp_path / "out put" / FIRST.replace(".yaml", "_STAC.json")).read_bytes()
    )
    assert (item["id"], item["type"], sorted(item["assets"])) == (
        "first",
        "Feature",
        ["NIR", "red"],
    )
    assert read_item_link_names(tmp_path / "out put" / TILE / "catalog.json") == [
        "b_STAC.json",
        "é a+b%20_STAC.json",
    ]


def test_catalogs_are_merged_compacted_and_purged(spark, run, target, bucket, listing):
    inputs = {"inventory": listing, "published": bucket}
    run("build-catalogs", "--dry-run", config=CONFIG, **inputs)
    assert not Path(target).exists()
    run("build-catalogs", "--merge", config=CONFIG, from_date="2020-01-01", **inputs)
    run("compact")
    run("export", bucket_root=bucket)
    assert read_item_link_names(bucket / TILE / "catalog.json") == [
        "b_STAC.json",
        "old_STAC.json",
    ]
    run("purge-catalogs", prefix="cover/scenes", **inputs)
    assert CatalogStore(spark, target).parts().count() == 2
    run("rebuild-product", config=CONFIG, prefix="cover/scenes", **inputs)
    assert CatalogStore(spark, target).parts().count() == 3


def test_queue_events_and_replays_write_to_same_store(
    spark, run, files, target, bucket
):
    records = [{"messageId": "m1", "body": make_message_body(FIRST, bucket=BUCKET)}]
    records.append({"body": "{cut", "attributes": {"ApproximateReceiveCount": "5"}})
    events = files("events", {"1.json": json.dumps({"Records": records})})
    store = ItemStore(spark, target)
    run("convert", config=CONFIG, uploads=bucket, messages=events)
    assert rows_of(store.items.read().select("object_key")) == [(FIRST,)]
    assert rows_of(store.dead_letters.read().select("body", "reason", "exhausted")) == [
        ("{cut", "bad_json", True)
    ]

    assert run("replay", FIRST, "image.tif", config=CONFIG) == "sent 1 messages\n"
    assert run(
        "replay-urls",
        config=CONFIG,
        url_dumps=files("dumps", {"d.txt": f"s3://{BUCKET}/{SECOND}"}),
    )
    run("convert", config=CONFIG, uploads=bucket)
    run("convert", config=CONFIG, uploads=bucket, messages=events)
    assert_same_rows(store.items.read().select("dataset_id"), [("first",), ("second",)])
    assert_same_rows(
        store.batches.read().select("received", "converted"), [(2, 1), (2, 2)]
    )


def test_refresh_preserves_links_from_batch_run(run, bucket, tmp_path):
    run("build-catalogs", "--merge", FIRST, config=CONFIG, published=bucket)
    run("replay", SECOND, config=CONFIG)
    run("refresh-catalogs", config=CONFIG)
    run("export", bucket_root=tmp_path / "out")
    link_names = read_item_link_names(tmp_path / "out" / TILE / "catalog.json")
    assert link_names == ["b_STAC.json", "old_STAC.json", "é a+b%20_STAC.json"]


def test_convert_with_empty_inbox_is_noop(spark, run, target, bucket):
    run("convert", config=CONFIG, uploads=bucket)
    assert not ItemStore(spark, target).items.exists()


def test_missing_items_are_backfilled(run, bucket, listing):
    output = run(
        "backfill", config=CONFIG, inventory=listing, uploads=bucket, run_id="1"
    )
    assert "|missing|written|2|" in output.replace(" ", "")


def test_withdraw_items_removes_item_of_deleted_dataset(
    spark, run, files, target, bucket, listing
):
    run(
        "publish-all",
        config=CONFIG,
        inventory=listing,
        uploads=bucket,
        run_id="1",
        bucket_root=bucket,
    )
    assert (bucket / SECOND.replace(".yaml", "_STAC.json")).exists()
    updated_listing = files(
        "later", {"0.csv": f'"{SECOND}","v1","{BUCKET}","9","2021-01-01","e"\n'}
    )
    run("withdraw-items", config=CONFIG, inventory=updated_listing)
    run("export", bucket_root=bucket)
    assert read_item_link_names(bucket / TILE / "catalog.json") == ["b_STAC.json"]
    assert rows_of(ItemStore(spark, target).items.read().select("dataset_id")) == [
        ("second",)
    ]


def test_redrive_converts_late_arriving_metadata(spark, run, files, target, bucket):
    late_key = f"{TILE}/late.yaml"
    store = ItemStore(spark, target)
    run("parse-metadata", uploads=bucket)
    run("replay", FIRST, late_key, config=CONFIG)
    run("convert", config=CONFIG, uploads=f"{target}/dataset_metadata")
    assert rows_of(store.dead_letters.read().select("object_key", "reason")) == [
        (late_key, "no_document")
    ]
    run(
        "redrive",
        config=CONFIG,
        uploads=files("a bucket", {late_key: metadata("late")}),
    )
    assert store.dead_letters.read().isEmpty()
    assert_same_rows(store.items.read().select("dataset_id"), [("first",), ("late",)])


def test_usage_report_reads_json_and_geojson_files(spark, run, files, target):
    def make_grid_geojson(*features):
        return json.dumps(
            {
                "features": [
                    {"properties": props, "geometry": geometry}
                    for props, geometry in features
                ]
            }
        )

    body = stats({"WOfS/s/x_1/y_2/a.tif": [3, 2_000_000_000]})
    keys = [
        "stats/month/202001.json",
        "mirror/stats/month/202001.json",
        "stats/month/202002.json",
    ]
    stats_folder = files("landed", dict.fromkeys(keys, body))
    point = {"type": "Point", "coordinates": [1, 2]}
    grids = {
        "albers.geojson": make_grid_geojson(
            ({"label": "1,2"}, polygon(square(0, 0, 2)))
        ),
        "mgrs.geojson": make_grid_geojson(
            ({"MGRS": "dot"}, point), ({"MGRS": "1,2"}, polygon(square(140, -30, 1)))
        ),
    }
    run("usage-report", stats=stats_folder, grids=files("grids", grids))
    expected = (
        "01-January-2020",
        "WOfS/s",
        "1,2",
        "-29.50",
        "140.50",
        "3",
        "4.00",
        "WOfS/s/x_1/y_2/a.tif",
    )
    assert rows_of(spark.read.csv(f"{target}/s3-csv/data.csv", header=True)) == [
        expected
    ]

    run("land-files", stats=stats_folder)
    assert_same_rows(
        StatsStore(spark, target).files.read().select("period"),
        [("202001",), ("202001",), ("202002",)],
    )
    run("usage-report", stats=f"{target}/landed_stats/", grids=files("grids", grids))
    assert rows_of(spark.read.csv(f"{target}/s3-csv/data.csv", header=True)) == [
        expected
    ]


def test_land_fetches_supports_calendar_year_weeks(run, odd):
    output = run(
        "land-fetches",
        "--calendar-year-weeks",
        fetches=f"{odd.folder}/stats_fetches.parquet",
    )
    assert "stats/week/202153.json" in output


def test_costs_layers_and_inventory_are_read_from_raw_files(
    run, files, listing, target
):
    log_text = base64.b64decode(log("START " * 40, make_report_line(250))).decode()
    output = run("run-costs", logs=files("logs", {"writer/7/a.log": log_text}))
    assert "|7|128|128MB|1|250.0|0.624|" in output.replace(" ", "")
    document = make_capabilities_xml(
        make_layer_xml("slow", "2020-01-01"),
        make_realtime_group_xml(make_layer_xml("quick", "2020-01-01,2020-01-02")),
    )
    snapshots = files("maps", {"maps.example/now.xml": document})
    output = run(
        "layer-freshness",
        "--realtime-only",
        snapshots=snapshots,
        as_of="2 Jan 2020 00:01",
    )
    assert (
        "quick|2020-01-0200:00:00|60|" in output.replace(" ", "")
        and "slow" not in output
    )
    assert SECOND in run("load-inventory", inventory=listing)
    inventory_path = f"{target}/current_objects"
    assert (
        run("replay", config=CONFIG, inventory=inventory_path, from_date="1 Jan 2020")
        == "sent 1 messages\n"
    )


def test_queries_run_on_imported_files(spark, run, files, target, bucket, listing):
    archive_folder = files("tables", {"archive.yaml": CONFIG.read_text()})
    for table, folder in (("object_inventory", listing), ("catalog_docs", bucket)):
        main(["import", table, f"--files={folder}", f"--archive={archive_folder}"])
    run("query", "catalog_broken_links", archive=archive_folder)
    broken_links_df = read_output(
        spark, f"{target}/results/catalog_broken_links"
    ).select("target_key", "problem")
    assert rows_of(broken_links_df) == [(f"{TILE}/old_STAC.json", "no_item")]


def test_query_writes_results_and_validates_options(spark, run, odd, target):
    run("query", "usage_top_files", archive=odd.folder)
    assert_same_rows(
        read_output(spark, f"{target}/results/usage_top_files"),
        usage.usage_top_files(odd),
    )
    run("query", "usage_top_files", archive=odd.folder, option="count=1")
    top_ranked_rows = [row for row in usage.usage_top_files(odd) if row[2] == 1]
    assert_same_rows(
        read_output(spark, f"{target}/results/usage_top_files"), top_ranked_rows
    )
    with pytest.raises(SystemExit, match="no option 'size'"):
        run("query", "usage_top_files", archive=odd.folder, option="size=1")


@pytest.mark.parametrize(
    "words",
    [["purge-catalogs", "--inventory=x"], ["replay", "--config=x", "--from-date=soon"]],
)
def test_rejects_invalid_arguments(run, words):
    with pytest.raises(SystemExit):
        run(*words)


def test_line_numbers_are_preserved_across_file_splits(spark, files):
    lines = [f"line {(n * 7919) % 1000}" for n in range(1000)]
    with session_settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.files.maxPartitionBytes": "700"}
    ):
        lines_df = read_line_files(
            spark,
            str(files("lists", {"a.txt": "\n".join(lines), "b.txt": "only"})),
            "keys",
        )
        assert_same_rows(
            lines_df.select("line_no", "line"), [*enumerate(lines, 1), (1, "only")]
        )
