"""Tests for CSV files, inventory reports and fetching uploads by key. All files are synthetic."""

import csv
import gzip
import itertools
import json
from functools import partial

import pyarrow.orc
import pyarrow.parquet
import pytest

from terrashelf.plans.inventory.objects import build_object_table
from terrashelf.sinks.files import read_csv, write_csv
from terrashelf.sources.files import read_dataset_files
from terrashelf.sources.filesystem import get_latest_run_path
from terrashelf.sources.inventory import read_inventory
from terrashelf.sources.uploads import UploadBucket, UploadTable
from tests.brute_force import datasets
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.odd_archive import HOT_KEY, START
from tests.support.rows import make_arrow_table, make_dataframe
from tests.support.settings import get_executed_plan, session_settings

UPLOAD_COLUMNS = ("upload_id", "object_key", "uploaded_at", "yaml_text")
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in range(5)
    for chars in itertools.product('\r\na\0"\\, ', repeat=length)
]


@pytest.fixture
def reports(tmp_path):
    (tmp_path / "listing" / "data").mkdir(parents=True)
    return tmp_path / "listing"


def write_manifest(reports_dir, timestamp, file_format, file_schema, *file_names):
    files = [{"key": f"imagery/listing/data/{name}", "size": 1} for name in file_names]
    (reports_dir / timestamp).mkdir()
    manifest_path = reports_dir / timestamp / "manifest.json"
    manifest_path.write_text(
        json.dumps(
            {"fileFormat": file_format, "fileSchema": file_schema, "files": files},
            indent=2,
        )
    )
    return str(manifest_path)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_csv_inventory_round_trips_edge_case_keys(spark, tmp_path, line_ending):
    rows = [
        (text, str(i), "b", 1, "soon", "tag")
        for i, text in enumerate(EDGE_CASE_STRINGS[1:])
    ]
    with (tmp_path / "0.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=line_ending).writerows(
            rows
        )
    assert_same_rows(read_inventory(spark, str(tmp_path)), rows)


def test_csv_report_round_trips_edge_case_values(spark, target):
    rows = [(text, str(i), text) for i, text in enumerate([None, *EDGE_CASE_STRINGS])]
    write_csv(
        make_dataframe(spark, "first string, number string, last string", rows),
        target,
        "report",
    )
    assert_same_rows(
        read_csv(
            spark,
            get_latest_run_path(spark, f"{target}/report"),
            ["first", "number", "last"],
        ),
        rows,
    )


def test_latest_csv_inventory_is_read_with_its_manifest_schema(spark, reports):
    file_contents = {
        "old.csv.gz": '"b","gone.tif"\n',
        "one.csv.gz": '"b","a+b/%C3%A9%2B.yaml","7","2020-12-01T10:00:00.000Z","tag"\n',
        "two.csv.gz": '"b","100%.tif","","",""\n',
    }
    for name, text in file_contents.items():
        (reports / "data" / name).write_bytes(gzip.compress(text.encode()))
    older_manifest = write_manifest(
        reports, "2020-11-30T01-00Z", "CSV", "Bucket, Key", "old.csv.gz"
    )
    columns = "Bucket, Key, Size, LastModifiedDate, ETag"
    write_manifest(
        reports, "2020-12-02T01-00Z", "CSV", columns, "one.csv.gz", "two.csv.gz"
    )

    expected = [
        ("a b/é+.yaml", "", 7, "tag", START, 1),
        ("100%.tif", "", None, None, None, 1),
    ]
    assert_same_rows(build_object_table(read_inventory(spark, str(reports))), expected)
    assert rows_of(read_inventory(spark, older_manifest)) == [
        ("gone.tif", "", "b", None, None, None)
    ]


@pytest.mark.parametrize(
    ("file_format", "library", "time"),
    [("Parquet", pyarrow.parquet, "timestamp"), ("ORC", pyarrow.orc, "timestamp_ntz")],
)
def test_versioned_inventory_excludes_deleted_objects(
    spark, reports, file_format, library, time
):
    schema = f"key string, version_id string, is_latest boolean, is_delete_marker boolean, last_modified_date {time}"
    versions = [
        ("deleted", "1", False, False, START),
        ("deleted", "2", True, True, START),
        ("put+back", "1", False, True, START),
        ("put+back", "2", True, False, START),
    ]
    library.write_table(make_arrow_table(schema, versions), reports / "data" / "part")
    write_manifest(reports, "2020-12-02T01-00Z", file_format, schema, "part")
    with session_settings(spark, {"spark.sql.session.timeZone": "Australia/Adelaide"}):
        objects_df = build_object_table(read_inventory(spark, str(reports)))
        assert rows_of(objects_df) == [("put+back", "2", None, None, START, 1)]


@pytest.mark.parametrize("file_format", ["CSV", "Parquet"])
def test_empty_bucket_inventory_has_no_rows(spark, reports, file_format):
    assert read_inventory(
        spark, write_manifest(reports, "2020-12-02T01-00Z", file_format, "Bucket, Key")
    ).isEmpty()


@pytest.mark.parametrize("max_pushed_keys", [1, 2])
def test_table_fetch_returns_current_upload_per_requested_key(
    spark, odd, archive, max_pushed_keys
):
    source = UploadTable(partial(archive.table, "dataset_docs"), max_pushed_keys)
    fetched_df = source.fetch(
        make_dataframe(
            spark, "object_key string, note int", [(HOT_KEY, 1), ("absent.yaml", 2)]
        )
    )
    expected = [(datasets.current(odd)[HOT_KEY].upload_id, 1)]
    assert_same_rows(fetched_df.select("upload_id", "note"), expected)
    assert ("In(object_key" in get_executed_plan(fetched_df)) == (max_pushed_keys == 2)


def test_bucket_fetch_by_key_matches_full_scan(spark, tmp_path):
    bucket = tmp_path / "a bucket"
    (bucket / "é" / "folder.yaml").mkdir(parents=True)
    (bucket / "é" / "a+b%20.yaml").write_text("id: 水\n", encoding="utf-8")
    (tmp_path / "outside.yaml").write_text("id: outside\n")
    scanned_rows = rows_of(
        read_dataset_files(spark, str(bucket)).select(*UPLOAD_COLUMNS)
    )

    def fetch(*keys):
        return UploadBucket(spark, str(bucket)).fetch(
            make_dataframe(spark, "object_key string", [(key,) for key in keys])
        )

    invalid_keys = [
        "absent.yaml",
        "é/folder.yaml",
        "é/a+b%20.yaml/below.yaml",
        "../outside.yaml",
        f"{'x' * 300}.yaml",
    ]
    assert (
        rows_of(fetch("é/a+b%20.yaml", *invalid_keys).select(*UPLOAD_COLUMNS))
        == scanned_rows
        != []
    )
    (bucket / "binary.yaml").write_bytes(b"\xff\xfe")
    assert rows_of(fetch("binary.yaml").select("object_key", "yaml_text")) == [
        ("binary.yaml", None)
    ]
