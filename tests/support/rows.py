"""Builders for synthetic test rows, and a writer that saves them as an archive of Parquet tables."""

import base64
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from terrashelf.sources.schemas import TABLE_SCHEMAS

BUCKET = "test-bucket"
BASE_URL = "https://tiles.example"
SITE = {
    "bucket": BUCKET,
    "base_url": BASE_URL,
    "root_catalog": f"{BASE_URL}/catalog.json",
    "homepage": "https://www.tiles.example/",
    "contact_name": 'The "Tile" Desk',
    "license": {"name": "Made-up Terms", "short_name": "MUT-1", "copyright": None},
    "extent": {"spatial": [110.0, -45.0, 155.0, -10.0], "temporal": [None, None]},
}
TILE_TEMPLATES = ["x_{x}", "x_{x}/y_{y}"]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string and set its time zone to UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def product(name: str, prefix: str, templates=TILE_TEMPLATES, **overrides) -> dict:
    """Build a product config entry."""
    return {
        "name": name,
        "prefix": prefix,
        "description": f"All of {name}",
        "catalog_structure": templates,
        **overrides,
    }


def metadata(dataset_id: str = "made-up", **overrides) -> str:
    """Build valid metadata YAML. Override keys are ``__``-separated paths; a value of ``...`` removes the field."""
    x, y = 1_200_000.0, -3_300_000.0
    document = {
        "id": dataset_id,
        "product_type": "cover",
        "creation_dt": "2020-01-02T03:04:05.678901",
        "platform": {"code": "SAT_1"},
        "extent": {
            "center_dt": "2015-06-01T01:02:03",
            "coord": {
                "ll": {"lon": 144.6, "lat": -29.8},
                "ur": {"lon": 145.5, "lat": -28.8},
            },
        },
        "grid_spatial": {
            "projection": {
                "spatial_reference": "EPSG:3577",
                "geo_ref_points": {
                    "ll": {"x": x, "y": y},
                    "lr": {"x": x + 1e5, "y": y},
                    "ul": {"x": x, "y": y + 1e5},
                    "ur": {"x": x + 1e5, "y": y + 1e5},
                },
            }
        },
        "image": {
            "bands": {"red": {"path": "red.tif"}, "NIR": {"path": "sub/nir.TIF"}}
        },
        "lineage": {"source_datasets": {}},
    }
    path_aliases = {
        "system": "grid_spatial__projection__spatial_reference",
        "area": "grid_spatial__projection__valid_data",
    }
    for path, value in overrides.items():
        *parent_keys, leaf_key = path_aliases.get(path, path).split("__")
        parent = document
        for name in parent_keys:
            parent = parent[name]
        if value is ...:
            del parent[leaf_key]
        else:
            parent[leaf_key] = value
    return yaml.safe_dump(document, allow_unicode=True)


def make_message_body(*keys: str, bucket: str = BUCKET) -> str:
    """Build an S3 event message body with one record per key."""
    return json.dumps(
        {
            "Records": [
                {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}
                for key in keys
            ]
        }
    )


def catalog(*links: tuple, **fields) -> str:
    """Build STAC catalog JSON from (rel, href) link tuples."""
    link_objects = [{"rel": rel, "href": href} for rel, href in links]
    return json.dumps(
        {
            "stac_version": "0.6.0",
            "id": "made-up",
            "description": "",
            "links": link_objects,
            **fields,
        }
    )


def stats(files: dict) -> str:
    """Build the JSON body of a statistics file."""
    return json.dumps({"Format": 3, "Files": files})


def log(*lines: str) -> str:
    """Build a base64-encoded function log."""
    return base64.b64encode("".join(f"{line}\n" for line in lines).encode()).decode()


def make_report_line(duration_ms) -> str:
    """Build the REPORT log line that records an invocation's duration."""
    return f"REPORT RequestId: r1\tDuration: {duration_ms} ms\tBilled Duration: 9900 ms\tMemory Size: 128 MB\t"


def make_layer_xml(
    name: str | None, dates: str | None = None, *children: str, title: str = "A layer"
) -> str:
    """Build a Layer XML element."""
    name_xml = "" if name is None else f"<Name>{name}</Name>"
    time_xml = "" if dates is None else f'<Dimension name="time">{dates}</Dimension>'
    return f"<Layer>{name_xml}<Title>{title}</Title><Style><Name>plain</Name></Style>{time_xml}{''.join(children)}</Layer>"


def make_capabilities_xml(*layers: str) -> str:
    """Build a capabilities document with the layers nested under one root layer."""
    root = make_layer_xml("top", "2020-01-01", *layers)
    return f'<?xml version="1.0"?><Maps xmlns="https://maps.example/ns"><Capability>{root}</Capability></Maps>'


def make_realtime_group_xml(*layers: str) -> str:
    """Build the near-real-time layer group."""
    return make_layer_xml(None, None, *layers, title="Near Real-Time")


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or an archive table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from the same ``schema`` and ``rows`` that ``make_arrow_table`` accepts."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_archive(folder: Path, tables: dict[str, list], part: str = "part-0") -> str:
    """Write one Parquet part file per archive table. Tables omitted from ``tables`` get a file with no rows."""
    for name in TABLE_SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            folder / f"{name}.parquet" / f"{part}.parquet",
        )
    return str(folder)
