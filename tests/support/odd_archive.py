"""A small archive of edge-case rows. All data is synthetic, including the corrupted documents."""

import base64
import json
import random
from datetime import timedelta

from tests.support.rows import (
    BASE_URL,
    BUCKET,
    SITE,
    parse_utc,
    make_capabilities_xml,
    catalog,
    make_layer_xml,
    log,
    make_message_body,
    metadata,
    product,
    make_realtime_group_xml,
    make_report_line,
    stats,
)

K7 = "fractional-cover/scene/v4.1.0/k7"
K9 = "fractional-cover/scene/v4.1.0/k9"
TILE = f"{K9}/x_12/y_-33"
OLD = "2019-05-05T10:00:00.000Z"
NEW = "2020-11-11T10:00:00.000Z"
START = parse_utc("2020-12-01 10:00:00")
ALBERS_WKT = (
    'PROJCS["Grid",GEOGCS["G",DATUM["D",SPHEROID["S, 1",6378160, 298.25]]],PROJECTION["Albers_Conic_Equal_Area"],'
    'PARAMETER["false_northing",1e5],PARAMETER["standard_parallel_1",-20],PARAMETER["standard_parallel_2",-38],'
    'PARAMETER["latitude_of_center",-1],PARAMETER["longitude_of_center",131.5],PARAMETER["false_easting",50000]]'
)

PRODUCTS = [
    product("drafts", "draft", ["v{release}", "x_{x}/y_{y}"]),
    product(
        "k7",
        K7,
        product_suite="fractional-cover",
        keywords=[],
        version="",
        providers=[],
    ),
    product("k7b", f"{K7}b", product_suite="fractional-cover"),
    product(
        "k9",
        K9,
        product_suite="fractional-cover",
        description='Quotes " and \\ and\nlines, 水 ]}',
        keywords=["soil", None],
        version="4.1",
        providers=[{"name": "Hébergeur", "roles": ["host"], "url": None}],
        extent={
            "spatial": [144.6, None, 145.0],
            "temporal": ["2015-06-01T01:02:03Z", "2016-01-01"],
        },
    ),
    product(
        "mosaic",
        "bare-earth/m",
        ["x_{x}", "x_{x}/y_{y}", "x_{x}/y_{y}/{year:4}"],
        extent={"temporal": []},
    ),
    product(
        "canopy",
        "mangrove_cover",
        ["mangrove_cover/{x}_{y}"],
        product_suite="mangrove_cover",
        description="",
    ),
    product(
        "dated", "days (v1.0)", ["days (v1.0)/{year:4}-{month:2}"], product_suite=""
    ),
    product("twice", "twice/v1", ["x_{x}", "x_{x}", "x_{x}", "x_{x}"]),
    product("top", "x_7", ["x_{x}"]),
    product("k9", "same-name/v1"),
    product("unused", "nothing/here"),
]


def polygon(*rings):
    return {"type": "Polygon", "coordinates": list(rings)}


def square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def metadata_with_lineage(dataset_id, *source_ids, **overrides):
    return metadata(
        dataset_id,
        lineage__source_datasets={f"in{n}": s for n, s in enumerate(source_ids)},
        **overrides,
    )


# The latest metadata document for each object key.
DOCUMENTS = {
    f"{TILE}/2015/a.yaml": metadata_with_lineage("a", "b", "ghost", None),
    f"{TILE}/2015/b.yaml": metadata_with_lineage(
        "b", "c", "b", extent__center_dt="2019-03-04 11:20:30.9999999+10:00"
    ),
    f"{TILE}/2016/c.yaml": metadata_with_lineage(
        "c", "a", extent__center_dt="2019-12-31T20:00:00-05:00"
    ),
    f"{TILE}/2016/shared-id.yaml": metadata_with_lineage(
        "c", "d", product_type="other", extent__center_dt="2010-01-01"
    ),
    f'{TILE}/ré 水😀, "q"\\/d.yaml': metadata(
        "d", area=polygon(square(1.21e6, -3.29e6, 5e4), square(1.22e6, -3.28e6, 1))
    ),
    f"{TILE}/line\nbreak.yaml": metadata("e", area={}, image__bands={}, lineage=...),
    f"{TILE}/.yaml": metadata("no stem"),
    f"{TILE}/twice.yaml.yaml": metadata(
        "f",
        image__bands={"x": {"path": "https://far.example/x.tif"}, 1: {"path": "1.tif"}},
    ),
    f"{TILE}/draft/g.yaml": metadata(
        "g", system="epsg:4326", area=polygon(square(145, -30, 2)[:-1])
    ),
    f"{K9}/X_1/Y_2/h.yaml": metadata(
        "h", system="EPSG:32755", area=polygon(square(300_000, 6_700_000, 100_000))
    ),
    f"{K9}/x_1/no-y.yaml": metadata("i"),
    f"{K9}/definition.yaml": "name: a product\n",
    f"{K7}/x_3/y_4/wkt.yaml": metadata("j", system=ALBERS_WKT, area=None),
    f"{K7}/x_3/y_4/sphere.yaml": metadata(
        "k", system=ALBERS_WKT.replace("298.25", "0").replace("-38", "-20").lower()
    ),
    f"{K7}/x_3/y_5/line.yaml": metadata(
        "l", system="EPSG:4326", area=polygon([[143.5, -29.3], [147.5, -29.2]])
    ),
    f"{K7}/x_3/y_5/point.yaml": metadata(
        "m", system="EPSG:4326", area=polygon([[145.2, -29.3]])
    ),
    f"{K7}/x_3/y_5/styles.yaml": "---\r\n# é\r\n"
    + metadata("n").replace("'", "").replace("\n", "\r\n"),
    f"{K7}/x_3/y_5/merged.yaml": "base: &b {id: o, product_type: unused}\n<<: *b\n"
    + metadata(id=...),
    f"{K7}b/x_3/y_4/p.yaml": metadata(
        "p",
        extent__coord={"ll": {"lon": 120, "lat": -20}, "ur": {"lon": 121, "lat": -19}},
    ),
    f"staging/{K7}/x_3/y_4/q.yaml": metadata("a"),
    "bare-earth/m/x_1/y_2/2015/r.yaml": metadata("r"),
    "bare-earth/m/x_1/y_2/15/06/s.yaml": metadata("s"),
    "bare-earth/m/x_1/y_2/15/t.yaml": metadata("t"),
    "mangrove_cover/-11_-20/u.yaml": metadata("u"),
    "days (v1.0)/2019-01-02/v.yaml": metadata("v"),
    "twice/v1/x_1/w.yaml": metadata("w"),
    "x_7/top.yaml": metadata("x"),
    "same-name/v1/x_1/y_1/y.yaml": metadata("y"),
    "unknown/x_1/y_1/z.yaml": metadata("z"),
    "top-level.yaml": metadata("top"),
}
INVALID_YAML_TEXTS = [
    None,
    "",
    "just text",
    "- a\n- list\n",
    "id: [unclosed",
    "a: 1\n---\nb: 2\n",
    "id: *nowhere\n",
    "id: bell \x07\n",
    metadata(id=None),
    metadata(product_type=...),
    metadata(extent="nothing"),
    metadata(extent__coord__ll={"lon": "144.6", "lat": -29}),
    metadata(extent__coord__ur={"lon": True, "lat": float("nan")}),
    metadata(image__bands=["red"]),
    metadata(image__bands={"red": {"layer": 1}}),
    metadata(image__bands={"red": None}),
    metadata(extent__center_dt="2019-02-30T00:00:00"),
    metadata(extent__center_dt="2019-02-03T24:00:00", creation_dt="soon"),
    metadata(extent__center_dt="2019-02-03T10:00"),
    metadata(area="somewhere"),
    metadata(area={"type": "Polygon"}),
    metadata(area=polygon()),
    metadata(area=polygon([])),
    metadata(area=polygon([[1, 2, 3]])),
    metadata(area=polygon([[1, None]])),
    metadata(area=polygon([[[1, 2], [3, 4]]])),
    metadata(grid_spatial__projection__geo_ref_points__lr=...),
    metadata(system="EPSG:32761"),
    metadata(system=" EPSG:3577"),
    metadata(system="EPSG:28355", area=polygon(square(300_000, 6_700_000, 100_000))),
    metadata(system=ALBERS_WKT.replace("false_easting", "other")),
]
DOCUMENTS |= {
    f"{K9}/x_5/y_5/faulty-{n}.yaml": text for n, text in enumerate(INVALID_YAML_TEXTS)
}
HOT_KEY = f"{TILE}/2015/a.yaml"


def dataset_docs():
    rng = random.Random(1)
    uploads = [
        (key, START + timedelta(minutes=30 * (n % 7) + 3 * (n // 20)), text)
        for n, (key, text) in enumerate(DOCUMENTS.items())
    ]
    older_uploads = [
        (
            HOT_KEY,
            START - timedelta(minutes=10 * rng.randrange(30)),
            metadata(f"old-{n}"),
        )
        for n in range(12)
    ]
    older_uploads += [
        (
            f"{K9}/x_5/y_5/faulty-4.yaml",
            parse_utc("2019-01-01"),
            metadata("good once", extent__center_dt="2020-12-01"),
        ),
        (f"{K7}/x_3/y_4/wkt.yaml", parse_utc("2019-01-01 00:00:00"), "id: [broken"),
        (f"{K7}/x_3/y_4/wkt.yaml", parse_utc("2019-01-01 00:30:00"), None),
        (f"{K7}/x_3/y_4/wkt.yaml", parse_utc("2019-01-01 01:00:00.000001"), None),
    ]
    return [
        (upload_id, *upload) for upload_id, upload in enumerate(older_uploads + uploads)
    ]


ZONE_55 = "+proj=utm +zone=55 +south +ellps=GRS80"
# Partner-supplied CRS strings and their expected outcomes. Every "written" entry is equivalent to ZONE_55.
PARTNER_SYSTEMS = {
    "EPSG:28355": "written",
    " local:1\n": "written",
    f"{ZONE_55}\t+no_defs ": "written",
    "+proj=utm +zone=55 +south +a=6378137 +f=0.003352810681182319": "written",
    "LOCAL:2": "unreadable_crs",
    "LOCAL:3": "unreadable_crs",
    "LOCAL:4": "unknown_code",
    "EPSG:3857": "unknown_projection",
    f"{ZONE_55} +bend=1": "unknown_parameter",
    "+proj=utm +zone=61 +ellps=GRS80": "bad_parameter",
    "+proj=longlat +ellps=GRS80": "off_the_map",
    "see the notes": "unreadable_crs",
}


def crs_codes():
    definitions = [
        ("LOCAL:1", "+proj=merc +R=1"),
        ("Local:1", f" {ZONE_55}"),
        ("LOCAL:2", ZONE_55),
        ("LOCAL:2", None),
    ]
    definitions += [
        ("LOCAL:3", "EPSG:28355"),
        ("EPSG:28355", "+proj=merc +R=1"),
        ("EPSG:3857", "+proj=warp"),
    ]
    definitions += [(None, ZONE_55)]
    return [(index, *row) for index, row in enumerate(definitions)]


def partner_docs():
    footprint = polygon(
        square(300_000, 6_700_000, 100_000), square(310_000, 6_710_000, 5)
    )
    uploads = [
        (
            f"{K9}/x_6/y_6/{n}.yaml",
            START,
            metadata(f"partner-{n}", system=crs, area=footprint),
        )
        for n, crs in enumerate(PARTNER_SYSTEMS)
    ]
    uploads += [
        (HOT_KEY, START, metadata("wins a tie", system=ZONE_55, area=footprint)),
        (f"{TILE}/2015/b.yaml", parse_utc("2019-01-01"), metadata("too old")),
        (f"{TILE}/2016/c.yaml", parse_utc("2021-01-01"), "id: [newer but cut"),
        (f"{K9}/x_6/no-y.yaml", START, metadata(system="see the notes")),
        ("unknown/x_6/y_6/a.yaml", START, metadata()),
    ]
    return [(upload_id - 100, *upload) for upload_id, upload in enumerate(uploads)]


def object_inventory():
    objects = [
        (key, "v1", 100, NEW if n % 3 else OLD, "meta")
        for n, key in enumerate(DOCUMENTS)
    ]
    objects += [
        (f"{K9}/x_9/y_{n % 2}/undocumented-{n}.yaml", "v1", 5, NEW, None)
        for n in range(4)
    ]
    objects += [
        (HOT_KEY, "v0", 1, "2020-10-01T00:00:00.000001Z", "newer"),
        (HOT_KEY, "v9", 2, "yesterday", "unreadable"),
        (f"{K9}/x_8/y_8/on-the-dot.yaml", "v1", 1, "2020-10-01T10:00:00+10:00", ""),
        (f"{K9}/x_8/y_8/no-time.yaml", "", None, None, None),
        (f"{K9}/x_8/y_8/no-time_STAC.json", "v1", 1, NEW, "item"),
        (f"{K9}/x_8/y_8/upper.YAML", "v1", 1, "2020-13-01", "other"),
        (f"{TILE}/2015/a_STAC.json", "v1", 1, OLD, "item"),
        (f"{TILE}/2015/b_STAC.json", "v1", 1, NEW, "item"),
        (f"{TILE}/2015/orphan_STAC.json", "v1", 1, "2020-01-01", "item"),
        (f"{TILE}/_STAC.json", "v1", 1, "2020-01-01 00:00:00", "item"),
        (f"{K9}/x_1/no-y_STAC.json", "v1", 1, OLD, "item"),
        ("unknown/lost_STAC.json", "v1", 1, OLD, "item"),
        (f"{TILE}/2015/red.tif", "v1", 500, OLD, "blank"),
        (f"{TILE}/2015/sub/nir.TIF", "v1", 500, OLD, "blank"),
        (f"{TILE}/2015/sub/nir.TIF", "v2", 0, OLD, "blank"),
        (f"{TILE}/2016/red.tif", "v1", None, OLD, "blank"),
        (f"{K7}/x_3/y_4/red.tif", "v1", 500, "2020-01-01T09:00:00+10:00", "other"),
        (f"{K7}/x_3/y_4/red.tif", "v0", 500, "2020-01-01T01:00:00Z", "blank"),
        ("same-name/v1/red.tiff", "v1", 500, OLD, "blank"),
        ("alone.tif", "v1", 500, OLD, "blank"),
        ("/leading//slash.tif", "v1", 500, OLD, "BLANK"),
        (" padded\r key ", "v1", 3, f" {OLD}", " "),
        (f"{TILE}/", "v1", 0, OLD, None),
        ("", "v1", 0, "", None),
    ]
    catalog_keys = [
        f"{TILE}/catalog.json",
        f"old/{K9}/catalog.json",
        f"{K9}/mycatalog.json",
        f"{K7}/catalog.json",
    ]
    objects += [
        (key, "v1", 9, OLD, "doc")
        for key in [
            *catalog_keys,
            f"{K7}/gone/catalog.json",
            f"{K7}/never/catalog.json",
        ]
    ]
    return [
        (key, version, BUCKET, size, modified, etag)
        for key, version, size, modified, etag in objects + objects[::4]
    ]


def catalog_docs():
    def make_url(key):
        return f"{BASE_URL}/{key}"

    def make_linked_catalog(name, *targets):
        return f"{name}/catalog.json", catalog(
            *(
                (rel, f"../{target}/catalog.json")
                for target in targets
                for rel in ("parent", "child")
            ),
            ("item", "own_STAC.json"),
            ("item", "/shared_STAC.json"),
        )

    href_variants = [
        "2015/a_STAC.json",
        make_url(f"{TILE}/2015/a_STAC.json"),
        "./2016/c_STAC.json",
    ]
    item_links = [("item", href) for href in href_variants]
    orphan_links = [
        (rel, f"{prefix}2015/orphan_STAC.json")
        for rel, prefix in [("item", ""), ("item", "./"), ("license", "")]
    ]
    root_links = [
        ("self", "catalog.json"),
        ("parent", "ring-a/catalog.json"),
        ("child", "catalog.json"),
    ]
    root_links += [
        ("child", f"{name}/catalog.json")
        for name in ("fractional-cover", "../../mangrove_cover", "tail", "cut", "no")
    ]
    current_docs = [
        (
            "catalog.json",
            catalog(
                *root_links,
                license="MUT-1",
                providers=[{}, {}],
                extent={"spatial": [1, 2.5, -3, 4, 5]},
            ),
        ),
        (
            "fractional-cover/catalog.json",
            catalog(
                ("child", make_url(f"{K9}/catalog.json")), ("parent", "/catalog.json")
            ),
        ),
        (
            f"{K9}/catalog.json",
            catalog(
                ("child", "x_12/y_-33/catalog.json"),
                ("parent", "../../../catalog.json"),
            ),
        ),
        (
            f"{K7}/catalog.json",
            catalog(
                ("child", "x_3/catalog.json"),
                ("license", "https://terms.example/"),
                providers={},
            ),
        ),
        (
            f"{K7}/gone/catalog.json",
            catalog(
                ("item", "gone_STAC.json"),
                ("parent", "https://far.example/catalog.json"),
            ),
        ),
        (
            f"{K7}/unlisted/catalog.json",
            catalog(
                ("parent", ""),
                ("parent", "/catalog.json"),
                ("root", None),
                (None, "a//b/"),
            ),
        ),
        (
            f"{K7}/x_3/y_5/catalog.json",
            catalog(
                ("item", "line_STAC.json"),
                ("item", "old_STAC.json"),
                ("item", "s3://far/x"),
            ),
        ),
        (
            f"{TILE}/catalog.json",
            catalog(
                *item_links,
                *orphan_links,
                ("child", "2016/c_STAC.json"),
                ("parent", make_url(f"{K9}/catalog.json")),
            ),
        ),
        (
            "mangrove_cover/catalog.json",
            catalog(
                ("self", f"{BASE_URL}.org/x"),
                ("root", make_url("")),
                extent={"spatial": [1]},
            ),
        ),
        ("cut/catalog.json", catalog(("child", "/catalog.json"))[:-2]),
        ("trailing/catalog.json", catalog(("child", "/catalog.json")) + "}"),
        ("null/catalog.json", None),
        ("list/catalog.json", "[]"),
        ("empty/catalog.json", catalog()),
        (
            "unknown/catalog.json",
            catalog(
                ("item", "lost_STAC.json"),
                ("item", make_url(f"{TILE}/2015/orphan_STAC.json")),
            ),
        ),
        ("no-links/catalog.json", catalog(links={"rel": "self"}, extent=[1])),
        ("no-id/catalog.json", catalog(("parent", "/null/catalog.json"), id=None)),
        (
            "odd-links/catalog.json",
            catalog(
                links=[None, 3, [], {}, {"href": "/catalog.json", "rel": "parent"}]
            ),
        ),
        (
            "spelled/catalog.json",
            catalog(
                links=['{"rel": "self", "href": "catalog.json"}'],
                extent={"spatial": "[1]"},
            ),
        ),
        (
            "long-name/catalog.json",
            catalog(
                ("self", "catalog.json"), ("item", "[x]"), id="{x}", **{"n" * 60_000: 1}
            ),
        ),
        make_linked_catalog("ring-a", "ring-b"),
        make_linked_catalog("ring-b", "ring-c", "loop"),
        make_linked_catalog("ring-c", "ring-a"),
        make_linked_catalog("loop", "loop"),
        make_linked_catalog("a-tail", "tail"),
        make_linked_catalog("tail", "ring-b", "ring-c"),
    ]
    older_docs = [
        (
            f"{TILE}/catalog.json",
            catalog(
                *item_links,
                ("item", "2015/b_STAC.json"),
                ("item", "./2015/b_STAC.json"),
            ),
        ),
        (
            f"{TILE}/catalog.json",
            catalog(("item", "2015/b_STAC.json"), ("item", "deleted_STAC.json")),
        ),
        ("null/catalog.json", catalog(("child", "/catalog.json"))),
    ]
    versions = [
        (key, START - timedelta(days=n), body)
        for n, (key, body) in enumerate(older_docs)
    ]
    versions += [(key, START, body) for key, body in current_docs]
    return [(write_id, *version) for write_id, version in enumerate(versions)]


def key_lists():
    keys = [*DOCUMENTS, f" \t{HOT_KEY}\r\n", None, "", " \t"]
    keys += ["# remark", f"s3://{BUCKET}/{HOT_KEY}", "\u00a0a.yaml\u00a0"]
    urls = [
        f"s3://{BUCKET}/{key}"
        for key in [*DOCUMENTS, HOT_KEY, "image.tif", " padded.yaml \r"]
    ]
    urls[3:3] = [
        None,
        HOT_KEY,
        f"s3://{BUCKET}-old/{HOT_KEY}",
        f"S3://{BUCKET}/{HOT_KEY}",
    ]
    lists = [
        ("keys", keys),
        ("keys", keys[:3] * 2),
        ("urls", urls),
        ("urls", urls[:14]),
        ("other", urls[:2]),
    ]
    return [
        (list_id, kind, 7 * n - 20, line)
        for list_id, (kind, lines) in enumerate(lists)
        for n, line in enumerate(lines)
    ]


def queue_messages():
    bodies = [
        make_message_body(key)
        for key in [*DOCUMENTS, f"{TILE}/no-document.yaml", f"{TILE}/red.tif", ""]
    ]
    bodies += [
        *(
            make_message_body(f"{TILE}/{name}.yaml")
            for name in ("line%0Abreak", "50%+off", "a%2F")
        ),
        make_message_body(HOT_KEY, bucket="another-bucket"),
        make_message_body(
            HOT_KEY, f"{TILE}/2015/b.yaml", f"{TILE}/only-second.yaml", None
        ),
        make_message_body(),
        make_message_body(None),
        make_message_body(
            f"{TILE}/nameless.yaml", f"{TILE}/nameless.yaml", bucket=None
        ),
        make_message_body(HOT_KEY)[:-1],
        make_message_body(HOT_KEY) + " and more",
        make_message_body(HOT_KEY).replace('"', "'"),
        f"[{make_message_body(HOT_KEY)}]",
        '{"Records": {"s3": {}}}',
        '{"Records": [null, 3, {"s3": []}, {"s3": {"bucket": 1, "object": {"key": "k"}}}]}',
        json.dumps(
            {
                "Records": [
                    json.dumps(record)
                    for record in json.loads(make_message_body(HOT_KEY, HOT_KEY))[
                        "Records"
                    ]
                ]
            }
        ),
        make_message_body(HOT_KEY).replace(
            '"s3"', f'"{"n" * 60_000}": {"9" * 1001}, "s3"'
        ),
        '{"records": []}',
        "",
    ]
    rng, rows = random.Random(2), []
    for n, body in enumerate(bodies):
        sent_at = START + timedelta(minutes=30 * (n % 9))
        for attempt in range(1, 6 if n % 10 == 0 else 2):
            delay = timedelta(
                minutes=15 * (attempt - 1),
                microseconds=rng.choice([0, -1500, 1999, 2_000_000]),
            )
            rows.append((n, rng.randrange(40), sent_at, sent_at + delay, attempt, body))
    for _ in range(40):
        sent_at = START - timedelta(minutes=10 * rng.randrange(-6, 30))
        received_at = sent_at + timedelta(minutes=rng.randrange(90))
        rows.append(
            (
                1000 + rng.randrange(9),
                rng.randrange(40),
                sent_at,
                received_at,
                2,
                make_message_body(HOT_KEY),
            )
        )
    deliveries = [(delivery_id, *row) for delivery_id, row in enumerate(rows)]
    return deliveries + deliveries[::5]


def function_logs():
    edge_case_logs = [
        None,
        "",
        "not base64!",
        log("REPORT ").rstrip("="),
        log(make_report_line(1)) + "\n",
        base64.b64encode(b"\xff\xfe Task timed out").decode(),
        log("START", " " + make_report_line(1), "x\r" + make_report_line(2)),
        log(make_report_line("n/a"), make_report_line(5)),
        log("REPORT\tInit Duration: 7 ms\tBilled Duration: 100 ms\tDuration: 42 ms"),
        log("REPORT\tDuration:  42 ms\tDuration: 43 ms"),
        log("REPORT\tDuration\tDuration: 43 ms"),
        log("REPORT Duration: 44 ms"),
        log("REPORTED\tDurations 45.5"),
        log(make_report_line("1.")),
        log(make_report_line("1e3")),
        log("é 水", "Task timed out after 5 seconds", make_report_line("5000.01")),
        log(make_report_line(0)),
    ]
    invocations = [
        (None, "writer", [128, 192, 512][n % 3], text)
        for n, text in enumerate(edge_case_logs)
    ]
    invocations += [
        (None, "writer", [128, 256, None][n % 3], log(make_report_line(90 + 7 * n)))
        for n in range(20)
    ]
    invocations += [(None, "writer", 1024, log(make_report_line(50)))]
    # The mean for 128 MB is exactly 100 ms, though not in floating point. The means for 256 MB and 512 MB tie.
    durations_by_memory = {
        128: ["99.7", "100.1", "100.2"],
        256: ["0.1", "0.2"],
        512: ["0.15"],
        1024: ["250"],
        768: ["1"],
        None: ["1"],
    }
    invocations += [
        (1, "timer", memory, log(make_report_line(ms)))
        for memory, durations in durations_by_memory.items()
        for ms in durations
    ]
    invocations += [
        (1, "timer", 128, None),
        (2, "timer", 3008, log(make_report_line("100.000001"))),
        (3, "timer", 128, ""),
    ]
    rows = [
        (n, run_id, name, memory, START - timedelta(days=5 * n), text)
        for n, (run_id, name, memory, text) in enumerate(invocations)
    ]
    return rows + rows[::3]


def grid_features():
    def make_feature(source, label, mgrs, *rings):
        return source, {"label": label, "mgrs": mgrs}, polygon(*rings)

    features = [
        make_feature("albers", "12,-33", None, square(0.0, 0.0, 1.0)),
        make_feature(
            "albers",
            "12,-33",
            "ignored",
            square(144.0, -30.0, 0.25)[::-1],
            square(144.1, -29.9, 0.1),
        ),
        make_feature("albers", "12,-33", None, [[1.0, None]]),
        make_feature(
            "albers", "1,2", None, [[-0.003, 0.0], [0.001, 0.0], [-0.003, 0.0]]
        ),
        make_feature(
            "albers", "2,2", None, [[130.1, -20.1], [130.2, -20.2], [130.7, -20.7]]
        ),
        make_feature("albers", "", None, [[5.0, 6.0, 7.0]]),
        make_feature(
            "mgrs",
            None,
            "55JCH",
            [[144.0, -30.0], [146.0, -30.0], [145.1, -29.7], [144.0, -28.0]],
        ),
        make_feature("mgrs", None, "55JDH", square(145.05, -29.45, 0.2)),
        make_feature("mgrs", None, "corner", square(147.0, -28.0, 1.0)),
        make_feature("mgrs", None, "huge", square(100.0, -60.0, 60.0)),
        make_feature(
            "mgrs", None, "near miss", [[145.9, -27.0], [148.0, -29.1], [148.0, -27.0]]
        ),
        make_feature("mgrs", None, None, square(0.0, 0.0, 1.0)),
        make_feature("mgrs", None, "no rings"),
        make_feature("mgrs", None, "empty ring", []),
        make_feature("mgrs", None, "short point", [[1.0], None]),
        ("mgrs", None, None),
    ]
    features += [
        make_feature("albers", f"{n},9", None, square(float(n), 9.0, 1.0))
        for n in range(7)
    ]
    return [(index, *feature) for index, feature in enumerate(features)]


REQUESTED_PATHS = [
    f"{TILE}/2015/red.tif",
    f"/{TILE}//2015/./red.tif",
    f"{K7}/x_3/y_4/red.tif",
    f'{TILE}/ré 水😀, "q"\\/red.tif',
    "WOfS/a/x_0/x_01/y_2/line\r\nbreak.tif",
    "WOfS/a/x_1/y_2/b.TIF",
    "WOfS/x_1/y_2.tiff",
    "WOfS/a/X_1/y_2/b.tif",
    "WOfS/a/x_12345/y_2/b.tif",
    "geomedian-australia/v/x_2/y_2/b.tif",
    "bare-earth/x_1.tif",
    "bare-earth/m/x_-0/y_3/b.tif",
    "L2/sentinel-2-nrt/R/A_T55JCH_N1/NBAR/b.tif",
    "L2/sentinel-2-nrt/R/A_T_N1/QA/b.tif",
    "L2/sentinel-2-nrt/NBART/b.tif",
    "L2/sentinel-2-nrt/R/A_T55JCH_N1/OTHER/b.tif",
    "item_v2/A_B_271_114.36_-22.31.tiff",
    "item_v2/v/A_B_271_ 114 _-22.31.TIF",
    "item_v2/v/A.tif_B_C__E.tif",
    "item_v2/v/A_B.tif",
    "hltc/A_B_C_D_E.tif",
    "hltc/v/A_B_C_D_E.tif",
    "nidem/v/N_271_114.36_-22.31.tif",
    "nidem/v/N.tif",
    "nidem/N_1_2_3.tif",
    "mangrove_cover/-11_-20/m.tif",
    "weathering-intensity/w.tif",
    "projects/p.tif",
    "projects/a/p.tif",
    "multi-scale-topographic-position/a/p.tif",
    " #alone.tif",
    ".tif",
    "not/an/image.TIFF",
    "not/an/image.tif ",
    "not/an/image.tif\n",
]


def usage_files():
    sizes = [5_000_000, 15_000_000, 125_000_000, 1_005_000_000, 2_675_000_000, 0]
    values = [
        None,
        [],
        [1],
        7,
        {"a": 1},
        [1, None],
        ["n/a", 1],
        [1, ""],
        [-1, 1],
        [1.0, 1],
        [True, 1],
        [[1], 1],
    ]
    values += [
        ["1,2", 3],
        [10**15, 1],
        [" 1", 1],
        ["٣", 1],
        [10**15 - 1, "007"],
        ["3", 4, "more"],
        [0, 0],
    ]
    values += ["[7,9]", " [7, 9]", [10**1001, 1], [5, 6, 10**1001]]
    duplicate_keys_json = '{"Files": {"a/b.tif": [1, 1], "c.tif": [2, 2], "a\\/b.tif": [3, 3], "c.tif": null}}'
    bodies = {
        "stats/month/201911.json": stats(
            {path: [n, sizes[n % 6]] for n, path in enumerate(REQUESTED_PATHS)}
        ),
        "stats/month/201912.json": stats(
            {f"odd/values/{n}.tif": value for n, value in enumerate(values)}
        ),
        "stats/month/202002.json": duplicate_keys_json,
        "stats/month/202003.json": stats({f"{TILE}/2015/red.tif": [1, 1]}) + "x",
        "stats/month/202004.json": None,
        "stats/month/202005.json": '{"Files": ["a.tif"]}',
        "stats/month/202006.json": json.dumps(
            {"Files": {f"{TILE}/2016/red.tif": [4, 0]}}, indent=2
        ),
        "stats/month/202007.json": stats(
            {f"{K7}/x_3/y_4/red.tif": [1, 9], "alone.tif": [0, 0]}
        ),
        "stats/month/202008.json": stats(
            {f'long/name/"{"n" * 60_000}.tif': [1, 2], "long/neighbour.tif": [3, 4]}
        ),
        "stats/month/202012.json": stats({}),
        "stats/month/202101.json": stats({"open/month.tif": [1, 1]}),
        "stats/month/202113.json": stats({"no/month.tif": [1, 1]}),
        "stats/month/202102.json.tmp": stats({"stray/file.tif": [1, 1]}),
        "stats/week/202053.json": stats({"weekly/file.tif": [1, 1]}),
    }
    files = [(1, key, START, body) for key, body in bodies.items()]
    files += [
        (
            2,
            "stats/month/201911.json",
            START,
            stats({path: [9, 0] for path in REQUESTED_PATHS[::2]}),
        )
    ]
    for month in range(1, 13, 2):
        monthly_usage = {
            f"WOfS/s/x_{n}/y_9/{file_index}.tif": [(n * month) % 11 * 4, 10]
            for n in range(7)
            for file_index in range(2)
        }
        files.append(
            (3, f"stats/month/2020{month:02d}.json", START, stats(monthly_usage))
        )
    return files


def stats_fetches():
    def make_body(name):
        return stats({f"fetched/{name}.tif": [2, 20], f"{TILE}/red.tif": [1, 5]})

    fetches = [
        (1, "month", START, 200, make_body("ties with the stored file")),
        (1, "month", START, 200, make_body("ties with a fetch")),
        (1, "month", START - timedelta(hours=1), 200, make_body("older")),
        (1, "month", START + timedelta(hours=1), 500, "<html>error</html>"),
        (1, "month", START + timedelta(hours=2), None, None),
        (1, "week", parse_utc("2021-01-01"), 200, '{"Files": {"cut'),
        (1, "week", parse_utc("2020-12-28"), 200, make_body("replaced by a cut file")),
        (
            1,
            "month",
            parse_utc("2019-11-30 23:59:59.999999"),
            200,
            make_body("older than the stored file"),
        ),
        (2, "week", parse_utc("2019-12-30"), 200, make_body("first week of next year")),
        (2, "week", parse_utc("2021-01-04"), 200, None),
        (2, "month", START, 200, make_body("second feed")),
        (2, "day", START, 200, make_body("unknown kind")),
    ]
    rows = [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]
    return rows + rows[::2]


def capability_docs():
    nested_layers = make_layer_xml("deepest", "2020-11-01")
    for depth in range(8):
        nested_layers = make_layer_xml(f"level {depth}", None, nested_layers)
    dates = "2020-01-05, 2020-01-01,2020-01-02T00:00:00.5Z,junk,2020-01-02,2020-01-03T10:00:00+10:00,\n2020-01-09 "
    edge_case_xml = make_capabilities_xml(
        nested_layers,
        make_layer_xml(" k9\n", dates),
        make_layer_xml("k9", "2020-01-11,"),
        make_layer_xml(
            "k7",
            "2021-01-01T00:00:00.25Z",
            '<Dimension name="other">2000-01-01</Dimension><Name>second</Name>',
        ),
        make_layer_xml("unused", "10,20,30"),
        make_layer_xml(
            "<![CDATA[a & b]]><!-- remark --> &amp; c", "2020-01-01/2020-02-01/P1D"
        ),
        make_layer_xml(" ", "2020-01-01"),
        make_layer_xml(
            None, None, make_layer_xml("hidden", ""), title="near real-time"
        ),
        make_layer_xml(
            "group",
            None,
            make_realtime_group_xml(
                make_layer_xml(
                    "quick", "2020-11-30", make_layer_xml("below", "2020-01-01")
                ),
                make_layer_xml("quick", "2020-01-01"),
            ),
        ),
        make_realtime_group_xml(make_layer_xml("second group", "2020-01-01")),
    )
    prefixed_xml = (
        edge_case_xml.replace("<Layer", "<m:Layer")
        .replace("</Layer", "</m:Layer")
        .replace("xmlns=", "xmlns:m=")
    )
    snapshots = [
        ("a", START, edge_case_xml),
        ("a", START + timedelta(hours=1), edge_case_xml[:-9]),
    ]
    snapshots += [("b", parse_utc("2018-01-01"), prefixed_xml)]
    snapshots += [
        ("c", START, None),
        ("c", START, ""),
        ("d", START, make_capabilities_xml()),
        ("e", START, "<Maps/>"),
    ]
    ages_in_days = [4, 3, 3.1, 5, None, 0, 1, 9, 9, 0, 7]
    for n, age in enumerate(ages_in_days):
        fetched_at = START + timedelta(days=n // 2)
        latest_timestamp = (
            "unknown" if age is None else (fetched_at - timedelta(days=age)).isoformat()
        )
        snapshots.append(
            (
                "f",
                fetched_at,
                make_capabilities_xml(
                    make_realtime_group_xml(
                        make_layer_xml("quick", latest_timestamp),
                        make_layer_xml("k9", "2020-12-01"),
                    )
                ),
            )
        )
    return [
        (snapshot_id, f"https://{host}.example/wms", *rest)
        for snapshot_id, (host, *rest) in enumerate(snapshots)
    ]


def make_config_tables():
    """Build the site and product config tables, with product rows in reverse order."""
    product_rows = [
        {"ord": 10 * index, **config} for index, config in enumerate(PRODUCTS)
    ]
    return {"site_config": [SITE], "product_config": product_rows[::-1]}


def make_edge_case_tables():
    """Build all archive tables, shuffling the rows of each data table with a fixed seed."""
    builders = (
        grid_features,
        object_inventory,
        dataset_docs,
        partner_docs,
        crs_codes,
        catalog_docs,
        key_lists,
        queue_messages,
        function_logs,
        usage_files,
        stats_fetches,
        capability_docs,
    )
    tables = {build.__name__: build() for build in builders}
    for rows in tables.values():
        random.Random(3).shuffle(rows)
    return make_config_tables() | tables
