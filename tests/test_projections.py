"""Round-trip tests for inverse projections, using independent forward formulas."""

import itertools
import json
from collections import Counter

import pytest

from terrashelf.functions import crs
from terrashelf.queries.items import (
    item_conversion_any_crs,
    item_documents,
    item_footprints_any_crs,
)
from terrashelf.sinks.item_store import ItemStore
from terrashelf.sources.tables import read_output
from tests.brute_force import common, datasets, geometry, items
from tests.brute_force.geometry import (
    GRS80,
    WGS84,
    albers,
    lambert,
    mercator,
    polar_stereographic,
    transverse_mercator,
)
from tests.support.comparison import rows_of, documents_equal
from tests.support.odd_archive import HOT_KEY, K9, PARTNER_SYSTEMS, TILE, dataset_docs
from tests.support.rows import write_archive

CLARKE_1866 = (6378206.4, 294.9786982)
METRES_PER_FOOT = 0.3048
# Four equivalent ways to specify the shape of the GRS 80 ellipsoid.
ELLIPSOID_SHAPE_PARAMS = [
    "rf=298.257222101",
    "f=0.003352810681182319",
    "es=6.694380022900787e-3",
    "b=6356752.314140356",
]


def make_wkt(method, ellipsoid=GRS80, unit=1, **parameters):
    parameters_wkt = "".join(
        f',PARAMETER["{name}",{value}]' for name, value in parameters.items()
    )
    geogcs_wkt = f'GEOGCS["G",DATUM["D",SPHEROID["S",{ellipsoid[0]},{ellipsoid[1]}]],UNIT["degree",0.01745]]'
    return f'PROJCS["P",{geogcs_wkt},PROJECTION["{method}"]{parameters_wkt},UNIT["u",{unit}]]'


def convert_projection_to_feet(forward):
    return lambda lon, lat: tuple(
        metres / METRES_PER_FOOT for metres in forward(lon, lat)
    )


def unprojected(lon, lat):
    return lon, lat


# Each case holds a CRS definition, its forward projection, and a (lon, lat) point in its area of use.
VALID_CRS_CASES = [
    ("EPSG:3577", albers(GRS80, -18, -36, 0, 132), (150, -40)),
    ("urn:ogc:def:crs:EPSG::9473", albers(GRS80, -18, -36, 0, 132), (115, -12)),
    ("epsg:32755", transverse_mercator(WGS84, 147), (147, -35)),
    ("+init=epsg:32633", transverse_mercator(WGS84, 15, y_0=0), (15, 50)),
    ("EPSG:28350", transverse_mercator(GRS80, 117), (117, -30)),
    ("EPSG:7856", transverse_mercator(GRS80, 153), (153, -28)),
    ("EPSG:3112", lambert(GRS80, -18, -36, 0, 134), (140, -20)),
    ("EPSG:3111", lambert(GRS80, -36, -38, -37, 145, 2.5e6, 2.5e6), (144, -37)),
    ("EPSG:3395", mercator(WGS84), (-70, 60)),
    ("EPSG:3857", mercator((6378137, 0)), (100, -60)),
    ("EPSG:2193", transverse_mercator(GRS80, 173, x_0=1.6e6), (173, -41)),
    ("EPSG:3031", polar_stereographic(WGS84, -71), (-120, -80)),
    ("EPSG:3413", polar_stereographic(WGS84, 70, -45), (100, 75)),
    (
        "EPSG:3035",
        geometry.azimuthal_equal_area(GRS80, 52, 10, 4_321_000, 3_210_000),
        (10, 52),
    ),
    ("EPSG:6931", geometry.azimuthal_equal_area(WGS84, 90), (-100, 40)),
    ("EPSG:6932", geometry.azimuthal_equal_area(WGS84, -90), (140, -60)),
    ("EPSG:6933", geometry.cylindrical_equal_area(WGS84, 30), (25, -20)),
    (
        make_wkt("Polar_Stereographic", latitude_of_origin=-71),
        polar_stereographic(GRS80, -71),
        (60, -70),
    ),
    (
        make_wkt("Sinusoidal", central_meridian=130),
        geometry.sinusoidal(GRS80, 130),
        (145, -35),
    ),
    ("+proj=sinu +R=6371007.181", geometry.sinusoidal((6371007.181, 0)), (145, -35)),
    (
        "+proj=stere +lat_0=90 +k=0.994 +datum=WGS84",
        polar_stereographic(WGS84, 90, k_0=0.994),
        (44, 73),
    ),
    (
        "+proj=stere +lat_0=-90 +lat_ts=-71 +k=2 +ellps=GRS80",
        polar_stereographic(GRS80, -71),
        (60, -70),
    ),
    (
        make_wkt("Polar_Stereographic", latitude_of_origin=-90, scale_factor=0.9),
        polar_stereographic(GRS80, -90, k_0=0.9),
        (6, -70),
    ),
    (
        make_wkt("Mercator_2SP", (6371000, 0), standard_parallel_1=60),
        mercator((6371000, 0), 0, 0.5),
        (10, 55),
    ),
    *(
        (
            f"+proj=utm +zone=55 +south +a=6378137 +{shape}",
            transverse_mercator(GRS80, 147),
            (147, -35),
        )
        for shape in ELLIPSOID_SHAPE_PARAMS
    ),
    (
        "+proj=laea +lat_0=-25 +lon_0=134 +datum=WGS84",
        geometry.azimuthal_equal_area(WGS84, -25, 134),
        (115, -33),
    ),
    ("EPSG:4283", unprojected, (130, -20)),
    (
        'GEOGCS["G",DATUM["D",SPHEROID["S",6378137,298.25]],PRIMEM["Greenwich",0]]',
        unprojected,
        (130, -20),
    ),
    (
        make_wkt(
            "Albers",
            CLARKE_1866,
            Standard_Parallel_1=29.5,
            Standard_Parallel_2=45.5,
            Latitude_Of_Origin=23,
            Central_Meridian=-96,
        ),
        albers(CLARKE_1866, 29.5, 45.5, 23, -96),
        (-75, 35),
    ),
    (
        make_wkt(
            "Transverse_Mercator",
            unit=METRES_PER_FOOT,
            latitude_of_origin=49,
            central_meridian=-2,
            false_easting=1000,
        ),
        convert_projection_to_feet(
            transverse_mercator(GRS80, -2, 1, 1000 * METRES_PER_FOOT, 0, 49)
        ),
        (-2, 54),
    ),
    (
        make_wkt(
            "Lambert_Conformal_Conic_1SP",
            latitude_of_origin=18,
            central_meridian=-77,
            scale_factor=0.999,
        ),
        lambert(GRS80, 18, 18, 18, -77, k_0=0.999),
        (-76, 17),
    ),
    (
        "+proj=utm +zone=53 +south +ellps=GRS80 +units=m",
        transverse_mercator(GRS80, 135),
        (135, -25),
    ),
    (
        "+proj=aea +lat_1=10 +lat_2=10 +R=6371000 +units=ft",
        convert_projection_to_feet(albers((6371000, 0), 10, 10, 0, 0)),
        (5, 15),
    ),
    (
        "+proj=lcc +lat_1=33 +lat_2=45 +lon_0=-96 +a=6378206.4 +rf=294.9786982",
        lambert(CLARKE_1866, 33, 45, 0, -96),
        (-80, 40),
    ),
    (
        "+proj=merc +lon_0=110 +k=0.997 +datum=WGS84",
        mercator(WGS84, 110, 0.997),
        (120, -3),
    ),
    ("+proj=merc +lat_ts=60 +R=6371000", mercator((6371000, 0), 0, 0.5), (10, 55)),
]
INVALID_CRS_CASES = {
    "unknown_code": ["EPSG:99999", "LOCAL:7"],
    "unreadable_crs": [
        *("", "+proj=utm zone", 'GEOGCS["G",PRIMEM["Paris",2.3]]'),
        *(make_wkt("Mercator")[:-1], make_wkt("Mercator") + "]"),
    ],
    "unknown_projection": [
        *(make_wkt("Robinson"), make_wkt("Transverse_Mercator_South_Orientated")),
        *("+proj=robin", "+proj=UTM", "+R=1"),
    ],
    "unknown_parameter": [
        make_wkt("Mercator", bend=1),
        *(
            f"+proj=tmerc +ellps=GRS80 +{param}"
            for param in ("pm=paris", "axis=wsu", "zone=3", "K=1")
        ),
    ],
    "bad_parameter": [
        make_wkt("Mercator", scale_factor='"high"'),
        make_wkt("Mercator", scale_factor="about 1"),
        make_wkt("Polar_Stereographic"),
        *(
            f"+proj={params} +ellps=GRS80"
            for params in ("utm", "utm +zone=1.5", "stere +lat_0=45", "aea +lat_1=10")
        ),
        *(
            f"+proj=lcc +R=1 +lat_1={value}"
            for value in ("about4", "95", "0", "4 +lat_2=-4", "4 +lat_1=4", "1e999")
        ),
        *(
            f"+proj=tmerc {params}"
            for params in (
                "",
                "+ellps=unheard_of",
                "+a=1",
                "+a=1 +b=2",
                "+a=1 +es=1",
                "+R=-1",
            )
        ),
        *(
            f"+proj=tmerc +R=1 +{param}"
            for param in (
                "units=furlong",
                "k=0",
                "k=1 +k_0=1",
                "towgs84=1,2",
                "no_defs=1",
            )
        ),
    ],
}


def test_any_crs_footprints_are_superset_of_standard_conversion(spark, odd, tmp_path):
    archive_dir = write_archive(tmp_path, {"dataset_docs": dataset_docs()})
    rows_by_key = {
        row.object_key: row
        for row in item_footprints_any_crs(spark, archive_dir).collect()
    }
    for upload in datasets.get_valid_uploads(odd):
        row = rows_by_key.pop(upload.key)
        assert (row.west, row.south, row.east, row.north) == pytest.approx(
            geometry.bounds(upload.footprint[0])
        )
    extra_methods_by_crs = {
        row.spatial_reference: row.method
        for row in rows_by_key.values()
        if row.geometry_json
    }
    assert extra_methods_by_crs == {
        "EPSG:28355": "transverse_mercator",
        " EPSG:3577": "albers",
    }
    assert sorted(
        row.status for row in rows_by_key.values() if not row.geometry_json
    ) == ["unknown_code", "unknown_parameter"]


def test_conversion_accepts_any_supported_crs_in_combined_uploads(spark, odd, target):
    item_documents(spark, odd.folder, target)
    rows_by_key = {
        row.object_key: row
        for row in item_conversion_any_crs(spark, odd.folder, target).collect()
    }
    keys = {row.object_key for row in odd.dataset_docs + odd.partner_docs}
    assert rows_by_key.keys() == {
        key for key in keys if not common.get_key_rule_violation(odd, key)
    }
    for i, outcome in enumerate(PARTNER_SYSTEMS.values()):
        row = rows_by_key[f"{K9}/x_6/y_6/{i}.yaml"]
        assert (row.outcome, row.vertex_count) == (
            outcome,
            10 if outcome == "written" else None,
        )
        if row.item_json:
            corner = json.loads(row.item_json)["geometry"]["coordinates"][0][0]
            assert transverse_mercator(GRS80, 147)(*corner) == pytest.approx(
                (300_000, 6_700_000), abs=1e-3
            )

    assert (
        rows_by_key[f"{TILE}/2016/c.yaml"].outcome,
        rows_by_key[f"{K9}/x_6/no-y.yaml"].outcome,
    ) == ("bad_yaml", "no_template")
    archive_upload = datasets.current(odd)[f"{TILE}/2015/b.yaml"]
    assert documents_equal(
        json.loads(rows_by_key[archive_upload.key].item_json),
        json.loads(items.item_json(odd, archive_upload)),
    )
    stored_ids = dict(
        rows_of(
            ItemStore(spark, target).items.read().select("object_key", "dataset_id")
        )
    )
    assert rows_by_key[HOT_KEY].dataset_id == stored_ids[HOT_KEY] == "wins a tie"
    quarantine_reasons = dict(
        rows_of(
            read_output(spark, f"{target}/quarantine/datasets").select(
                "object_key", "reason"
            )
        )
    )
    assert all(
        quarantine_reasons.get(key, "written") == row.outcome
        for key, row in rows_by_key.items()
    )


def test_sample_partner_footprints_are_within_bbox_tolerance(spark, large_sample):
    partner_keys = {row.object_key for row in large_sample.partner_docs}
    partner_keys -= {row.object_key for row in large_sample.dataset_docs}
    rows = [
        row
        for row in item_conversion_any_crs(spark, large_sample.folder).collect()
        if row.object_key in partner_keys
    ]
    assert Counter(row.outcome for row in rows)["written"] > 0.8 * len(rows)
    for item in (json.loads(row.item_json) for row in rows if row.item_json):
        (west, south, east, north), (lon, lat) = (
            item["bbox"],
            item["geometry"]["coordinates"][0][0],
        )
        assert (lon - west + 5) % 360 <= (
            east - west
        ) % 360 + 10 and south - 1 <= lat <= north + 1
