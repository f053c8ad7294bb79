"""Test column expressions against known values, and against Python reference implementations on generated input."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from terrashelf.functions import keys, times
from terrashelf.functions.download_paths import (
    normalize_path,
    extract_lat_lon,
    extract_product,
    extract_tile,
)
from terrashelf.functions.json_edits import remove_array_elements
from terrashelf.functions.json_text import json_map_entries, parse_json_object
from terrashelf.functions.templates import extract_template_prefix
from terrashelf.functions.text import format_two_decimals
from terrashelf.functions.xml_layers import parse_layer_tree
from terrashelf.functions.yaml_text import YamlField, from_yaml
from tests.brute_force import common, usage
from tests.support.comparison import rows_of
from tests.support.rows import make_dataframe
from tests.support.settings import session_settings


@pytest.fixture
def column(spark):
    return F.col("value")


def evaluate_expression(spark, expression, values, dtype="string"):
    return [
        row[0]
        for row in rows_of(
            make_dataframe(
                spark, f"value {dtype}", [(value,) for value in values]
            ).select(expression)
        )
    ]


@pytest.mark.parametrize(
    ("template", "key", "prefix"),
    [
        (
            "x_{x}",
            "cover/v2.2.0/s8/x_-12/y_-12/2018/02/22/d.yaml",
            "cover/v2.2.0/s8/x_-12",
        ),
        (
            "x_{x}/y_{y}",
            "cover/v2.2.0/s8/x_-12/y_-12/2018/02/22/d.yaml",
            "cover/v2.2.0/s8/x_-12/y_-12",
        ),
        (
            "x_{x}/y_{y}",
            "water/summary/x_-18/y_-22/d.yaml",
            "water/summary/x_-18/y_-22",
        ),
        ("x_{x}/y_{y}", "a/X_1/y_2/b/c.yaml", "a/X_1/y_2"),
        ("x_{x}/y_{y}", "a/x_1/between/y_2/c.yaml", "a/x_1/between/y_2"),
        ("x_{x}/y_{y}", "a/x_1/y_2.yaml", ""),
        (
            "lon_{lon}/lat_{lat}",
            "tides/v2/lon_114/lat_-22/d.yaml",
            "tides/v2/lon_114/lat_-22",
        ),
        ("canopy/{x}_{y}", "canopy/-11_-20/d.yaml", "canopy/-11_-20"),
        ("x_{x}", "x_1/x_2/d.yaml", "x_1/x_2"),
        ("y_{y}/{year:4}", "a/y_1/15/06/d.yaml", "a/y_1/15/06"),
        ("v1.0 (é)", "a/V1.0 (É)/d.yaml", "a/V1.0 (É)"),
    ],
)
def test_template_extracts_catalog_prefix(spark, column, template, key, prefix):
    assert evaluate_expression(
        spark, extract_template_prefix(column, template), [key]
    ) == [prefix]


@pytest.mark.parametrize(
    "template", ["a{f}", "{f}_{g}", "a/{f:3}", "{f}a{g:2}/_", "{f}{g}", "a_a"]
)
def test_template_matches_shortest_prefix(spark, column, template):
    rng = random.Random(template)
    random_keys = [
        "".join(rng.choices("aA_//\n", k=rng.randrange(16))) for _ in range(3000)
    ]
    expected = [common.template_prefix(template, key) or "" for key in random_keys]
    assert any(expected)
    assert (
        evaluate_expression(
            spark, extract_template_prefix(column, template), random_keys
        )
        == expected
    )


def test_template_does_not_backtrack_on_long_key(spark, column):
    assert evaluate_expression(
        spark, extract_template_prefix(column, "{a}-{b}-{c}-{d}-{e}!"), ["-/" * 50_000]
    ) == [""]


def test_parse_json_object_matches_reference_on_malformed_json(spark, column):
    # The malformed inputs are synthetic: random mutations of valid JSON.
    rng = random.Random(0)
    texts = {None, "", "null", "[{}]", '""', "3"}
    valid = [
        '{"m":{"a":[1,2],"a":3,"b":null},"l":[{"k":"x"},3,null],"z":[{"q":2}]}',
        '{"m":[1],"l":{"a":1}}',
        " {} \n",
    ]
    for _ in range(10_000):
        text = rng.choice(valid)
        offset = rng.randrange(len(text) + 1)
        fragment = rng.choice([*"{}[],:\"' 01x\n\\", "", "NaN", ",{}", "]}"])
        texts.add(text[:offset] + fragment + text[offset + rng.choice([0, 0, 1, 99]) :])
    parsed = evaluate_expression(
        spark,
        parse_json_object(column, "m map<string, string>, l array<string>"),
        texts,
    )
    for text, actual in zip(texts, parsed, strict=True):
        expected = common.json_object(text)
        assert (actual is None) == (expected is None), text
        if expected is not None:
            assert (actual.m is not None) == isinstance(expected.get("m"), dict), text
            assert (actual.l is not None) == isinstance(expected.get("l"), list), text


def test_oversized_json_keys_and_values_do_not_drop_members(spark, column):
    long_key = "n" * 60_000
    oversized_members = [
        f'"{long_key}":1',
        json.dumps('q"' * 30_000) + " :1",
        f'"a":{{"{long_key}":1}}',
    ]
    oversized_members += ['"a":' + "9" * 1001, '"a":' + json.dumps("t" * 21_000_000)]
    texts = [
        f'{{"m":{{"first":"1",{member},"last":"[2]"}}}}' for member in oversized_members
    ]
    actual = evaluate_expression(
        spark,
        json_map_entries(parse_json_object(column, "m map<string, string>")["m"])[
            "key"
        ],
        texts,
    )
    assert actual == [list(json.loads(text)["m"]) for text in texts]


def test_json_strings_are_not_parsed_as_arrays_or_objects(spark, column):
    text = r"""{"m": {"[k": "[1]", "a\",\"[": ",", "z": [1]}, "l": ["{}", " \n[]", "\u007B}", "x{", {}]}"""
    for keep, value in ((True, "[1]"), (False, "")):
        (actual,) = evaluate_expression(
            spark,
            parse_json_object(column, "m map<string, string>, l array<string>", keep),
            [text],
        )
        assert (actual.m, actual.l) == (
            {"[k": value, 'a","[': ",", "z": "[1]"},
            ["", "", "", "x{", "{}"],
        )


def test_remove_array_elements_preserves_surrounding_text(spark, column):
    text = r""" {"links": 1, "n": 1.0e2, "l\u0069nks" : [ {"a": "],"}, 2 ,null], "o": {"links": [1]}} """
    expected = r""" {"links": 1, "n": 1.0e2, "l\u0069nks" : [{"a": "],"},null], "o": {"links": [1]}} """
    assert evaluate_expression(
        spark, remove_array_elements(column, "links", F.lit([1])), [text]
    ) == [expected]


TIMESTAMP_STRINGS = [
    "2019-03-04",
    "2019-03-04T11:20:30",
    "2019-03-04 11:20:30.9+10:00",
    "2019-03-04T11:20:30.123456789Z",
    "1969-12-31T23:59:59.5-03:30",
    "2019-10-06T23:59:59+23:59",
    "2019-04-06T00:00:00-19:00",
    "2019-03-04T11:20:30-00:01",
    "2019-03-04T11:20:30+24:00",
    "2019-03-04T11:20:30+10:60",
    "2020-02-29",
    "2019-02-29",
    "2019-3-4",
    "2019-03-04T24:00:00",
    "2019-03-04T11:20",
    "2019-03-04Z",
    "2019-03-04T11:20:30+1000",
    "2019-03-04\n",
    " 2019-03-04",
    "0000-01-01",
    "",
]


@pytest.mark.parametrize("zone", ["UTC", "Australia/Lord_Howe"])
def test_parse_timestamp_is_independent_of_session_time_zone(spark, column, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_expression(
            spark, times.parse_timestamp(column), TIMESTAMP_STRINGS
        ) == [common.read_time(text) for text in TIMESTAMP_STRINGS]


def test_format_with_offset_preserves_local_time_and_offset(spark, column):
    valid_timestamps = [text for text in TIMESTAMP_STRINGS if common.read_time(text)]
    expected = [
        common.read_time(text).replace(microsecond=0).isoformat()
        for text in valid_timestamps
    ]
    assert (
        evaluate_expression(spark, times.format_with_offset(column), valid_timestamps)
        == expected
    )


@pytest.mark.parametrize("text", TIMESTAMP_STRINGS)
def test_parse_time_argument_matches_reference(text):
    if expected := common.read_time(text):
        assert times.parse_time_argument(text) == expected
    else:
        with pytest.raises(ValueError, match="unreadable time"):
            times.parse_time_argument(text)


@pytest.mark.parametrize(
    "typed",
    [
        "2020-10-01",
        "20201001",
        "2020/10/1",
        "1 Oct 2020",
        " October 1, 2020 00:00",
        "2020-10-01T10:00+1000",
    ],
)
def test_normalize_time_input_accepts_common_formats(typed):
    assert times.parse_time_argument(times.normalize_time_input(typed)) == datetime(
        2020, 10, 1, tzinfo=UTC
    )


@pytest.mark.parametrize("typed", ["01/10/2020", "31 Feb 2020", "last week", ""])
def test_normalize_time_input_rejects_ambiguous_or_invalid_values(typed):
    with pytest.raises(ValueError, match="unreadable time"):
        times.normalize_time_input(typed)


def test_week_key_uses_iso_year_by_default(spark, column):
    days = [date(2018, 12, 1) + timedelta(days=offset) for offset in range(1200)]
    assert evaluate_expression(spark, times.week_key(column), days, "date") == [
        f"{day:%G%V}" for day in days
    ]
    assert evaluate_expression(
        spark, times.week_key(column, calendar_year=True), [date(2021, 1, 1)], "date"
    ) == ["202153"]


def test_millis_between_rounds_down(spark, column):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    ends = [
        start + timedelta(microseconds=micros)
        for micros in (-1001, -1000, -1, 0, 999, 1000)
    ]
    assert evaluate_expression(
        spark, times.millis_between(F.lit(start), column), ends, "timestamp"
    ) == [-2, -1, -1, 0, 0, 1]


def test_format_two_decimals_matches_printf(spark, column):
    values = [size * 1_000_000 / 1e9 for size in range(-3000, 30_000, 5)] + [
        -0.001,
        0.0049,
        1234567.005,
        1e6 / 3,
    ]
    assert evaluate_expression(
        spark, format_two_decimals(column), values, "double"
    ) == [f"{value:.2f}" for value in values]


def test_key_functions_handle_multibyte_characters(spark, column):
    samples = ["水/é😀/ü.yaml", "top.yaml", "/.yaml", "a//.yaml.yaml"]
    parts = F.array(
        keys.folder_of(column),
        keys.file_name(column),
        keys.to_metadata_key(keys.to_item_key(column)),
    )
    assert evaluate_expression(spark, parts, samples) == [
        [common.parent_folder(key), common.file_name(key), key] for key in samples
    ]


def test_parses_download_paths_for_each_product_family(spark, column):
    expected = {
        "WOfS/summary/v2/x_-18/y_-22/W.tif": [
            "WOfS/summary",
            "-18,-22",
            "<none>",
            "<none>",
        ],
        "item_v2/v2/lon_114/lat_-22/T_REL_271_114.36_-22.31.tif": [
            "item_v2/v2",
            "271",
            "-22.31",
            "114.36",
        ],
        "nidem/v1/lon_114/lat_-22/N_271_114.36_-22.31.tif": [
            "nidem/v1",
            "271",
            "-22.31.tif",
            "114.36",
        ],
        "L2/sentinel-2-nrt/R/A_A018000_T55HFA_N02.07/NBAR/b.tif": [
            "L2/sentinel-2-nrt",
            "55HFA",
            "<none>",
            "<none>",
        ],
        "mangrove_cover/-11_-20/M.tif": [
            "mangrove_cover",
            "<none>",
            "<none>",
            "<none>",
        ],
        "weathering-intensity/v1/w.tif": ["weathering-intensity/v1", " ", " ", " "],
    }
    path = normalize_path(column)
    path_fields = F.array(
        extract_product(path), extract_tile(path), *extract_lat_lon(path)
    )
    assert evaluate_expression(spark, path_fields, expected) == list(expected.values())


def test_download_path_parsing_matches_reference_on_random_paths(spark, column):
    prefixes = [
        "WOfS",
        "bare-earth",
        "hltc",
        "item_v2",
        "nidem",
        "L2/sentinel-2-nrt",
        "mangrove_cover",
        "projects",
        "",
    ]
    segments = [
        "",
        ".",
        "..",
        "x_1",
        "x_",
        "y_-2",
        "X_3",
        "NBAR",
        "A_T55_N",
        "_",
        "é",
        *prefixes,
    ]
    file_names = [
        ".tif",
        "x_9.tif",
        "A_B_C.TIF",
        "A_B_C_D.tif_E_F.tiff",
        "A_B_C_D_E.tif",
    ]
    rng = random.Random(0)
    paths = [
        "/".join(
            [
                rng.choice(prefixes),
                *rng.choices(segments, k=rng.randrange(5)),
                rng.choice(file_names),
            ]
        )
        for _ in range(20_000)
    ]
    path = normalize_path(column)
    path_fields = F.array(
        extract_product(path), extract_tile(path), *extract_lat_lon(path)
    )
    assert evaluate_expression(spark, path_fields, paths) == [
        list(usage.path_facts(text)) for text in paths
    ]


def test_yaml_fields_parse_to_declared_type_or_null(spark, column):
    fields = [
        YamlField("text", "a.b", StringType()),
        YamlField("numbers", "c", ArrayType(DoubleType())),
    ]
    expected = {
        "a: {b: 2020-01-01 10:00:00}\nc: [1, 2e3, '4', .nan, x, ~]": (
            "2020-01-01 10:00:00",
            [1, 2000, *[None] * 4],
        ),
        "a: {b: 'null'}\nc: 5": ("null", None),
        "x: &n [7]\na: {b: *n}\nc: *n": (None, [7]),
        "a: {b: first}\na: {b: last}": ("last", None),
    }
    assert [
        tuple(row)[:2]
        for row in evaluate_expression(spark, from_yaml(column, fields), expected)
    ] == list(expected.values())


def test_malicious_documents_do_not_fail_the_job(spark, column):
    # Synthetic inputs: very deep nesting, and XML entities that would expand to gigabytes (billion laughs).
    nested_yaml = f"id: deep\nmore: {'[' * 5000}{']' * 5000}"
    assert evaluate_expression(
        spark,
        from_yaml(column, [YamlField("id", "id", StringType())])["id"],
        [nested_yaml],
    ) == ["deep"]
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9))
    documents = [
        "<Layer>" * 5000 + "</Layer>" * 5000,
        f'<!DOCTYPE a [<!ENTITY e0 "lol">{entities}]><a>&e9;</a>',
    ]
    assert evaluate_expression(
        spark, F.array_size(parse_layer_tree(column)), documents
    ) == [5000, None]


def test_links_resolve_relative_to_source_document(spark, column):
    expected = {
        "https://here.example/a/../b.json": "a/../b.json",
        "https://here.example.org/a.json": None,
        "/top.json": "top.json",
        "./c/%20.json": "a/b/c/%20.json",
        "../../../up.json": "up.json",
        "": None,
    }
    target_key = keys.resolve_link_key(
        column, F.lit("a/b/catalog.json"), "https://here.example"
    )
    assert evaluate_expression(spark, target_key, expected) == list(expected.values())
