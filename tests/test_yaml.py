"""Tests that YAML parsing gives identical results with and without the layout cache."""

import json
import random

import pytest
import yaml
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, MapType, StringType

from terrashelf.functions import yaml_text
from terrashelf.functions.yaml_text import YamlField, make_json_converter
from terrashelf.plans.items.datasets import FIELDS
from tests.support.odd_archive import DOCUMENTS
from tests.support.rows import metadata

SMALL_FIELDS = [
    YamlField("text", "a", StringType()),
    YamlField("numbers", "b", ArrayType(DoubleType())),
    YamlField("members", "c", MapType(StringType(), StringType())),
    YamlField("has_a", "a", BooleanType()),
]
# Synthetic data: syntax and value fragments used to fuzz documents.
YAML_FUZZ_TOKENS = [
    *"{}[],:\"' 01xe-+#&*!|>?%\n\t_.~\\é",
    "null",
    "&n-1 ",
    "*n-1",
    ": ",
    "- ",
    " 1",
    "!!str ",
    "|-\n ",
    "<<",
]


def assert_parsers_agree(fields, documents):
    convert_cached = make_json_converter(fields)
    convert_uncached = make_json_converter(fields, reuse_layouts=False)
    parsed_count = 0
    for document in documents:
        expected = json.loads(convert_uncached(document))
        assert json.loads(convert_cached(document)) == expected, document
        parsed_count += "parse_error" not in expected
    assert parsed_count >= len(documents) / 10


def mutate_texts(texts, count):
    rng = random.Random(0)
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(YAML_FUZZ_TOKENS)
                + text[offset + rng.choice([0, 0, 1, 3]) :]
            )
        yield text


def test_parsers_agree_on_sample_documents(sample):
    assert_parsers_agree(FIELDS, [row.yaml_text for row in sample.dataset_docs])


def test_parsers_agree_on_fuzzed_metadata():
    block_style = [text for text in DOCUMENTS.values() if text]
    flow_style = [
        yaml.safe_dump(yaml.safe_load(metadata()), default_flow_style=True)
    ] * 20
    assert_parsers_agree(
        FIELDS, [*block_style, *mutate_texts(block_style + flow_style, 2000)]
    )


def test_parsers_agree_on_fuzzed_short_documents():
    texts = [
        "a: 2020-01-02 03:04:05+10:00\nb:\n- 1.5\n- -2e3\nc:\n  k1: x/y.tif\n  k2: 'q-1'\n",
        "{a: one two, b: [1, 0.5,-3], c: {k: v, 'k-2': \"w\"}}",
        '{"a": "x", "b": [1, 2], "c": {"k": "v", "l": null}}',
        "n: &n-1 [7, 08]\na: |\n  x: 1\n  - 2\nb: *n-1\nc: {? k : v, a-b: c}\n",
    ]
    assert_parsers_agree(SMALL_FIELDS, [*texts, *mutate_texts(texts, 30_000)])


@pytest.mark.parametrize(
    "value",
    ["null", "NULL", "nullable", "007", "1e999", "1_000", "1.", "nan", "0x1F", "12:30"],
)
def test_parsers_agree_when_scalar_type_changes_in_cached_layout(value):
    assert_parsers_agree(
        SMALL_FIELDS,
        ["a: 1\nb: [1]\nc: {k: 1}", f"a: {value}\nb: [{value}]\nc: {{k: {value}}}"],
    )


def test_shared_layout_is_parsed_once(monkeypatch):
    original_load, parsed_texts = yaml_text._load, []
    monkeypatch.setattr(
        yaml_text,
        "_load",
        lambda text, mapping: parsed_texts.append(text) or original_load(text, mapping),
    )
    convert = make_json_converter(FIELDS)
    documents = [
        metadata(f"id-{n}", extent__coord__ll={"lon": n / 7, "lat": -n})
        for n in range(50)
    ]
    assert [
        json.loads(convert(text))["corners"]["ll"]["lon"] for text in documents
    ] == [n / 7 for n in range(50)]
    assert len(parsed_texts) == 1


def test_frequently_used_layout_is_not_evicted_by_rare_layouts(monkeypatch):
    original_load = yaml_text._load
    parsed_prefixes = []
    monkeypatch.setattr(
        yaml_text,
        "_load",
        lambda text, mapping: parsed_prefixes.append(text[0])
        or original_load(text, mapping),
    )
    convert = make_json_converter(SMALL_FIELDS)
    for n in range(500):
        assert json.loads(convert(f"a: common{n}"))["text"] == f"common{n}"
        assert json.loads(convert(f"b: [{n}]\n# note{n} {'word ' * 3800}"))[
            "numbers"
        ] == [n]
    assert (parsed_prefixes.count("a"), parsed_prefixes.count("b")) == (1, 500)
