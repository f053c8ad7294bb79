"""Parse typed fields from YAML strings with ``from_yaml``.

Spark has no YAML reader, so a Python UDF converts the requested fields of each document to JSON.
Machine-generated documents differ in their values but share a few *layouts*. Each task therefore
replaces simple values with placeholders, parses each layout once with PyYAML, and substitutes each
document's values into the resulting template. If that could change the result, the document is
parsed directly instead.
"""

import json
import math
import re
import sys
from collections import OrderedDict
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import yaml
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from terrashelf.portions import iter_values, iter_chunks

# Pickle this module by value so that executors only need PyYAML installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULLS = frozenset({"", "~", "null", "Null", "NULL"})
_MERGE_KEY = "<<"

# Captures a leading delimiter and a simple value: a number, name, path or timestamp with no YAML syntax.
_VALUE_TAIL_PATTERN = r"[\w.:/+-]*+(?<!:)"
_VALUE_PATTERN = re.compile(
    rf"""([:,\[-] ?+['"]?+)(?!null|Null|NULL)(-?\w{_VALUE_TAIL_PATTERN}(?: \d{_VALUE_TAIL_PATTERN})?+)(?!['"]:)""",
    re.ASCII,
)
# Placeholder markers. YAML allows these two private-use characters only in scalars and comments.
_BLANK, _NUMERIC = chr(0xE000), chr(0xE001)
_JSON_NUMBERS = re.compile(
    r"(?:-?(?:0|[1-9]\d{0,99})(?:\.\d{1,99})?(?:[eE][-+]?\d\d?)?\0)*+", re.ASCII
)
# Limits on entries, document length and total bytes that bound the memory of each task's layout cache.
_LAYOUTS_KEPT, _LONGEST_KEPT, _BYTES_KEPT = 4096, 20_000, 8 * 2**20

_encode_json = json.JSONEncoder(ensure_ascii=False).encode
_ToJson = Callable[[Any], str]
_Templates = tuple[str, str] | None


class YamlField(NamedTuple):
    """A field to read: its output name, its dotted path in the document and its type.

    Supported types are strings, doubles, and arrays, maps and structs of them. A value that does not
    match the type is read as null. A boolean field indicates whether the path has a non-empty value.
    """

    name: str
    path: str
    type: DataType


class _QuotedScalar(str):
    """A quoted scalar, which is never parsed as a number."""


def from_yaml(text: Column | str, fields: Sequence[YamlField]) -> Column:
    """Parse YAML into a struct of ``fields``, ``parse_error`` and ``unparsed_text``.

    The last two are null if the text is a valid mapping; otherwise the fields are null. Scalars keep
    their original text, so a timestamp reads the same with and without quotes. Only decimal
    notation is parsed as a number, so ``12:30`` and ``0x1F`` are not.
    """

    @F.arrow_udf(StringType())
    def yaml_to_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            map(make_json_converter(fields), iter_values(batches)), len
        ):
            yield pa.array(chunk, pa.string())

    schema = StructType([StructField(field.name, field.type) for field in fields])
    schema.add("parse_error", StringType()).add("unparsed_text", StringType())
    return F.from_json(yaml_to_json(text), schema, {"maxStringLen": str(2**31 - 1)})


def make_json_converter(
    fields: Sequence[YamlField], reuse_layouts: bool = True
) -> Callable[[str | None], str]:
    """Return a function that converts the given ``fields`` of a YAML document to JSON."""
    write_json = _make_object_writer(fields, _format_number)
    write_template = _make_object_writer(fields, _format_number_or_placeholder)

    def convert_directly(document: str | None) -> str:
        try:
            return write_json(_load(document or "", _build_mapping))
        except yaml.YAMLError as error:
            return _encode_json(
                {"parse_error": " ".join(str(error).split()), "unparsed_text": document}
            )

    @_cache_templates
    def get_templates(layout: str) -> _Templates:
        """Return format strings for the layout's JSON and for the scalars it expects to be numeric."""
        first, *rest = layout.split(_BLANK)
        indexed_layout = first + "".join(
            f"{_BLANK}{index}{_BLANK}{part}" for index, part in enumerate(rest)
        )
        try:
            text = write_template(_load(indexed_layout, _build_fixed_key_mapping))
        except yaml.YAMLError:
            return None
        parts = text.replace("{", "{{").replace("}", "}}").split(_BLANK)
        parts[1::2] = [f"{{{index}}}" for index in parts[1::2]]
        parts = "".join(parts).split(_NUMERIC)
        return "".join(parts), "".join(f"{number}\0" for number in parts[1::2])

    def convert_with_template(document: str | None) -> str:
        # An escape sequence could encode one of the two placeholder markers.
        if (
            not document
            or len(document) > _LONGEST_KEPT
            or any(char in document for char in ("\\", _BLANK, _NUMERIC))
        ):
            return convert_directly(document)
        parts = _VALUE_PATTERN.split(document)
        values = parts[2::3]
        parts[2::3] = [_BLANK] * len(values)
        match get_templates("".join(parts)):
            case json_template, numbers_template if _JSON_NUMBERS.fullmatch(
                numbers_template.format(*values)
            ):
                return json_template.format(*values)
        return convert_directly(document)

    return convert_with_template if reuse_layouts else convert_directly


def _cache_templates(
    templates: Callable[[str], _Templates],
) -> Callable[[str], _Templates]:
    """Wrap ``templates`` in an LRU cache keyed by layout. Unlike ``lru_cache``, it also limits total bytes."""
    cache, cache_bytes = OrderedDict(), 0

    def get_entry_size(layout: str, entry: _Templates) -> int:
        return sum(map(sys.getsizeof, (layout, *(entry or ()))))

    def get_or_compute(layout: str) -> _Templates:
        nonlocal cache_bytes
        if layout in cache:
            cache.move_to_end(layout)
            return cache[layout]
        entry = cache[layout] = templates(layout)
        cache_bytes += get_entry_size(layout, entry)
        while cache_bytes > _BYTES_KEPT or len(cache) > _LAYOUTS_KEPT:
            cache_bytes -= get_entry_size(*cache.popitem(last=False))
        return entry

    return get_or_compute


def _load(text: str, mapping: Callable[[list], dict]) -> dict:
    """Build dicts, lists and strings from the YAML parser's event stream.

    This is nearly three times as fast as ``yaml.safe_load``. It also avoids recursion, so a
    deeply nested document cannot crash the worker.
    """
    parser = getattr(yaml, "CBaseLoader", yaml.BaseLoader)(text)
    anchors, stack, values = {}, [], []
    for event in iter(parser.get_event, None):
        event_type = type(event)
        if event_type is yaml.ScalarEvent:
            anchor = event.anchor
            value = (
                _QuotedScalar(event.value)
                if event.style
                else None if event.value in _NULLS else event.value
            )
        elif (
            event_type is yaml.MappingStartEvent
            or event_type is yaml.SequenceStartEvent
        ):
            stack.append((values, event.anchor))
            values = []
            continue
        elif event_type is yaml.MappingEndEvent or event_type is yaml.SequenceEndEvent:
            value = mapping(values) if event_type is yaml.MappingEndEvent else values
            values, anchor = stack.pop()
        elif event_type is yaml.AliasEvent:
            if event.anchor not in anchors:
                raise yaml.YAMLError(f"undefined alias {event.anchor}")
            anchor, value = None, anchors[event.anchor]
        else:
            continue
        values.append(value)
        if anchor:
            anchors[anchor] = value
    if len(values) != 1 or not isinstance(values[0], dict):
        raise yaml.YAMLError("expected one document that holds a mapping")
    return values[0]


def _build_mapping(keys_and_values: list) -> dict:
    try:
        members = dict(zip(keys_and_values[::2], keys_and_values[1::2], strict=True))
    except TypeError as error:
        raise yaml.YAMLError("a key is a list or a mapping") from error
    if _MERGE_KEY in members:
        merge_value = members.pop(_MERGE_KEY)
        for defaults in merge_value if isinstance(merge_value, list) else [merge_value]:
            if not isinstance(defaults, dict):
                raise yaml.YAMLError("only mappings can be merged")
            members = defaults | members
    return members


def _build_fixed_key_mapping(keys_and_values: list) -> dict:
    members = _build_mapping(keys_and_values)
    if _BLANK in "".join(filter(None, members)):
        raise yaml.YAMLError("a key was blanked out")
    return members


def _make_object_writer(fields: Sequence[YamlField], write_number: _ToJson) -> _ToJson:
    field_writers = [
        (
            f"{_encode_json(name)}:",
            path.split("."),
            _make_value_writer(data_type, write_number),
        )
        for name, path, data_type in fields
    ]
    return (
        lambda value: "{"
        + ",".join(
            [
                name + write(_get_by_path(value, path))
                for name, path, write in field_writers
            ]
        )
        + "}"
    )


def _get_by_path(value: Any, path: list[str]) -> Any:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _make_value_writer(data_type: DataType, write_number: _ToJson) -> _ToJson:
    """Return a function that writes a loaded value as JSON of ``data_type``, or as null on a type mismatch."""

    def with_type_check(expected_type: type, write: _ToJson) -> _ToJson:
        return lambda value: (
            write(value) if isinstance(value, expected_type) else "null"
        )

    match data_type:
        case StringType():
            return with_type_check(str, _encode_json)
        case DoubleType():
            return lambda value: write_number(value) if type(value) is str else "null"
        case BooleanType():
            return lambda value: "true" if value else "false"
        case ArrayType():
            write_element = _make_value_writer(data_type.elementType, write_number)
            return with_type_check(
                list, lambda value: "[" + ",".join(map(write_element, value)) + "]"
            )
        case MapType():
            write_value = _make_value_writer(data_type.valueType, write_number)

            def write_entry(key: str | None, value: Any) -> str:
                return f"{_encode_json('null' if key is None else key)}:{write_value(value)}"

            return with_type_check(
                dict,
                lambda value: "{"
                + ",".join(map(write_entry, value, value.values()))
                + "}",
            )
        case StructType():
            nested_fields = [
                YamlField(field.name, field.name, field.dataType) for field in data_type
            ]
            return with_type_check(
                dict, _make_object_writer(nested_fields, write_number)
            )
    raise TypeError(f"cannot read {data_type.simpleString()} from YAML")


def _format_number(scalar: str) -> str:
    try:
        number = float(scalar)
    except ValueError:
        return "null"
    return repr(number) if math.isfinite(number) else "null"


def _format_number_or_placeholder(scalar: str) -> str:
    return (
        f"{_NUMERIC}{scalar}{_NUMERIC}" if _BLANK in scalar else _format_number(scalar)
    )
