"""Strict JSON parsing with no length limits on member names, numbers or strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
_NO_SIZE_LIMITS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)

# The parser rejects names over 50,000 characters, and the limit is not configurable. A member with
# a long name is therefore split into two members with these sentinel keys: one for its name and one
# for its value. The keys start with a Unicode noncharacter, which should not occur in real text.
_LONG_NAME_THRESHOLD = 20_000
_LONG_NAME, _ITS_VALUE = (
    f"{chr(0xFDD0)} {name}" for name in ("long name", "its value")
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_EMBEDDED_JSON_PATTERN = (
    r'"(?=(?: |\\[tnr]|\\u00(?i:20|09|0a|0d))*+(?:[\[{]|\\u00[57][bB]))'
    r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"(?!\s*+:)'
)


def parse_json_object(
    text: Column, fields_ddl: str, keep_member_texts: bool = True
) -> Column:
    """Parse the listed members of a JSON object, or return null unless the entire text is one object.

    ``fields_ddl`` is a DDL field list. A member that is missing or does not match its declared type
    is null. Declare arrays as ``array<string>`` and objects as ``map<string, string>``: any value can
    be read as a string, so one mistyped element cannot null out the others. Read such maps with
    ``json_map_entries``.

    A string in an array that looks like a JSON array or object is read as empty, so that it cannot
    be mistaken for one. If ``keep_member_texts`` is false, the same applies to member values.
    """

    def parse(json_text: Column) -> Column:
        def validate(parsed: Column) -> Column:
            # A type mismatch is flagged as malformed, just like a syntax error. Only then is the text
            # reparsed, without any members, to distinguish the two.
            syntax_only = _parse_with_sentinel(json_text, "")
            is_valid = _is_fully_parsed(parsed, json_text) | F.exists(
                syntax_only, lambda reparsed: _is_fully_parsed(reparsed, json_text)
            )
            return F.when(is_valid, F.get(parsed["values"], 0).dropFields("_end"))

        return F.transform(_parse_with_sentinel(json_text, f"{fields_ddl},"), validate)[
            0
        ]

    masked = F.array(
        _mask_embedded_json(text, after=r"\[," if keep_member_texts else r"\[,:")
    )
    return F.transform(F.transform(masked, _rewrite_long_names), parse)[0]


def parse_json_element(element: Column | str, fields_ddl: str) -> Column:
    """Parse the listed members of a string element from ``parse_json_object``; all null unless it is an object."""
    return F.from_json(element, fields_ddl, _NO_SIZE_LIMITS)


def json_map_entries(json_map: Column) -> Column:
    """Return the ``key, value`` entries of a map from ``parse_json_object``, preserving order and duplicate keys."""
    entries = F.map_entries(json_map)

    def restore_long_name(entry: Column, index: Column) -> Column:
        name = F.when(
            entry["key"] == _ITS_VALUE, F.get(F.map_values(json_map), index - 1)
        ).otherwise(entry["key"])
        return entry.withField("key", name)

    restored = F.filter(
        F.transform(entries, restore_long_name),
        lambda entry: entry["key"] != _LONG_NAME,
    )
    return F.when(F.map_contains_key(json_map, _LONG_NAME), restored).otherwise(entries)


def _mask_embedded_json(text: Column, after: str) -> Column:
    masked = _replace_outside_strings(
        text, rf"([{after}])\s*+{_EMBEDDED_JSON_PATTERN}", '$2""'
    )
    return F.when(text.rlike(r'" *+(?:[\[{]|\\[tnr]|\\u00[0257])'), masked).otherwise(
        text
    )


def _rewrite_long_names(text: Column) -> Column:
    name_pattern = rf'("(?:[^"\\]|\\.){{{_LONG_NAME_THRESHOLD},}}+")\s*+:'
    rewritten = _replace_outside_strings(
        text, name_pattern, f'"{_LONG_NAME}":$2,"{_ITS_VALUE}":'
    )
    return F.when(
        (F.octet_length(text) > _LONG_NAME_THRESHOLD)
        & text.rlike(rf'"[^"]{{{_LONG_NAME_THRESHOLD}}}|\\"'),
        rewritten,
    ).otherwise(text)


def _replace_outside_strings(text: Column, pattern: str, replacement: str) -> Column:
    """Replace matches that start outside JSON strings. The pattern must begin with its only capture group, ``$2``."""
    lookahead = pattern.replace("(", "(?:", 1)
    return F.regexp_replace(
        text,
        rf'(?s)\G((?:(?!{lookahead})(?:{_STRING_PATTERN}|[^"]))*+){pattern}',
        f"$1{replacement}",
    )


def _parse_with_sentinel(text: Column, fields_ddl: str) -> Column:
    """Parse the text as the first element of a JSON array whose second element is an end sentinel.

    ``from_json`` stops after one value and ignores trailing content. The sentinel is the text's own
    hash, which the text cannot forge, so it is only reached if there is no trailing content. The
    result is wrapped in a one-element array so that a lambda can reuse the parsed value.
    """
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit(',{"_end":'), F.xxhash64(text), F.lit("}]}")
    )
    schema = f"values array<struct<{fields_ddl} _end bigint>>, _malformed string"
    return F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS | _NO_SIZE_LIMITS))


def _is_fully_parsed(parsed: Column, text: Column) -> Column:
    values = parsed["values"]
    reached_end = F.get(values, 1)["_end"].eqNullSafe(F.xxhash64(text))
    return parsed["_malformed"].isNull() & reached_end
