"""Path templates such as ``x_{x}/y_{y}``, which define the locations of a product's catalogs.

``{f}`` matches one or more characters and ``{f:4}`` four or more, including slashes. Everything
else is a case-insensitive literal.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = re.compile(r"\{\w*(?::(\d+))?\}")


def extract_template_prefix(key: Column, template: str) -> Column:
    """Return the key's catalog folder for a template, preserving case, or an empty string if there is no match.

    The folder is the shortest prefix of the key that is followed by a slash and more text and that
    matches ``<any text>/<template>`` or, as a fallback, the template alone.
    """
    return F.regexp_extract(key, build_prefix_pattern(template), 0)


def build_prefix_pattern(template: str) -> str:
    """Build the regular expression that matches the catalog folder."""
    return rf"(?isu)\A(?:{_build_shortest_match_pattern('{folder}/' + template)}|{_build_shortest_match_pattern(template)})"


def _build_shortest_match_pattern(template: str) -> str:
    """Build a pattern that matches every literal at its earliest position.

    Fields match anything, so an earlier position never rules out a match that a later one allows.
    Atomic groups can therefore safely prevent backtracking, which keeps matching linear on long keys.
    """
    parts = _FIELD_PATTERN.split(template)
    literals = [re.escape(part) for part in parts[::2]]
    literals[-1] += "(?=/.)"
    fields = zip(parts[1::2], literals[1:], strict=True)
    return literals[0] + "".join(
        f"(?>.{{{min_width or 1},}}?{literal})" for min_width, literal in fields
    )
