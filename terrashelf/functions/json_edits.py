"""Remove elements from an array in a JSON document, preserving all other text verbatim."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")


def remove_array_elements(
    document: Column | str, member: str, indices: Column | str
) -> Column:
    """Remove the elements at the zero-based ``indices`` from the array ``member`` of a valid JSON object.

    Where ``indices`` is null, the document is returned without being parsed.
    """

    @F.arrow_udf("string")
    def remove_elements(texts: pa.Array, index_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), index_lists.to_pylist())
        return pa.array(
            [
                (
                    _remove_elements_from_text(text, member, set(row_indices))
                    if row_indices
                    else text
                )
                for text, row_indices in pairs
            ],
            pa.string(),
        )

    return remove_elements(document, indices)


def _remove_elements_from_text(text: str, member: str, indices: set[int]) -> str:
    spans = list(_iter_element_spans(text, text.index("{")))
    value_spans = {
        json.loads(text[start:stop]): span
        for (start, stop), span in zip(spans[::2], spans[1::2])
    }
    array_start, array_end = value_spans[member]
    remaining = (
        text[start:stop]
        for index, (start, stop) in enumerate(_iter_element_spans(text, array_start))
        if index not in indices
    )
    return f"{text[:array_start]}[{','.join(remaining)}]{text[array_end:]}"


def _iter_element_spans(text: str, offset: int) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` span of each key and value in the array or object that starts at ``offset``."""
    raw_decode = json.JSONDecoder(parse_int=len, parse_float=len).raw_decode
    stop = offset + 1
    while text[start := _SEPARATOR_PATTERN.match(text, stop).end()] not in "]}":
        _, stop = raw_decode(text, start)
        yield start, stop
