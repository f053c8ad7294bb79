"""Flatten the nested layers of a map service's capabilities document into an array.

``from_xml`` needs a schema as deep as the document, and layers can nest to any depth, so the XML is
parsed in Python. The layers are then interpreted in Spark.
"""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LAYERS_SCHEMA = ArrayType(
    StructType()
    .add("layer_no", IntegerType())
    .add("parent_no", IntegerType())
    .add("names", ArrayType(StringType()))
    .add("titles", ArrayType(StringType()))
    .add("dimension", StringType())
)


def parse_layer_tree(xml_text: Column | str) -> Column:
    """Return all ``Layer`` elements in document order, or null if the XML is null or malformed.

    ``parent_no`` is the ``layer_no`` of the layer's direct parent. ``names`` and ``titles`` hold the
    text of its own ``Name`` and ``Title`` children, and ``dimension`` the text of its first
    ``Dimension``. Elements are matched by local name, ignoring namespaces.
    """
    arrow_type = to_arrow_type(_LAYERS_SCHEMA)

    @F.arrow_udf(_LAYERS_SCHEMA)
    def read_layers(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_layers(document.as_py()) for document in documents], arrow_type
        )

    return read_layers(xml_text)


def _extract_layers(document: str | None) -> list[tuple] | None:
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None
    layers = [element for element in root.iter() if _local_name(element) == "Layer"]
    parent_no_by_child = {
        child: layer_no for layer_no, layer in enumerate(layers) for child in layer
    }
    return [
        (
            layer_no,
            parent_no_by_child.get(layer),
            _child_texts(layer, "Name"),
            _child_texts(layer, "Title"),
            next(iter(_child_texts(layer, "Dimension")), None),
        )
        for layer_no, layer in enumerate(layers)
    ]


def _child_texts(layer: ElementTree.Element, name: str) -> list[str]:
    return ["".join(child.itertext()) for child in layer if _local_name(child) == name]


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]
