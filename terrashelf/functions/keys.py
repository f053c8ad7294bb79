"""Parse and classify object keys, and derive related keys and links from them."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

METADATA_SUFFIX = ".yaml"
ITEM_SUFFIX = "_STAC.json"
CATALOG_NAME = "catalog.json"
ROOT_CATALOG_KEY = CATALOG_NAME
# Image file extensions. Other variants, such as .TIFF, are not matched.
IMAGE_SUFFIXES = (".TIF", ".tif", ".tiff")


def file_name(key: Column) -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(key, "/", -1)


def folder_of(key: Column) -> Column:
    """Return the part of the key before the last slash, or an empty string if it has no slash."""
    return _drop_last_bytes(key, F.octet_length(file_name(key)) + 1)


def folder_with_slash(key: Column) -> Column:
    """Return the key up to and including the last slash, or an empty string if it has no slash."""
    return _drop_last_bytes(key, F.octet_length(file_name(key)))


def _drop_last_bytes(key: Column, num_bytes: Column | int) -> Column:
    """Drop trailing bytes. Slicing by bytes avoids the two scans of the key needed to count characters."""
    return F.substring(key.cast("binary"), 1, F.octet_length(key) - num_bytes).cast(
        "string"
    )


def first_segment(key: Column) -> Column:
    """Return the part of the key before the first slash."""
    return F.substring_index(key, "/", 1)


def slash_count(key: Column) -> Column:
    """Return the number of slashes in the key."""
    return F.octet_length(key) - F.octet_length(F.replace(key, F.lit("/")))


def is_image(key: Column) -> Column:
    """Return whether the key has an image file extension."""
    return reduce(or_, (key.endswith(suffix) for suffix in IMAGE_SUFFIXES))


def is_metadata(key: Column) -> Column:
    """Return whether the key has the dataset metadata suffix."""
    return key.endswith(METADATA_SUFFIX)


def is_item(key: Column) -> Column:
    """Return whether the key has the STAC item suffix."""
    return key.endswith(ITEM_SUFFIX)


def is_catalog(key: Column) -> Column:
    """Return whether the key's file name is exactly the catalog file name."""
    return key.endswith(f"/{CATALOG_NAME}") | (key == CATALOG_NAME)


def to_item_key(metadata_key: Column) -> Column:
    """Return the key of the item that a metadata file is converted to."""
    return _replace_suffix(metadata_key, METADATA_SUFFIX, ITEM_SUFFIX)


def to_metadata_key(item_key: Column) -> Column:
    """Return the key of the metadata file that an item was converted from."""
    return _replace_suffix(item_key, ITEM_SUFFIX, METADATA_SUFFIX)


def _replace_suffix(key: Column, old: str, new: str) -> Column:
    return F.concat(_drop_last_bytes(key, len(old)), F.lit(new))


def build_catalog_key(folder: Column) -> Column:
    """Return the key of the catalog in a folder."""
    return F.concat(folder, F.lit(f"/{CATALOG_NAME}"))


def build_href(key: Column | str, base_url: str) -> Column:
    """Return the public URL of a key."""
    return F.concat(F.lit(f"{base_url}/"), key)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from a string that is known to start with it."""
    return F.substr(text, F.lit(len(prefix) + 1))


def resolve_link_key(href: Column, document_key: Column, base_url: str) -> Column:
    """Resolve a link in the document at ``document_key`` to its target key.

    Empty and external links resolve to null. Relative links are resolved against the document's
    folder, and ``..`` never goes above the bucket root. Nothing is percent-decoded.
    """
    segments = F.split(document_key, "/")
    folder_segments = F.slice(
        segments,
        1,
        F.when(folder_of(document_key) == "", 0).otherwise(F.size(segments) - 1),
    )
    resolved_key = F.aggregate(
        F.split(href, "/"),
        folder_segments,
        _resolve_segment,
        lambda path: F.array_join(path, "/"),
    )
    return (
        F.when(href.startswith(f"{base_url}/"), strip_prefix(href, f"{base_url}/"))
        .when((href == "") | href.contains("://"), None)
        .when(href.startswith("/"), strip_prefix(href, "/"))
        .otherwise(resolved_key)
    )


def _resolve_segment(path: Column, segment: Column) -> Column:
    return (
        F.when(segment == ".", path)
        .when(segment == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0))))
        .otherwise(F.concat(path, F.array(segment)))
    )
