"""Read catalog documents published by earlier runs or by hand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrashelf.functions.json_text import parse_json_element, parse_json_object
from terrashelf.functions.keys import resolve_link_key
from terrashelf.functions.stac import MEMBER_RELS
from terrashelf.operators.evaluation import compute_once
from terrashelf.operators.ranking import get_latest_per_key

LATEST_WRITE_ORDER = ("written_at", "write_id")


def get_current_documents(versions: DataFrame) -> DataFrame:
    """Return each catalog's latest version, with no fallback to an older one if it is unreadable."""
    return get_latest_per_key(versions, ["catalog_key"], LATEST_WRITE_ORDER)


def parse_documents(
    documents: DataFrame, schema: str = "links array<string>"
) -> DataFrame:
    """Replace ``body`` with the parsed ``document``, which is null if the body cannot be parsed."""
    return compute_once(
        documents, document=parse_json_object(F.col("body"), schema)
    ).drop("body")


def explode_links(
    parsed: DataFrame, base_url: str, keep_empty: bool = False
) -> DataFrame:
    """Explode parsed documents into one row per link, adding ``link_no, rel, href, target_key``.

    With ``keep_empty``, a document without links yields one row in which all four are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = parsed.select("*", explode("document.links").alias("link_no", "_link"))
    links = exploded.select(
        "*", F.inline(F.array(parse_json_element("_link", "rel string, href string")))
    )
    target_key = resolve_link_key(F.col("href"), F.col("catalog_key"), base_url)
    return compute_once(links.drop("document", "_link"), target_key=target_key)


def extract_document_links(
    documents: DataFrame, base_url: str, keep_empty: bool = False
) -> DataFrame:
    """Parse documents with ``catalog_key`` and ``body`` columns and apply ``explode_links``."""
    return explode_links(parse_documents(documents), base_url, keep_empty)


def get_current_links(
    versions: DataFrame, base_url: str, keep_empty: bool = False
) -> DataFrame:
    """Return ``catalog_key, link_no, rel, href, target_key`` for the links of all current documents."""
    return extract_document_links(
        get_current_documents(versions).select("catalog_key", "body"),
        base_url,
        keep_empty,
    )


def is_member_link() -> Column:
    """Return a predicate for links whose target is a catalog *member*: a child or item in this archive."""
    return (
        F.coalesce(F.col("rel").isin(*MEMBER_RELS), F.lit(False))
        & F.col("target_key").isNotNull()
    )
