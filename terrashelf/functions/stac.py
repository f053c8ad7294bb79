"""Constants and helpers shared by all STAC documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The version of the STAC specification that catalogs and collections declare.
STAC_VERSION = "0.6.0"

# Link relations for a catalog's position in the hierarchy and for its members.
STRUCTURAL_RELS = ("self", "parent", "root")
MEMBER_RELS = ("child", "item")


def build_link(href: Column, rel: str) -> Column:
    """Build a STAC link struct."""
    return F.struct(href.alias("href"), F.lit(rel).alias("rel"))
