"""String column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(text, F.lit(" \t\r\n"))


def format_two_decimals(value: Column) -> Column:
    """Format a double like C's ``%.2f``, rounding its exact binary value half to even.

    ``format_string`` would format 0.125 as 0.13.
    """
    return F.call_function("format_number", value, F.lit("0.00"))


def from_base64(text: Column) -> Column:
    """Decode padded standard base64 to a UTF-8 string, or return null for any other input."""
    is_well_formed = text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
        F.octet_length(text) % 4 == 0
    )
    return F.when(is_well_formed, F.try_validate_utf8(F.unbase64(text).cast("string")))
