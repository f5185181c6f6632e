"""Normalized keys for matching names and contact details."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: Column | str) -> Column:
    """Lowercase the text and trim spaces (U+0020), returning null if the result is empty.

    Tabs, non-breaking spaces, inner spaces and accents are preserved, so they affect matching.
    """
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9]", "")
