"""Text keys for grouping free-text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_key(text: Column | str) -> Column:
    """Trim surrounding white space and lower-case; accents and inner spaces stay.

    ``trim`` removes only spaces, so tabs, line breaks and other Unicode
    separators are removed with a regular expression. Null stays null and an
    all-blank value becomes the empty string.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.lower(trimmed)
