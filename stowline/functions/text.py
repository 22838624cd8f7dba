"""Integer parsing for hand-edited text, and name normalization for comparisons."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign and surrounding spaces. A plain cast is more permissive.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def looks_like_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a long, returning null if it is not an integer or overflows 64 bits."""
    return F.when(looks_like_integer(text), text.try_cast("long"))


def normalize_name(text: Column | str) -> Column:
    """Apply Unicode NFKC normalization, convert to lowercase and trim surrounding spaces."""

    # Spark has no built-in function for Unicode normalization.
    @F.pandas_udf("string")
    def normalize_nfkc(texts):
        return texts.map(
            lambda value: unicodedata.normalize("NFKC", value), na_action="ignore"
        )

    return F.trim(F.lower(normalize_nfkc(text)))
