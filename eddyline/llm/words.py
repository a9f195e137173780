"""Column expressions for sanitising document text and splitting it into words on ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def split_words(text: Column) -> Column:
    """Split non-null text into an array of words."""
    # Splitting on a single literal character is much faster than splitting on a regex.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
