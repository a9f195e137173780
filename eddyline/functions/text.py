"""Text tokenizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    split,
    when,
)


def ascii_words(text: Column | str) -> Column:
    """Lowercase the text and extract tokens of consecutive ASCII letters, digits and underscores."""
    return regexp_extract_all(lower(text), lit("[a-z0-9_]+"), 0)


def whitespace_pieces(text: Column) -> Column:
    """Split the text on each whitespace character, dropping trailing empty tokens.

    An empty string produces one empty token, whereas a whitespace-only string produces none.
    """
    trimmed = rtrim(text, lit(" \t\n\v\f\r"))
    return when((trimmed != "") | (text == ""), split(trimmed, r"\s")).otherwise(
        array()
    )
