"""Strict parsers for the fields of raw lines. Each parser returns null for invalid input.

Spark's casts accept padding, signs, exponents and literals such as ``NaN``. These indicate a malformed
feed, so every parser validates the format before casting.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    rtrim,
    schema_of_variant,
    size,
    transform,
    when,
)

FieldParser = Callable[[Column], Column]

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Key of the wrapper and sentinel fields added around a JSON line for parsing. Randomized so input cannot spoof it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:16]}"


def apply_once(value: Column, func: FieldParser) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), func)[0]


def any_text(text: Column) -> Column:
    """Return the text unchanged, even if it is empty."""
    return text


def non_empty(text: Column) -> Column:
    """Return the text, or null if it is empty."""
    return when(text != "", text)


def one_of(*choices: str) -> FieldParser:
    """Return a parser that accepts only exact matches of ``choices``."""
    return lambda text: when(text.isin(*choices), text)


def integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def number(text: Column) -> Column:
    """Parse a number with an optional fractional part as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def amount(text: Column) -> Column:
    """Parse a monetary amount as ``decimal(18,2)``, rounding half away from zero."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(18,2)"))


def plain_time(text: Column) -> Column:
    """Parse a valid UTC timestamp of the form ``2023-12-09 21:06:28``."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def iso_time(text: Column) -> Column:
    """Parse a valid UTC timestamp of the form ``2023-12-09T21:06:28Z``."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"), text.try_cast("timestamp")
    )


def json_object(text: Column, schema: str) -> Column:
    """Parse a line using the DDL ``schema``, returning null unless the line is exactly one JSON object.

    A ``string`` field reads any value as text, which suits integers that may be quoted. A ``variant`` field is
    more expensive, but preserves the JSON type and decimal precision, and distinguishes an explicit null from a
    missing field. A line with an unparseable variant field, such as an object with duplicate keys, also returns null.

    ``from_json`` ignores trailing content after a value. To detect it, the line is parsed as the first element of a
    two-element array, and is accepted only if the second element is the expected sentinel.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "broken",
    }
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<struct<{schema}, {_SENTINEL_KEY} boolean>>, broken string",
        options,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        elements = wrapper[_SENTINEL_KEY]
        has_sentinel = (size(elements) == 2) & get(elements, 1)[_SENTINEL_KEY]
        return when(
            wrapper.broken.isNull() & has_sentinel,
            elements[0].dropFields(_SENTINEL_KEY),
        )

    return when(
        rtrim(text, lit(" \t\r\n")).endswith("}"), apply_once(parsed, unwrap_if_valid)
    )


def json_present(field: Column) -> Column:
    """Check whether a variant field is present and not null."""
    return field.isNotNull() & ~is_variant_null(field)


def json_string(field: Column) -> Column:
    """Return the value of a variant field if it is a JSON string, otherwise null."""
    return when(schema_of_variant(field) == "STRING", field.try_cast("string"))


def json_digits(field: Column) -> Column:
    """Cast a variant field to a string. Numbers with an exponent return null because their original text is lost."""
    return when(schema_of_variant(field) != "DOUBLE", field.try_cast("string"))


def json_amount(field: Column) -> Column:
    """Parse a quoted or unquoted variant field as a monetary amount."""
    return amount(json_digits(field))
