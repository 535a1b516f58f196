"""Text parsing and normalisation expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+")*+)'
_COUNT_PATTERN = r"\A-?[0-9]{1,18}\z"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unclosed."""
    quote_count = length(line) - length(replace(line, lit('"')))
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(~line.contains('"'), split(line, ",")).when(
        quote_count % 2 == 0, quoted_fields
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a field from ``split_csv_line``, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def parse_count(text: Column) -> Column:
    """Parse an integer of up to 18 digits with an optional minus sign, or return null."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def normalise_id(identifier: Column) -> Column:
    """Trim an ID and convert its ASCII letters to uppercase."""
    return translate(trim(identifier), string.ascii_lowercase, string.ascii_uppercase)


def needs_id_normalisation(identifier: Column) -> Column:
    """Check whether ``normalise_id`` would change an ID, which is much cheaper than applying it."""
    return (
        identifier.startswith(" ")
        | identifier.endswith(" ")
        | identifier.rlike("[a-z]")
    )


def normalise_name(name: Column) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " +", " ")
