"""Expressions for parsing delimited log lines. Malformed input yields null instead of raising."""

from string import digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

# Padding is the space character and all control characters below it (0x00-0x20).
PADDING_CHARS = "".join(map(chr, range(0x21)))

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999


def _strip_trailing(text: Column, char: str) -> Column:
    """Strip trailing ``char``. Checks the end first: trimming is a full scan and rarely needed."""
    return when(text.endswith(char), rtrim(text, lit(char))).otherwise(text)


def split_comma_fields(line: Column, num_fields: int) -> Column:
    """Split a line into its first ``num_fields`` fields, plus one element for any remainder.

    Trailing empty fields are ignored.
    """
    return split(_strip_trailing(line, ","), ",", num_fields + 1)


def has_value(field: Column) -> Column:
    """Return whether a ``label:value`` field has a non-colon character after its first colon."""
    return _strip_trailing(field, ":").contains(":")


def field_label(field: Column) -> Column:
    """Extract the text before the first colon."""
    return substring_index(field, ":", 1)


def field_value(field: Column) -> Column:
    """Extract the text between the first colon and the next; null if there is no colon."""
    return when(
        field.contains(":"), substring_index(substring_index(field, ":", 2), ":", -1)
    )


def _last_character(text: Column) -> Column:
    return substring(text, -1, 1)


def strip_padding(text: Column) -> Column:
    """Strip leading and trailing padding from ``text``."""
    is_unpadded = (text >= "!") & (_last_character(text) >= "!")
    return when(is_unpadded, text).otherwise(btrim(text, lit(PADDING_CHARS)))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optional sign and ASCII digits; null if padded, malformed or out of range.

    The cast ignores padding but validates everything else, so only the two ends need checking.
    """
    is_unpadded = (
        (text >= "+") & (text < ":") & lit(digits).contains(_last_character(text))
    )
    return when(is_unpadded, text.try_cast(data_type))


def parse_padded_integer(text: Column, data_type: str) -> Column:
    """Like :func:`parse_integer`, but allow padding. Rejects DEL, which a plain cast would skip."""
    return replace(text, lit("\x7f"), lit("?")).try_cast(data_type)


def is_valid_epoch_ms(value: Column) -> Column:
    """Return whether ``value`` is a plausible epoch-millisecond timestamp; false for null."""
    return value.isNotNull() & value.between(0, MAX_EPOCH_MS)
