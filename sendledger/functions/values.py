"""Parse missing-value markers, numbers and lists in raw report fields."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    octet_length,
    split,
    trim,
    when,
)

# Sentinels that the sender uses for missing values.
SENTINELS = ("", "-", "NaN")

INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


class ValueKind(IntEnum):
    """The data type inferred from a field's text."""

    INTEGER = 1
    DECIMAL = 2
    BOOLEAN = 3
    TEXT = 4


def is_present(text: Column) -> Column:
    """Return whether a raw field is neither null nor a sentinel. Never null."""
    return text.isNotNull() & ~text.isin(*SENTINELS)


def null_if_missing(text: Column) -> Column:
    """Replace values that exactly match a sentinel with null."""
    return when(~text.isin(*SENTINELS), text)


def is_digit(text: Column) -> Column:
    """Return whether the text is a single ASCII digit, a regex-free fast path for most counters."""
    return (octet_length(text) == 1) & text.between("0", "9")


def parse_integer(text: Column) -> Column:
    """Parse a signed ASCII integer as a bigint, ignoring surrounding spaces; null if invalid."""
    return when(is_digit(text) | text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal as a double; null if invalid.

    The regex check is needed because a plain cast would also accept ``1d`` or ``inf``.
    """
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def kind_of(text: Column) -> Column:
    """Infer the narrowest ``ValueKind`` that fits the text. Return null for null input."""
    n_bytes = octet_length(text)
    is_boolean = (n_bytes <= len("false")) & lower(text).isin("true", "false")
    # Nearly all fields are a single character, a word or a date, and are classified without a regex.
    return (
        when(text.isNull(), None)
        .when(
            n_bytes == 1,
            when(text.between("0", "9"), ValueKind.INTEGER).otherwise(ValueKind.TEXT),
        )
        .when(
            text >= "A", when(is_boolean, ValueKind.BOOLEAN).otherwise(ValueKind.TEXT)
        )
        .when(text.contains("/") | ~text.rlike(DECIMAL_PATTERN), ValueKind.TEXT)
        .when(parse_integer(text).isNotNull(), ValueKind.INTEGER)
        .otherwise(ValueKind.DECIMAL)
        .cast("tinyint")
    )


def split_list_items(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty items."""
    return array_remove(split(trim(text), " *, *"), "")


def zero_if_null(count: Column | str) -> Column:
    """Replace a null count, such as from an outer join or an empty sum, with 0."""
    return coalesce(count, lit(0))
