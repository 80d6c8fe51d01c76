"""Parse and format delimited lines with a variable number of fields.

Spark's CSV reader maps fields to a single schema by position. Column count and order vary
between report files, so lines are split into arrays and mapped by header afterwards.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings that spreadsheets and data tools use to represent null.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line and unquote its fields. Inner quotes are doubled; backslashes are literal."""
    sep = re.escape(delimiter)
    field_pattern = rf"{sep}({_QUOTED}(?={sep}|\z)|[^{sep}]*+)"
    raw_fields = regexp_extract_all(concat(lit(delimiter), line), lit(field_pattern))
    unquoted = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, sep))


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV line that round-trips through ``split_fields``."""
    return array_join(transform(fields, _quote), ",", null_replacement="")


def null_if_marker(field: Column) -> Column:
    """Replace empty strings and other null markers with null."""
    return when(~field.isin(*NULL_MARKERS), field)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[",\r\n]'), quoted).otherwise(field)
