"""Convert raw report strings to typed fact columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from sendledger.functions.times import parse_report_time
from sendledger.functions.values import (
    is_present,
    null_if_missing,
    parse_decimal,
    parse_integer,
)
from sendledger.operators.joins import join_lookup
from sendledger.schema import (
    INTEGER,
    REPORT_FIELDS,
    ROW_KEY,
    TEXT,
    TIME,
    TIME_COLUMNS,
    ReportField,
)


def clean_rows(df: DataFrame) -> DataFrame:
    """Cast the 15 report fields to their types, leaving other columns unchanged.

    Sentinels become null, missing numbers become 0, and values that don't parse as the
    field's type become null. Strings are neither trimmed nor truncated.
    """
    return df.withColumns(
        {field.column: _clean_field(field) for field in REPORT_FIELDS}
    )


def parse_times(df: DataFrame) -> DataFrame:
    """Parse only the send, open and click timestamps. Malformed values become null."""
    return df.withColumns({name: parse_report_time(col(name)) for name in TIME_COLUMNS})


def format_times_for_database(df: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Format timestamps as ``yyyy-MM-dd HH:mm:ss``, excluding all rows from rejected files."""
    rejected_names = rejected_files.select("file_name")
    accepted_df = join_lookup(
        df, rejected_names, ["file_name"], "left_anti", spread_by=["row_no"]
    )
    formatted_times = [col(name).cast("string") for name in TIME_COLUMNS]
    return parse_times(accepted_df).select(*ROW_KEY, *formatted_times)


def _clean_field(field: ReportField) -> Column:
    raw = col(field.column)
    if field.data_type == TEXT:
        return null_if_missing(raw)
    if field.data_type == TIME:
        return parse_report_time(raw)
    parse = parse_integer if field.data_type == INTEGER else parse_decimal
    return when(is_present(raw), parse(raw)).otherwise(0)
