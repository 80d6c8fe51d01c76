"""Row-level validation of raw reports: email addresses, dates and fact table constraints."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from sendledger.functions.emails import email_fault
from sendledger.functions.times import is_plain_report_time, parse_report_time
from sendledger.functions.values import (
    is_digit,
    is_present,
    null_if_missing,
    parse_integer,
)
from sendledger.schema import (
    COUNTER_COLUMNS,
    FACTS,
    REPORT_COLUMNS,
    ROW_KEY,
    TIME_COLUMNS,
)


class Check(NamedTuple):
    """A validation rule for one column. ``failed`` is true for rows that violate it.

    ``suspect`` is a cheaper pre-filter that must match every failing row. Only matching rows get
    the full checks, which keeps the code run on every row small enough for the JVM to compile.
    """

    column: str
    rule: str
    failed: Column
    suspect: Column | None = None


def date_checks() -> list[Check]:
    """Return checks that timestamps are either missing or in the expected day-first format."""
    checks = []
    for name in TIME_COLUMNS:
        value = col(name)
        is_nonstandard = is_present(value) & ~is_plain_report_time(value)
        checks.append(
            Check(name, "bad_date", is_nonstandard & parse_report_time(value).isNull())
        )
    return checks


def limit_checks() -> list[Check]:
    """Return fact table constraint checks: non-null email, string lengths and 32-bit counters."""
    checks = [Check("email", "not_null", ~is_present(col("email")))]
    for name, max_length in FACTS.text_limits.items():
        value = col(name)
        is_too_long = length(null_if_missing(value)) > max_length
        checks.append(
            Check(name, "too_long", is_too_long, octet_length(value) > max_length)
        )
    for name in COUNTER_COLUMNS:
        value = col(name)
        is_invalid_int = (
            is_present(value) & parse_integer(value).try_cast("int").isNull()
        )
        checks.append(Check(name, "int_range", is_invalid_int, ~is_digit(value)))
    return checks


def fails_any(checks: Sequence[Check]) -> Column:
    """Return whether a row fails at least one check. The result is never null."""
    return when(_is_suspect(checks), size(_failed_checks(checks)) > 0).otherwise(False)


def with_rejection_reason(df: DataFrame, *extra_checks: Check) -> DataFrame:
    """Add ``refusal``, listing the columns that fail fact table constraints or ``extra_checks``.

    The value is a sorted, comma-separated string, or ``''`` for a valid row.
    """
    checks = [*limit_checks(), *extra_checks]
    failed_columns = array_join(sort_array(_failed_checks(checks)["column_name"]), ",")
    return df.withColumn(
        "refusal", when(_is_suspect(checks), failed_columns).otherwise("")
    )


def filter_accepted_rows(df: DataFrame) -> DataFrame:
    """Return the rows with an empty ``refusal``, dropping that column."""
    return df.filter(col("refusal") == "").drop("refusal")


def filter_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the key and raw fields of rejected rows, with ``refusal`` renamed to ``reason``."""
    reason = col("refusal")
    return df.filter(reason != "").select(
        *ROW_KEY, *REPORT_COLUMNS, reason.alias("reason")
    )


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per violation: row key, ``column_name``, ``broken_rule`` and ``bad_value``."""
    return (
        df.filter(_is_suspect(checks))
        .select(*ROW_KEY, inline(_failed_checks(checks)))
        .withColumn("bad_value", null_if_missing(col("bad_value")))
        .drop("failed")
    )


def flag_emails(df: DataFrame) -> DataFrame:
    """Add an ``email_valid`` flag and, for invalid addresses, the ``reason``."""
    flagged_df = df.withColumn("reason", email_fault(col("email")))
    return flagged_df.select(
        *df.columns, col("reason").isNull().alias("email_valid"), "reason"
    )


def find_first_invalid_dates(df: DataFrame) -> DataFrame:
    """Return the row number, column and value of the first malformed date in each affected file."""
    first_violation = F.min(struct("row_no", "column_name", "bad_value")).alias("first")
    first_violations_df = (
        find_violations(df, date_checks()).groupBy("file_name").agg(first_violation)
    )
    return first_violations_df.select("file_name", "first.*")


def _is_suspect(checks: Sequence[Check]) -> Column:
    return reduce(or_, (c.failed if c.suspect is None else c.suspect for c in checks))


def _failed_checks(checks: Sequence[Check]) -> Column:
    results = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.rule).alias("broken_rule"),
            col(check.column).alias("bad_value"),
            check.failed.alias("failed"),
        )
        for check in checks
    ]
    return F.filter(array(*results), lambda result: result["failed"])
