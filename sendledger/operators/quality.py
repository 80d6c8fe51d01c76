"""Data quality metrics for raw report rows, by file and by arrival date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    length,
    struct,
    to_date,
    when,
)

from sendledger.functions.emails import normalize_address, is_valid_email
from sendledger.functions.values import null_if_missing, zero_if_null
from sendledger.operators.cleaning import parse_times
from sendledger.operators.joins import join_lookup
from sendledger.operators.row_checks import date_checks, fails_any, limit_checks
from sendledger.schema import LAST_VISIT, REPORT_COLUMNS, TIME_COLUMNS


def build_file_scorecard(df: DataFrame) -> DataFrame:
    """Count duplicates and rows with invalid emails, dates or constraint violations per file."""

    def count_flagged_rows(flag_column: str) -> Column:
        return F.sum(when(col(flag_column), col("count")).otherwise(0))

    distinct_df = df.groupBy("file_name", *REPORT_COLUMNS).count()
    flagged_df = distinct_df.select(
        "file_name",
        "count",
        (~is_valid_email(col("email"))).alias("bad_email"),
        fails_any(date_checks()).alias("bad_date"),
        fails_any(limit_checks()).alias("over_limit"),
    )
    is_invalid = col("bad_email") | col("bad_date") | col("over_limit")
    return (
        flagged_df.groupBy("file_name")
        .agg(
            F.sum("count").alias("data_rows"),
            count_flagged_rows("bad_email").alias("bad_email_rows"),
            count_flagged_rows("bad_date").alias("bad_date_rows"),
            count_flagged_rows("over_limit").alias("over_limit_rows"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_if(~is_invalid).alias("clean_rows"),
        )
        .withColumn("clean_share", col("clean_rows") / col("data_rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute missing and distinct counts, maximum length and mode per arrival date and column."""
    value, count = col("value"), col("count")
    frequencies_df = (
        df.withColumn("arrival_date", to_date("arrived_at"))
        .unpivot("arrival_date", list(REPORT_COLUMNS), "column_name", "value")
        .groupBy("arrival_date", "column_name", null_if_missing(value).alias("value"))
        .count()
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return frequencies_df.groupBy("arrival_date", "column_name").agg(
        F.sum(count).alias("row_count"),
        zero_if_null(F.sum(when(value.isNull(), count))).alias("missing_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).cast("bigint").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zero_if_null(-most_frequent["rarity"]).alias("top_count"),
    )


def summarise_arrival_delays(df: DataFrame, visitors_df: DataFrame) -> DataFrame:
    """Count rows by arrival date and delay band (days between sending and arrival).

    ``behind_state`` counts late-arriving rows that predate the visitor's stored last visit.
    A plain upsert of these rows would move that timestamp backwards.
    """
    delay_days = datediff(to_date("arrived_at"), to_date("fecha_envio"))
    delay_band = (
        when(delay_days.isNull(), "undated")
        .when(delay_days < 0, "future")
        .when(delay_days <= 2, "0-2")
        .when(delay_days <= 7, "3-7")
        .when(delay_days <= 30, "8-30")
        .otherwise("31+")
    )
    delays_df = parse_times(df).select(
        "file_name",
        "row_no",
        normalize_address().alias("email"),
        to_date("arrived_at").alias("arrival_date"),
        delay_band.alias("delay_band"),
        greatest(*TIME_COLUMNS).alias("row_last"),
    )
    last_visits_df = visitors_df.groupBy(normalize_address().alias("email")).agg(
        F.max(LAST_VISIT).alias(LAST_VISIT)
    )
    return (
        join_lookup(
            delays_df,
            last_visits_df,
            ["email"],
            "left",
            spread_by=["file_name", "row_no"],
        )
        .groupBy("arrival_date", "delay_band")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("file_name").alias("file_count"),
            count_if(col("row_last") < col(LAST_VISIT)).alias("behind_state"),
        )
    )
