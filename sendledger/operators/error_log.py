"""Error log aggregations for support and operations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    make_dt_interval,
    struct,
    substring_index,
    to_date,
    when,
)

from sendledger.functions.times import epoch_seconds
from sendledger.operators.joins import join_lookup
from sendledger.operators.ordering import preceding_rows_window

BURST_GAP_SECONDS = 300


def count_daily_errors(errors: DataFrame) -> DataFrame:
    """Count total and new errors per day and kind, and find the file with the most errors."""
    message = col("message_error")
    count = col("count")
    kind = when(message.contains(":"), substring_index(message, ":", 1)).otherwise(
        "other"
    )
    # Errors are pre-aggregated, so each window partition has at most one row per calendar day.
    first_date = F.min("error_date").over(
        Window.partitionBy("name_register", "message_error")
    )
    counts_by_file = (
        errors.groupBy(
            "name_register", message, to_date("created_at").alias("error_date")
        )
        .count()
        .withColumn("new", when(col("error_date") == first_date, count).otherwise(0))
        .groupBy("error_date", kind.alias("kind"), "name_register")
        .agg(F.sum(count).alias("count"), F.sum("new").alias("new"))
    )
    daily_total = F.sum("error_count").over(Window.partitionBy("error_date"))
    return (
        counts_by_file.groupBy("error_date", "kind")
        .agg(
            F.sum(count).alias("error_count"),
            F.sum("new").alias("new_errors"),
            F.count("*").alias("file_count"),
            F.min(struct(-count, "name_register"))["name_register"].alias("worst_file"),
        )
        .withColumn("day_share", col("error_count") / daily_total)
    )


def aggregate_error_bursts(errors: DataFrame) -> DataFrame:
    """Aggregate errors into one burst per file and five-minute tumbling window.

    Errors in one window always belong to the same burst, so each file produces at most 288 rows
    per day for ``merge_bursts``, regardless of its error count.
    """
    time_bucket = floor(epoch_seconds(col("created_at")) / BURST_GAP_SECONDS).alias(
        "slot"
    )
    first_error = F.min(struct("created_at", "id_error", "message_error"))
    return (
        errors.groupBy("name_register", time_bucket)
        .agg(
            first_error["created_at"].alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("error_count"),
            first_error["message_error"].alias("first_message"),
            first_error["id_error"].alias("first_error_id"),
        )
        .drop("slot")
    )


def filter_overlapping_bursts(
    existing_bursts: DataFrame, new_bursts: DataFrame
) -> DataFrame:
    """Return existing bursts within five minutes of the time range of their file's new bursts."""
    time_ranges = new_bursts.groupBy("name_register").agg(
        (F.min("started_at") - _burst_gap_interval()).alias("earliest"),
        (F.max("ended_at") + _burst_gap_interval()).alias("latest"),
    )
    return (
        join_lookup(
            existing_bursts, time_ranges, ["name_register"], spread_by=["started_at"]
        )
        .filter("ended_at >= earliest AND started_at <= latest")
        .select(*existing_bursts.columns)
    )


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge bursts from the same file that overlap or are at most five minutes apart."""
    order_by = ["started_at", "first_error_id"]
    merge_cutoff = (
        F.max("ended_at").over(preceding_rows_window(["name_register"], order_by))
        + _burst_gap_interval()
    )
    first_burst = F.min(struct(*order_by, "first_message"))
    return (
        bursts.withColumn("after_pause", col("started_at") > merge_cutoff)
        .withColumn(
            "burst_no",
            count_if("after_pause").over(
                Window.partitionBy("name_register").orderBy(*order_by)
            ),
        )
        .groupBy("name_register", "burst_no")
        .agg(
            first_burst["started_at"].alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("error_count").alias("error_count"),
            first_burst["first_message"].alias("first_message"),
            first_burst["first_error_id"].alias("first_error_id"),
        )
        .drop("burst_no")
    )


def _burst_gap_interval() -> Column:
    return make_dt_interval(secs=lit(BURST_GAP_SECONDS))
