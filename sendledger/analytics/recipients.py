"""Metrics over each recipient's send history.

A placeholder address can heavily skew the fact table, so no window here runs over all fact rows
of an address. Windows run over slices of those rows or over aggregates per time bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    month,
    struct,
    to_date,
    unix_date,
    when,
    year,
)

from sendledger.analytics.campaigns import get_dated_sends
from sendledger.functions import engagement
from sendledger.functions.times import format_month
from sendledger.functions.values import zero_if_null
from sendledger.operators.ordering import preceding_rows_window, with_hot_key_slices

FREQUENCY_WINDOW_DAYS = 7
DAYS_PER_PERIOD = 8 * FREQUENCY_WINDOW_DAYS


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly recipients, openers and retention for cohorts defined by first send month."""
    month_index = year("fecha_envio") * 12 + month("fecha_envio")
    monthly_activity = (
        get_dated_sends(facts)
        .groupBy("email", month_index.alias("month_no"))
        .agg(
            F.min("fecha_envio").alias("first_send"),
            bool_or(engagement.was_opened()).alias("opened"),
        )
    )
    email_window = Window.partitionBy("email")
    months_since = col("month_no") - F.min("month_no").over(email_window)
    cohorts = (
        monthly_activity.select(
            format_month(F.min("first_send").over(email_window)).alias("cohort_month"),
            months_since.cast("bigint").alias("months_since"),
            "opened",
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("mailed"), count_if("opened").alias("openers"))
    )
    # Every recipient is mailed in their first month, so the maximum equals the cohort size.
    size = F.max("mailed").over(Window.partitionBy("cohort_month")).alias("cohort_size")
    return cohorts.select(
        "cohort_month", "months_since", size, "mailed", "openers"
    ).withColumn("retention", col("openers") / col("cohort_size"))


def compute_unengaged_streaks(facts: DataFrame) -> DataFrame:
    """Compute each recipient's longest and current streak of sends with no open or click.

    A segment of consecutive sends is summarized by its length and its leading, longest and
    trailing streaks. Summaries are merged in two stages: per slice, then per address.
    """
    is_engaged = engagement.was_opened() | engagement.was_clicked()
    order_by = ["fecha_envio", "id_estadistica"]
    sends = get_dated_sends(facts).select(
        "email",
        *order_by,
        when(is_engaged, col("fecha_envio")).alias("last_engaged_send"),
    )
    unengaged_flag = col("last_engaged_send").isNull().cast("bigint")
    send_summaries = with_hot_key_slices(sends, "email", order_by).withColumns(
        {
            "sends": lit(1),
            "opening_streak": unengaged_flag,
            "longest_streak": unengaged_flag,
            "current_streak": unengaged_flag,
        }
    )
    slice_summaries = _merge_streaks(send_summaries, ["email", "slice_no"], order_by)
    return _merge_streaks(slice_summaries, ["email"], ["slice_no"]).drop(
        "opening_streak"
    )


def compute_peak_weekly_sends(facts: DataFrame) -> DataFrame:
    """Compute each recipient's peak and latest rolling 168-hour send count, and the peak's time.

    Sends are counted per timestamp and partitioned into eight-week periods. The last week of each
    period is replicated into the next so that its first sends have a complete lookback window.
    """
    counts = (
        get_dated_sends(facts)
        .groupBy("email", "fecha_envio")
        .agg(count("*").alias("sends"))
    )

    def period(offset_days: int) -> Column:
        return floor(
            (unix_date(to_date("fecha_envio")) + offset_days) / DAYS_PER_PERIOD
        )

    def sum_sends_until(upper_bound: str) -> Column:
        return expr(
            "sum(sends) OVER (PARTITION BY email, period ORDER BY fecha_envio"
            f" RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound})"
        )

    # Subtracting two running sums takes linear time; a sliding frame is recomputed for every row.
    expired = zero_if_null(
        sum_sends_until(f"INTERVAL {FREQUENCY_WINDOW_DAYS} DAYS PRECEDING")
    )
    peak = F.min(struct(-col("pressure"), "fecha_envio"))
    return (
        counts.withColumn(
            "period",
            explode(array_distinct(array(period(0), period(FREQUENCY_WINDOW_DAYS)))),
        )
        .withColumn("pressure", sum_sends_until("CURRENT ROW") - expired)
        .filter(col("period") == period(0))
        .groupBy("email")
        .agg(
            F.sum("sends").alias("sends"),
            F.max("pressure").alias("peak_pressure"),
            peak["fecha_envio"].alias("peak_at"),
            max_by("pressure", "fecha_envio").alias("last_pressure"),
        )
    )


def _merge_streaks(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge each key's ordered segment summaries into one summary with the same fields."""
    window = preceding_rows_window(keys, order_by)
    has_engaged = col("last_engaged_send").isNotNull()
    # Send positions are 1-based within each key.
    opening_end = col("before") + col("opening_streak")
    segment_end = col("before") + col("sends")
    last_engaged_pos = when(has_engaged, segment_end - col("current_streak"))
    sends_before_engagement = F.min(when(has_engaged, opening_end))
    return (
        segments.withColumn("before", zero_if_null(F.sum("sends").over(window)))
        .withColumn(
            "bridging_streak",
            opening_end - zero_if_null(F.max(last_engaged_pos).over(window)),
        )
        .groupBy(*keys)
        .agg(
            F.sum("sends").alias("sends"),
            coalesce(sends_before_engagement, F.sum("sends")).alias("opening_streak"),
            F.max(greatest("longest_streak", "bridging_streak")).alias(
                "longest_streak"
            ),
            (F.sum("sends") - zero_if_null(F.max(last_engaged_pos))).alias(
                "current_streak"
            ),
            F.max("last_engaged_send").alias("last_engaged_send"),
        )
    )
