"""Campaign performance metrics by day, domain, link, device and send time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    first,
    hour,
    least,
    lit,
    lower,
    nullif,
    row_number,
    sequence,
    struct,
    substring_index,
    to_date,
    trim,
    weekday,
    when,
)

from sendledger.functions import engagement
from sendledger.functions.emails import normalize_address, extract_domain
from sendledger.functions.times import minutes_between, format_month
from sendledger.functions.values import split_list_items, zero_if_null
from sendledger.schema import COUNTER_COLUMNS

TRAILING_DAYS = 7
TOP_LINKS = 5


def get_dated_sends(facts: DataFrame) -> DataFrame:
    """Return fact rows with a non-null send time, with ``email`` normalized."""
    return facts.filter(col("fecha_envio").isNotNull()).withColumn(
        "email", normalize_address()
    )


def compute_daily_engagement(facts: DataFrame) -> DataFrame:
    """Count sends, bounces, opens, clicks and unsubscribes by send date, with a 7-day open rate."""
    daily = (
        get_dated_sends(facts)
        .groupBy(to_date("fecha_envio").alias("send_date"))
        .agg(
            F.count("*").alias("sends"),
            count_distinct("email").alias("recipients"),
            count_if(engagement.is_bounce()).alias("bounced"),
            count_if(engagement.is_unsubscribe()).alias("unsubscribed"),
            count_if(engagement.was_opened()).alias("opened"),
            count_if(engagement.was_clicked()).alias("clicked"),
            F.sum("n_opens").alias("total_opens"),
            F.sum("n_clicks").alias("total_clicks"),
            F.sum("opens_virales").alias("viral_opens"),
            F.sum("clicks_virales").alias("viral_clicks"),
        )
    )
    # Explode each day into one row per trailing 7-day window that includes it.
    exploded = daily.withColumn(
        "age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
    )
    return (
        exploded.groupBy(date_add("send_date", "age"))
        .agg(
            first(when(col("age") == 0, struct(*daily.columns)), True).alias("day"),
            (F.sum("opened") / F.sum("sends")).alias("open_rate_7d"),
        )
        .filter(col("day").isNotNull())
        .withColumn("open_rate", col("day.opened") / col("day.sends"))
        .select("day.*", "open_rate", "open_rate_7d")
    )


def compute_deliverability(facts: DataFrame) -> DataFrame:
    """Count bounces and opens by domain and month, with ``ALL`` subtotal and grand total rows."""
    counts = {
        "sends": F.count("*"),
        "hard_bounces": count_if(engagement.is_hard_bounce()),
        "soft_bounces": count_if(engagement.is_soft_bounce()),
        "opened": count_if(engagement.was_opened()),
    }
    # Pre-aggregate by address and month because the cube expands each input row into four.
    per_address = facts.groupBy(
        normalize_address().alias("email"),
        coalesce(format_month("fecha_envio"), lit("none")).alias("send_month"),
    ).agg(*(count.alias(name) for name, count in counts.items()))
    sends_sum, *other_sums = (F.sum(name).alias(name) for name in counts)
    return (
        per_address.withColumn("domain_name", coalesce(extract_domain(), lit("")))
        .cube("domain_name", "send_month")
        .agg(sends_sum, count_distinct("email").alias("recipients"), *other_sums)
        .fillna("ALL", ["domain_name", "send_month"])
        .withColumn(
            "bounce_rate", (col("hard_bounces") + col("soft_bounces")) / col("sends")
        )
    )


def get_most_clicked_links(facts: DataFrame, top_n: int = TOP_LINKS) -> DataFrame:
    """Return the ``top_n`` links per month, ranked by the number of fact rows that list them."""
    link = explode(array_distinct(split_list_items(col("links")))).alias("link")
    rank_window = Window.partitionBy("send_month").orderBy(desc("fact_count"), "link")
    return (
        get_dated_sends(facts)
        .filter(col("links").isNotNull())
        .select(format_month("fecha_envio").alias("send_month"), link, "email")
        .groupBy("send_month", "link")
        .agg(
            F.count("*").alias("fact_count"),
            count_distinct("email").alias("address_count"),
        )
        .withColumn("link_rank", row_number().over(rank_window))
        .filter(col("link_rank") <= top_n)
        .select(
            "send_month",
            col("link_rank").cast("bigint"),
            "link",
            "fact_count",
            "address_count",
        )
    )


def compute_device_shares(facts: DataFrame) -> DataFrame:
    """Compute the monthly share of opened emails by first listed browser and platform."""

    def extract_first_item(col_name: str) -> Column:
        item = lower(trim(substring_index(col_name, ",", 1)))
        return coalesce(nullif(item, lit("")), lit("(none)"))

    month_total = F.sum("opened").over(Window.partitionBy("send_month"))
    return (
        get_dated_sends(facts)
        .filter(col("n_opens") > 0)
        .groupBy(
            format_month("fecha_envio").alias("send_month"),
            extract_first_item("navegadores").alias("browser"),
            extract_first_item("plataformas").alias("platform"),
        )
        .agg(
            F.count("*").alias("opened"),
            count_if(engagement.was_clicked()).alias("clicked"),
        )
        .withColumn("month_share", col("opened") / month_total)
    )


def compute_engagement_by_send_time(facts: DataFrame) -> DataFrame:
    """Compute the open rate and exact median and p90 minutes to open, by send weekday and hour.

    Percentiles come from a histogram with one-minute bins, which avoids sorting the fact table.
    """
    group_cols = ["send_weekday", "send_hour"]
    histogram = (
        get_dated_sends(facts)
        .select(
            (weekday("fecha_envio") + 1).cast("bigint").alias("send_weekday"),
            hour("fecha_envio").cast("bigint").alias("send_hour"),
            minutes_between(col("fecha_envio"), col("fecha_open")).alias("minutes"),
            engagement.was_opened().alias("opened"),
        )
        .groupBy(*group_cols, "minutes")
        .agg(
            F.count("*").alias("sends"),
            count_if("opened").alias("opened"),
            F.count("minutes").alias("delays"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("delays").over(group_window.orderBy("minutes")),
            "total": F.sum("delays").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("total") * percent, col("minutes"))
        )

    return cumulative_histogram.groupBy(*group_cols).agg(
        F.sum("sends").alias("sends"),
        (F.sum("opened") / F.sum("sends")).alias("open_rate"),
        zero_if_null(F.sum("delays")).alias("delay_count"),
        percentile(50).alias("median_minutes"),
        percentile(90).alias("p90_minutes"),
    )


def find_inconsistencies(facts: DataFrame) -> DataFrame:
    """Check timestamps and counters for consistency. Return one row per fact and failed check."""
    opened = engagement.was_opened()
    clicked = engagement.was_clicked()
    checks = {
        "open_before_send": col("fecha_open") < col("fecha_envio"),
        "click_before_send": col("fecha_click") < col("fecha_envio"),
        "open_mismatch": opened != col("fecha_open").isNotNull(),
        "click_mismatch": clicked != col("fecha_click").isNotNull(),
        "click_without_open": clicked & ~opened,
        "negative_counter": least(*COUNTER_COLUMNS) < 0,
    }
    issues = array(*(when(condition, issue) for issue, condition in checks.items()))
    exploded = facts.select("id_estadistica", explode(issues).alias("issue"), "email")
    return exploded.filter(col("issue").isNotNull())
