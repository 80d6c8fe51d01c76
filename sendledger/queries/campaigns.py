"""Campaign and recipient analytics queries over the ``estadistica`` fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sendledger.analytics import (
    campaigns,
    consent,
    domain_rates,
    households,
    recipients,
)
from sendledger.plans import publishing
from sendledger.plans.run import Run
from sendledger.queries.defaults import RUN_STAMP, scratch_store
from sendledger.sources.store import read_table


def daily_engagement(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Return the dashboard metrics per send date, with a trailing open rate."""
    return publishing.refresh_dashboard(
        scratch_store(spark, data_dir), Run("publish", stamp)
    )


def suppression_list(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Return the addresses that must not be emailed again, with the suppression reason."""
    store = scratch_store(spark, data_dir)
    mail_domains_df = read_table(spark, data_dir, "mail_domains")
    return publishing.publish_suppression_list(
        store, mail_domains_df, Run("publish", stamp)
    )


def sends_after_unsubscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that were sent after the recipient had unsubscribed."""
    return consent.find_sends_after_unsubscribe(
        read_table(spark, data_dir, "estadistica")
    )


def inconsistent_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with inconsistent timestamps and counters."""
    return campaigns.find_inconsistencies(read_table(spark, data_dir, "estadistica"))


def domain_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bounces and opens by mail domain and month, with subtotals and a grand total."""
    return campaigns.compute_deliverability(read_table(spark, data_dir, "estadistica"))


def adjusted_domain_open_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's open rate, controlling for campaign effects."""
    return domain_rates.fit_adjusted_open_rates(
        read_table(spark, data_dir, "estadistica")
    )


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most clicked links of each month."""
    return campaigns.get_most_clicked_links(read_table(spark, data_dir, "estadistica"))


def browser_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of opens by browser and platform."""
    return campaigns.compute_device_shares(read_table(spark, data_dir, "estadistica"))


def send_time_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open rate and exact time to open by send weekday and hour."""
    return campaigns.compute_engagement_by_send_time(
        read_table(spark, data_dir, "estadistica")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, measured by opens, for each monthly cohort of new recipients."""
    return recipients.compute_cohort_retention(
        read_table(spark, data_dir, "estadistica")
    )


def unopened_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipient's streaks of unengaged sends, to find candidates for suppression."""
    return recipients.compute_unengaged_streaks(
        read_table(spark, data_dir, "estadistica")
    )


def send_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipient's peak send count over a rolling seven-day window."""
    return recipients.compute_peak_weekly_sends(
        read_table(spark, data_dir, "estadistica")
    )


def link_addresses_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses transitively by shared IPs, to count a household or office once."""
    return households.group_by_shared_ips(read_table(spark, data_dir, "estadistica"))
