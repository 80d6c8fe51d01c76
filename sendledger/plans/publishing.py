"""Jobs that publish tables for downstream consumers."""

from pyspark.sql import DataFrame

from sendledger.analytics.campaigns import compute_daily_engagement
from sendledger.analytics.consent import build_suppression_list
from sendledger.analytics.sketches import monthly_audiences
from sendledger.plans.run import Run
from sendledger.sources.store import Store


def refresh_dashboard(store: Store, run: Run) -> DataFrame:
    """Overwrite the ``daily_engagement`` table that feeds the campaign dashboard."""
    return store.table("daily_engagement").replace(
        run.id, compute_daily_engagement(store.facts.read())
    )


def publish_suppression_list(
    store: Store, mail_domains_df: DataFrame, run: Run
) -> DataFrame:
    """Overwrite the ``suppression_list`` table of addresses that the sender must not email."""
    suppressed_df = build_suppression_list(store.facts.read(), mail_domains_df)
    return store.table("suppression_list").replace(run.id, suppressed_df)


def refresh_audiences(store: Store, run: Run) -> DataFrame:
    """Overwrite the ``monthly_audiences`` sketches, which suffice for reach and overlap queries."""
    return store.table("monthly_audiences").replace(
        run.id, monthly_audiences(store.facts.read())
    )
