"""Build the suppression list and detect emails sent after an unsubscribe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, datediff, expr, to_date, when

from sendledger.analytics.campaigns import get_dated_sends
from sendledger.functions import engagement
from sendledger.functions.emails import normalize_address
from sendledger.operators.domains import with_domain_status
from sendledger.operators.joins import join_lookup
from sendledger.operators.ordering import preceding_rows_window, with_hot_key_slices
from sendledger.sources.scratch import materialize


def build_suppression_list(facts: DataFrame, mail_domains: DataFrame) -> DataFrame:
    """Return the addresses to suppress, each with its highest-priority reason.

    In priority order, the reasons are unsubscribe, hard bounce and refused domain.
    """

    def min_send_time(condition: Column) -> Column:
        return F.min(when(condition, col("fecha_envio")))

    addresses = facts.groupBy(normalize_address().alias("email")).agg(
        bool_or(engagement.is_unsubscribe()).alias("unsubscribed"),
        min_send_time(engagement.is_unsubscribe()).alias("unsubscribed_at"),
        bool_or(engagement.is_hard_bounce()).alias("bounced"),
        min_send_time(engagement.is_hard_bounce()).alias("bounced_at"),
        F.max("fecha_envio").alias("last_sent"),
    )
    reason = (
        when(col("unsubscribed"), "unsubscribed")
        .when(col("bounced"), "hard_bounce")
        .when(~col("accepts_mail"), "refused_domain")
    )
    flagged_at = expr("if(unsubscribed, unsubscribed_at, bounced_at)")
    return (
        with_domain_status(addresses, mail_domains, spread_by=["email"])
        .select(
            "email", reason.alias("reason"), flagged_at.alias("flagged_at"), "last_sent"
        )
        .filter(col("reason").isNotNull())
    )


def find_sends_after_unsubscribe(facts: DataFrame) -> DataFrame:
    """Return sends strictly after the recipient unsubscribed, with the latest prior unsubscribe.

    This is an as-of join. Sends and unsubscribes are unioned into one timeline, and hot keys are
    split into slices to limit skew. Each row takes the latest preceding unsubscribe in its slice,
    falling back to earlier slices.
    """
    sends = get_dated_sends(facts)
    unsubscribes = materialize(
        sends.filter(engagement.is_unsubscribe())
        .select("email", "fecha_envio")
        .distinct()
    )
    first_unsubscribes = unsubscribes.groupBy("email").agg(
        F.min("fecha_envio").alias("earliest")
    )
    violations = (
        join_lookup(sends, first_unsubscribes, ["email"], spread_by=["id_estadistica"])
        .filter(col("fecha_envio") > col("earliest"))
        .select("email", "fecha_envio", "id_estadistica")
    )
    # Nulls sort first, so an unsubscribe sorts after sends with the same timestamp.
    order_by = ["fecha_envio", "unsubscribe", "id_estadistica"]
    unsubscribe_events = unsubscribes.withColumn("unsubscribe", col("fecha_envio"))
    timeline = materialize(
        violations.unionByName(unsubscribe_events, allowMissingColumns=True)
    )
    timeline = with_hot_key_slices(timeline, "email", order_by)
    keys = ["email", "slice_no"]
    slice_carryover = (
        timeline.groupBy(*keys)
        .agg(F.max("unsubscribe").alias("latest"))
        .withColumn(
            "carried",
            F.max("latest").over(preceding_rows_window(["email"], ["slice_no"])),
        )
    )
    latest = coalesce(
        F.max("unsubscribe").over(preceding_rows_window(keys, order_by)), "carried"
    )
    days_after = datediff(to_date("fecha_envio"), to_date("unsubscribed_at"))
    return (
        timeline.join(slice_carryover, keys)
        .select(
            "id_estadistica", "email", "fecha_envio", latest.alias("unsubscribed_at")
        )
        .filter(col("id_estadistica").isNotNull())
        .withColumn("days_after", days_after.cast("bigint"))
    )
