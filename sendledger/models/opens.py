"""Predict email open probability from historical sends."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atanh, col, cos, hour, lit, sin, when

from sendledger.analytics.campaigns import get_dated_sends
from sendledger.functions import engagement
from sendledger.functions.emails import extract_domain
from sendledger.functions.times import time_literal
from sendledger.functions.values import zero_if_null
from sendledger.models.logistic import LogisticModel, fit_logistic
from sendledger.operators.joins import join_lookup
from sendledger.sources.scratch import materialize

# Smoothing pseudo-counts: the weight of the domain rate in an address's rate (in sends), and
# of the overall rate in a domain's rate (in addresses).
DOMAIN_PRIOR_SENDS = 4
OVERALL_PRIOR_ADDRESSES = 5
RIDGE_PENALTY = 10.0

# If the training data lacks either class, predict the address's smoothed open rate.
_FALLBACK_MODEL = LogisticModel(weights=(1.0, 0.0, 0.0, 0.0), intercept=0.0)


def score_opens(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on sends before ``cutoff`` and predict ``open_probability`` for those at or after it.

    An address's past open rate is smoothed towards that of the other addresses on its domain.
    Both rates and the send hour are then used as features in a logistic regression.
    """
    sends = get_dated_sends(facts).select(
        "id_estadistica",
        "email",
        "fecha_envio",
        hour("fecha_envio").alias("hour"),
        engagement.was_opened().alias("opened"),
    )
    is_past = col("fecha_envio") < time_literal(cutoff)
    history = materialize(
        sends.filter(is_past).groupBy("email", "hour", "opened").count()
    )
    opens = zero_if_null(F.sum(when(col("opened"), col("count"))))
    overall_rate = history.agg(
        (opens + 1) / (zero_if_null(F.sum("count")) + 2)
    ).first()[0]
    address_stats = history.groupBy("email").agg(
        F.sum("count").alias("sends"), opens.alias("opens")
    )

    # Use leave-one-out address rates for training to avoid target leakage.
    train_features = _build_features(overall_rate, lit(1), col("opened").cast("int"))
    train_df = _with_engagement_history(history, address_stats, spread_by="email")
    model = fit_logistic(
        train_df, train_features, col("opened"), col("count"), RIDGE_PENALTY
    )

    probability = (model or _FALLBACK_MODEL).chance(
        _build_features(overall_rate, lit(0), lit(0))
    )
    scoring_df = _with_engagement_history(
        sends.filter(~is_past), address_stats, spread_by="id_estadistica"
    )
    return scoring_df.select(
        "id_estadistica", "opened", probability.alias("open_probability")
    )


def _address_contribution(count_col: str) -> Column:
    """Scale an address's count to below 1, so a placeholder can't dominate its domain's rate."""
    return zero_if_null(count_col) / (zero_if_null("sends") + DOMAIN_PRIOR_SENDS)


def _with_engagement_history(
    sends: DataFrame, address_stats: DataFrame, spread_by: str
) -> DataFrame:
    def decimal_sum(contribution: Column) -> Column:
        # Sum as decimals so the result doesn't depend on row order.
        return F.sum(contribution.cast("decimal(10,9)")).cast("double")

    domain_stats = address_stats.groupBy(extract_domain().alias("domain_name")).agg(
        decimal_sum(_address_contribution("sends")).alias("domain_sends"),
        decimal_sum(_address_contribution("opens")).alias("domain_opens"),
    )
    enriched_df = join_lookup(
        sends, address_stats, ["email"], "left", spread_by=[spread_by]
    )
    enriched_df = enriched_df.withColumn("domain_name", extract_domain())
    return join_lookup(
        enriched_df, domain_stats, ["domain_name"], "left", spread_by=[spread_by]
    )


def _build_features(
    overall_rate: float, held_out_sends: Column, held_out_opens: Column
) -> list[Column]:
    domain_rate = (
        zero_if_null("domain_opens")
        - _address_contribution("opens")
        + OVERALL_PRIOR_ADDRESSES * overall_rate
    ) / (
        zero_if_null("domain_sends")
        - _address_contribution("sends")
        + OVERALL_PRIOR_ADDRESSES
    )
    address_rate = (
        zero_if_null("opens") - held_out_opens + DOMAIN_PRIOR_SENDS * domain_rate
    ) / (zero_if_null("sends") - held_out_sends + DOMAIN_PRIOR_SENDS)
    hour_angle = col("hour") * (2 * math.pi / 24)
    return [
        _log_odds(address_rate),
        _log_odds(domain_rate),
        sin(hour_angle),
        cos(hour_angle),
    ]


def _log_odds(rate: Column) -> Column:
    """Return the logit, shrinking the rate slightly towards 0.5 to stay finite at 0 and 1."""
    return 2 * atanh((2 * rate - 1) * (1 - 1e-6))
