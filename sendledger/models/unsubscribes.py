"""Predict unsubscribe risk for subscribed recipients."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    to_date,
    when,
)

from sendledger.analytics.campaigns import get_dated_sends
from sendledger.functions import engagement
from sendledger.functions.times import time_literal
from sendledger.models.logistic import LogisticModel, fit_logistic

PREDICTION_HORIZON = timedelta(days=150)
RECENCY_WINDOW = timedelta(days=120)
RIDGE_PENALTY = 10.0

# If the training data lacks either class, use a low base risk that grows with unopened emails.
_FALLBACK_MODEL = LogisticModel(weights=(0.5, 0.0, 0.0, 0.0), intercept=-5.0)


def score_unsubscribes(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome for each address subscribed at ``cutoff``.

    Training uses only historical data: features are computed as of one ``PREDICTION_HORIZON``
    before the cutoff, and the label is whether the address had unsubscribed by the cutoff.
    """
    sends = get_dated_sends(facts)
    history = sends.filter(col("fecha_envio") < time_literal(cutoff))
    train_df = _get_subscribers_as_of(history, cutoff - PREDICTION_HORIZON)
    model = fit_logistic(
        train_df, _build_features(), col("unsubscribed_later"), lit(1), RIDGE_PENALTY
    )
    risk = (model or _FALLBACK_MODEL).chance(_build_features()).alias("risk")
    return _get_subscribers_as_of(sends, cutoff).select(
        "email", "past_sends", "unsubscribed_later", risk
    )


def _get_subscribers_as_of(sends: DataFrame, as_of: datetime) -> DataFrame:
    sent_at = col("fecha_envio")
    is_past = sent_at < time_literal(as_of)
    last_send_date = to_date(F.max(when(is_past, sent_at)))
    return (
        sends.groupBy("email")
        .agg(
            count_if(is_past).alias("past_sends"),
            count_if(is_past & engagement.was_opened()).alias("past_opens"),
            count_if(is_past & (sent_at >= time_literal(as_of - RECENCY_WINDOW))).alias(
                "recent_sends"
            ),
            datediff(to_date(time_literal(as_of)), last_send_date).alias("quiet_days"),
            bool_or(is_past & engagement.is_unsubscribe()).alias("already_gone"),
            bool_or(~is_past & engagement.is_unsubscribe()).alias("unsubscribed_later"),
        )
        .filter((col("past_sends") > 0) & ~col("already_gone"))
    )


def _build_features() -> list[Column]:
    unopened = col("past_sends") - col("past_opens")
    return [
        log1p(value) for value in (unopened, "past_opens", "recent_sends", "quiet_days")
    ]
