"""Anomaly detection for deliveries that pass validation but deviate from historical baselines.

Each signal is a proportion of rows. Its sampling variance decreases with file size, while
variance between campaigns doesn't, so both are modelled, as in a funnel plot with
over-dispersion (Spiegelhalter, 2005).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    sqrt,
    to_date,
    when,
)

from sendledger.functions import engagement
from sendledger.functions.emails import is_valid_email
from sendledger.operators.cleaning import clean_rows

ANOMALY_THRESHOLD = 4.5


@dataclass(frozen=True)
class Baseline:
    """A signal's expected share and its intraclass correlation within a delivery."""

    share: float
    correlation: float

    def score(self, share: Column, row_count: Column) -> Column:
        """Return the z-score of a share observed over ``row_count`` rows."""
        # The arcsine transform stabilises the variance across rare and common signals.
        # Anscombe's correction keeps it stable for counts near zero.
        corrected_share = (share * row_count + 3 / 8) / (row_count + 3 / 4)
        deviation = asin(sqrt(corrected_share)) - math.asin(math.sqrt(self.share))
        return 2 * deviation / sqrt(1 / row_count + self.correlation)


def fit_baselines(facts: DataFrame) -> dict[str, Baseline]:
    """Fit a baseline for each signal, treating the facts loaded on one day as one delivery."""
    # Safe to collect: one row per calendar day.
    daily_counts = _count_signals(facts, to_date("created_at")).toArrow()
    sizes = np.asarray(daily_counts["data_rows"], dtype=float)
    return {
        name: _fit_baseline(np.asarray(daily_counts[name], dtype=float), sizes)
        for name in _signals()
    }


def score_deliveries(raw_df: DataFrame, baselines: dict[str, Baseline]) -> DataFrame:
    """Return each file's signal shares, ``anomaly_score`` and any ``reasons`` it was flagged."""
    row_count = col("data_rows")
    shares = _count_signals(clean_rows(raw_df), col("file_name")).withColumns(
        {name: col(name) / row_count for name in baselines}
    )
    scores = {
        name: baseline.score(col(name), row_count)
        for name, baseline in baselines.items()
    }
    reasons = [
        when(score > ANOMALY_THRESHOLD, f"high {name}").when(
            score < -ANOMALY_THRESHOLD, f"low {name}"
        )
        for name, score in scores.items()
    ]
    return (
        shares.withColumn("anomaly_score", greatest(*map(F.abs, scores.values())))
        .withColumn("unusual", col("anomaly_score") > ANOMALY_THRESHOLD)
        .withColumn("reasons", concat_ws(", ", *reasons))
    )


def _signals() -> dict[str, Column]:
    return {
        "bounce_share": engagement.is_bounce(),
        "open_share": engagement.was_opened(),
        "unsubscribe_share": engagement.is_unsubscribe(),
        "bad_address_share": ~is_valid_email(col("email")),
        "undated_share": col("fecha_envio").isNull(),
        "reversed_time_share": least("fecha_open", "fecha_click") < col("fecha_envio"),
    }


def _count_signals(df: DataFrame, delivery_key: Column) -> DataFrame:
    counts = (count_if(signal).alias(name) for name, signal in _signals().items())
    return df.groupBy(delivery_key).agg(count("*").alias("data_rows"), *counts)


def _fit_baseline(signal_counts: np.ndarray, sizes: np.ndarray) -> Baseline:
    """Fit by the method of moments, clipping past outliers so they don't inflate the variance."""
    total_rows = sizes.sum()
    share = (signal_counts.sum() + 0.5) / (total_rows + 1)
    # Account for uncertainty in the estimated share when the history is short.
    correlation = 1 / (total_rows + 1)
    if len(sizes) > 1:
        squared_scores = (signal_counts - share * sizes) ** 2 / (
            sizes * share * (1 - share)
        )
        excess = math.fsum(np.minimum(squared_scores, ANOMALY_THRESHOLD**2)) - (
            len(sizes) - 1
        )
        correlation += max(excess, 0) / (total_rows - (sizes**2).sum() / total_rows)
    return Baseline(float(share), float(correlation))
