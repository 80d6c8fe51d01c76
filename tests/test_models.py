"""Compare models with simple baselines on held-out sends and check for label leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from sendledger.functions.times import time_literal
from sendledger.models.opens import score_opens
from sendledger.models.unsubscribes import score_unsubscribes
from sendledger.plans import scoring
from sendledger.plans.run import Run
from sendledger.queries.defaults import RUN_STAMP, TRAINING_CUTOFF
from sendledger.sources.store import Store, read_table
from tests.support import collect_sorted_rows


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def log_loss(probabilities, labels):
    return -np.log(probabilities.where(labels, 1 - probabilities)).mean()


def read_sends_and_history(data_dir):
    facts = pd.read_parquet(f"{data_dir}/estadistica.parquet")
    sends = facts.assign(email=facts.email.str.lower(), opened=facts.n_opens > 0)
    return sends, sends[sends.fecha_envio < TRAINING_CUTOFF]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_open_model_outperforms_smoothed_per_email_baseline(
    spark, data_root, tmp_path, scale
):
    store = Store(spark, str(tmp_path), str(data_root / scale))
    scores = scoring.refresh_open_scores(
        store, TRAINING_CUTOFF, Run("score", RUN_STAMP)
    ).toPandas()

    sends, history = read_sends_and_history(data_root / scale)
    holdout = sends[sends.fecha_envio >= TRAINING_CUTOFF]
    scored = holdout.merge(scores, on=["id_estadistica", "opened"])
    assert len(scored) == len(holdout) == len(scores)
    open_stats = (
        history.groupby("email")
        .opened.agg(["sum", "count"])
        .reindex(scored.email, fill_value=0)
    )
    smoothed_rates = (open_stats["sum"] + 2 * history.opened.mean()) / (
        open_stats["count"] + 2
    )
    baseline = smoothed_rates.set_axis(scored.index)
    probabilities = scored.open_probability
    labels = scored.opened
    assert area_under_roc(probabilities, labels) > area_under_roc(baseline, labels)
    assert log_loss(probabilities, labels) < log_loss(baseline, labels)

    metrics = scoring.model_quality_table(store).read().first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(probabilities, labels), abs=1e-3
    )
    assert metrics.log_loss == pytest.approx(log_loss(probabilities, labels))


@pytest.mark.parametrize(
    ("score", "columns"),
    [
        (score_opens, ("id_estadistica", "open_probability")),
        (score_unsubscribes, ("email", "risk")),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, score, columns):
    facts_df = read_table(spark, sample_dir, "estadistica")
    is_holdout = col("fecha_envio") >= time_literal(TRAINING_CUTOFF)
    relabeled_df = facts_df.repartition(5).withColumns(
        {
            "n_opens": when(is_holdout, 1).otherwise(col("n_opens")),
            "baja": when(is_holdout, "SI").otherwise(col("baja")),
        }
    )
    original_scores = collect_sorted_rows(score(facts_df, TRAINING_CUTOFF), *columns)
    assert (
        collect_sorted_rows(score(relabeled_df, TRAINING_CUTOFF), *columns)
        == original_scores
    )


def test_scores_are_valid_probabilities_without_training_signal(spark, odd_dir):
    facts_df = read_table(spark, odd_dir, "estadistica").withColumn("baja", lit("NO"))
    probabilities = collect_sorted_rows(
        score_opens(facts_df, datetime(2000, 1, 1)), "open_probability"
    )
    risks = collect_sorted_rows(score_unsubscribes(facts_df, TRAINING_CUTOFF), "risk")
    assert probabilities
    assert risks
    assert all(0 < value < 1 for (value,) in probabilities + risks)
