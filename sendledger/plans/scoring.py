"""Train the prediction models, store their scores and log evaluation metrics."""

import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sendledger.models.logistic import evaluate_predictions
from sendledger.models.opens import score_opens
from sendledger.models.unsubscribes import score_unsubscribes
from sendledger.plans.run import Run
from sendledger.schema import DECIMAL, INTEGER, TEXT, TIME, struct_of
from sendledger.sources.conforming import conform_to_schema
from sendledger.sources.store import Store
from sendledger.sources.table import Table

log = logging.getLogger(__name__)

_QUALITY_SCHEMA = struct_of(
    model=TEXT,
    trained_at=TIME,
    scored=INTEGER,
    positives=INTEGER,
    area_under_roc=DECIMAL,
    log_loss=DECIMAL,
)


def model_quality_table(store: Store) -> Table:
    """Return the table of holdout evaluation metrics, with one row per training run."""
    return store.table("model_quality", _QUALITY_SCHEMA)


def refresh_open_scores(store: Store, cutoff: datetime, run: Run) -> DataFrame:
    """Overwrite ``open_scores`` with the open probability of each send at or after ``cutoff``."""
    scores_df = score_opens(store.facts.read(), cutoff)
    return _publish_scores(
        store, "open_scores", scores_df, "open_probability", "opened", run
    )


def refresh_unsubscribe_scores(store: Store, cutoff: datetime, run: Run) -> DataFrame:
    """Overwrite ``unsubscribe_scores`` with the risk of each address subscribed at ``cutoff``."""
    scores_df = score_unsubscribes(store.facts.read(), cutoff)
    return _publish_scores(
        store, "unsubscribe_scores", scores_df, "risk", "unsubscribed_later", run
    )


def _publish_scores(
    store: Store,
    name: str,
    scores_df: DataFrame,
    probability_col: str,
    label_col: str,
    run: Run,
) -> DataFrame:
    scores_df = store.table(name).replace(run.id, scores_df)
    metrics = evaluate_predictions(scores_df, probability_col, label_col)
    log.info("%s: %s", name, metrics)
    metric_cols = {
        key: lit(value) for key, value in {"model": name, **asdict(metrics)}.items()
    }
    metrics_df = store.spark.range(0, 1, 1, 1).withColumns(
        {**metric_cols, "trained_at": run.time}
    )
    model_quality_table(store).append(
        f"{run.id}-{name}", conform_to_schema(metrics_df, _QUALITY_SCHEMA)
    )
    return scores_df
