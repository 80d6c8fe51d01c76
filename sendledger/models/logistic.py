"""Logistic regression over column expressions, and the quality of its scores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, greatest, lit, log, when

from sendledger.functions.values import zero_if_null
from sendledger.operators.ordering import with_offsets
from sendledger.sources.scratch import materialize

MIN_PROBABILITY = 1e-6
# Partial sums arrive in any order and move the last digits; without those, a fit is repeatable.
_WEIGHT_DIGITS = 5


@dataclass(frozen=True)
class LogisticModel:
    """A weight per feature and an intercept. Scoring is a plain column expression."""

    weights: tuple[float, ...]
    intercept: float

    def chance(self, features: Sequence[Column]) -> Column:
        """The probability of the outcome, strictly between 0 and 1."""
        terms = (
            weight * value for weight, value in zip(self.weights, features, strict=True)
        )
        chance = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return F.least(greatest(chance, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))


@dataclass(frozen=True)
class ClassificationMetrics:
    """How well scores foretold outcomes. A figure is None where it isn't defined."""

    scored: int
    positives: int
    area_under_roc: float | None
    log_loss: float | None


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    outcome: Column,
    weight: Column,
    ridge: float,
) -> LogisticModel | None:
    """Fit on the cluster, or return None if the examples don't show both outcomes.

    ``ridge`` is a penalty on the total loss, so it fades as the examples grow in number.
    """
    # Equal examples become one of greater weight, which shortens every pass of the solver.
    values = array(*(feature.cast("double") for feature in features))
    table = materialize(
        examples.groupBy(
            values.alias("features"), outcome.cast("double").alias("label")
        ).agg(F.sum(weight).cast("double").alias("weight"))
    )
    least, most, total = table.agg(
        F.min("label"), F.max("label"), F.sum("weight")
    ).first()
    if least == most:
        return None
    learner = LogisticRegression(weightCol="weight", regParam=ridge / total, tol=1e-5)
    model = learner.fit(table.withColumn("features", array_to_vector("features")))
    return LogisticModel(
        tuple(
            round(float(value), _WEIGHT_DIGITS)
            for value in model.coefficients.toArray()
        ),
        round(model.intercept, _WEIGHT_DIGITS),
    )


def evaluate_predictions(
    scored: DataFrame, chance: str, outcome: str
) -> ClassificationMetrics:
    """Log loss, and the exact area under the ROC curve. Tied scores count half."""
    likelihood = when(col(outcome), col(chance)).otherwise(1 - col(chance))
    scores = scored.groupBy(chance).agg(
        count_if(outcome).alias("positives"),
        count_if(~col(outcome)).alias("negatives"),
        F.sum(-log(likelihood)).alias("loss"),
    )
    outranked = col("positives") * (col("offset") + col("negatives") / 2)
    positives, negatives, loss, ranked_right = (
        with_offsets(scores, [chance], col("negatives"))
        .agg(
            *(
                zero_if_null(F.sum(term))
                for term in ("positives", "negatives", "loss", outranked)
            )
        )
        .first()
    )
    count = positives + negatives
    pairs = positives * negatives
    return ClassificationMetrics(
        scored=count,
        positives=positives,
        area_under_roc=ranked_right / pairs if pairs else None,
        log_loss=loss / count if count else None,
    )
