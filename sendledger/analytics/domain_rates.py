"""Open rates by mail domain, adjusted for the quality of the campaigns each domain received."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    try_divide,
    unix_date,
)

from sendledger.analytics.campaigns import get_dated_sends
from sendledger.functions import engagement
from sendledger.functions.emails import extract_domain
from sendledger.sources.scratch import cached, materialize

ITERATIONS = 10


def fit_adjusted_open_rates(
    facts: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit ``P(open) = domain rate * day factor`` by iterative proportional fitting.

    Facts are aggregated to one row per domain and day. These counts stay partitioned by domain;
    only the factors, one per calendar day, are collected and broadcast between iterations.
    """
    counts = materialize(
        get_dated_sends(facts)
        .filter(col("email").contains("@"))
        .groupBy(
            extract_domain().alias("domain_name"),
            unix_date(to_date("fecha_envio")).alias("day"),
        )
        .agg(
            count("*").alias("sends"), count_if(engagement.was_opened()).alias("opened")
        )
    )
    domain_window = Window.partitionBy("domain_name")
    exposure = F.sum(col("sends") * col("factor"))
    factors = None
    # AQE doesn't coalesce a cached shuffle, so match the partition count to the input file count.
    with cached(
        counts.repartition(len(counts.inputFiles()), "domain_name")
    ) as partitioned_counts:
        for _ in range(iterations - 1):
            rate = _safe_divide(
                F.sum("opened").over(domain_window), exposure.over(domain_window)
            )
            updated_factors = (
                _join_day_factors(partitioned_counts, factors)
                .withColumn("expected", col("sends") * rate)
                .groupBy("day")
                .agg(_safe_divide(F.sum("opened"), F.sum("expected")).alias("factor"))
            )
            factors = facts.sparkSession.createDataFrame(updated_factors.toArrow())
    return (
        _join_day_factors(counts, factors)
        .groupBy("domain_name")
        .agg(
            F.sum("sends").alias("sends"),
            _safe_divide(F.sum("opened"), F.sum("sends")).alias("raw_rate"),
            _safe_divide(F.sum("opened"), exposure).alias("adjusted_rate"),
        )
    )


def _join_day_factors(counts: DataFrame, factors: DataFrame | None) -> DataFrame:
    if factors is None:
        return counts.withColumn("factor", lit(1.0))
    return counts.join(broadcast(factors), "day")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
