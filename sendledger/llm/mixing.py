"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only Spark SQL.

Each document gets the sampling rate that is closest to 1, in relative entropy, among all rates
that meet every source's target word count and stay under a cap. The solution is
``min(cap, exp(tilt * size))`` with one ``tilt`` per source, the variable of the convex dual.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log,
    nullif,
    rank,
    row_number,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sendledger.functions.values import zero_if_null
from sendledger.llm.corpus import row_key, with_row_key, extract_words
from sendledger.operators.joins import join_lookup
from sendledger.operators.ordering import preceding_rows_window, with_ranks
from sendledger.sources.scratch import materialize

RELATIVE_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_ROUNDING_PHASES = 32


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's word count as ``size`` (0 for null text) and its source as ``origin``.

    ``origin`` wraps the source in a struct to make it a null-safe join key.
    """
    return materialize(
        docs.select(
            row_key("source", "text").alias("row_key"),
            struct(col("source").cast("string").alias("source")).alias("origin"),
            F.size(extract_words(col("text"))).cast("long").alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` per ``source``, cycling through ``weights`` in name order, nulls last."""
    sources = (
        sizes.select("origin.source").distinct().withColumn("last", isnull("source"))
    )
    weight_index = col("offset") % len(weights)
    return with_ranks(sources, ["last", "source"]).select(
        "source", get(lit(list(weights)), weight_index.cast("int")).alias("weight")
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute the number of ``copies`` to sample for each row of ``compute_document_sizes``.

    A budget of ``volume`` times the total word count is split across sources by ``weights``. Each
    source is capped at ``max_copies`` times its ``source_size``, and the excess is redistributed by
    weight. Copies are a row's ``rate`` rounded up or down. The sampled word count deviates from the
    source's ``target`` by half of one of its short documents or, if it has too few of those, by at
    most half its longest. A source without a weight has a target of 0, and a document without words
    gets no copies. Duplicate rows count separately, ties are broken by hash so that reruns are
    deterministic, and an empty input gives an empty plan.
    """
    # Rates depend only on source and size, so all iterations run on this histogram.
    histogram = materialize(
        sizes.groupBy("origin", "size").agg(count("*").alias("docs"))
    )
    tilts = _solve_tilts(
        histogram,
        _allocate_source_targets(histogram, weights, volume, max_copies),
        max_copies,
    )
    quotas = materialize(
        _correct_rounding_residuals(_round_to_copies(histogram, tilts, max_copies))
    )

    hashed = sizes.withColumn("draw", xxhash64("row_key"))
    ranked = with_ranks(hashed, ["origin", "size", "draw"])
    # Documents in a histogram bin have consecutive ranks, so each remainder occurs exactly once.
    copies = _distribute_evenly(col("quota"), col("docs"), col("offset") % col("docs"))
    return join_lookup(ranked, quotas, ["origin", "size"], spread_by=["offset"]).select(
        "row_key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rate",
        copies.alias("copies"),
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its planned number of copies, preserving all columns."""
    quotas = plan.groupBy("row_key").agg(
        F.sum("copies").alias("quota"), count("*").alias("rows")
    )
    row_index = row_number().over(Window.partitionBy("row_key").orderBy("row_key")) - 1
    return (
        with_row_key(docs, "source", "text")
        .join(quotas.filter("quota > 0"), "row_key")
        .withColumn(
            "copies",
            _distribute_evenly(col("quota"), col("rows"), row_index).cast("int"),
        )
        .withColumn("copy", explode(array_repeat(lit(0), "copies")))
        .select("row.*")
    )


def _distribute_evenly(total: Column, num_rows: Column, row_index: Column) -> Column:
    return floor(total / num_rows) + (row_index < total % num_rows).cast("long")


def _allocate_source_targets(
    histogram: DataFrame, weights: DataFrame, volume: float, cap: int
) -> DataFrame:
    """Allocate word targets by weight, redistributing the excess of capped sources (water-filling)."""
    origin = struct("source").alias("origin")
    weights = weights.groupBy(origin).agg(F.max("weight").alias("weight"))
    sources = materialize(
        histogram.groupBy("origin")
        .agg(
            F.sum(col("size") * col("docs")).alias("source_size"),
            F.min(nullif("size", lit(0))).alias("least_size"),
        )
        .join(weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    capacity = col("source_size") * float(cap)
    scale = 0.0
    while True:
        allocation = col("weight") * scale
        capped_words = F.sum(when(allocation > capacity, capacity).otherwise(0))
        remaining = F.sum("source_size") * volume - capped_words
        scale_df = sources.agg(
            try_divide(remaining, F.sum(when(allocation <= capacity, col("weight"))))
        )
        if (next_scale := scale_df.first()[0]) is None or next_scale <= scale:
            return sources.withColumn("target", least(allocation, capacity)).drop(
                "weight"
            )
        scale = next_scale


def _sampling_rate(cap: int) -> Column:
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(col("target") >= col("source_size") * cap, float(cap))
        .otherwise(least(exp(col("tilt") * col("size")), lit(float(cap))))
    )


def _solve_tilts(histogram: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Solve the dual for all sources at once using Newton's method.

    The gradient is each source's expected word count minus its target. The Hessian is diagonal,
    since every document has one source. Steps are taken on the log word count, which is nearly
    linear, and fall back to bisection when they leave the bracket around the root.
    """
    expected_words = col("docs") * col("size") * _sampling_rate(cap)
    below_target = col("words") < col("target")
    converged = F.abs(col("words") - col("target")) <= RELATIVE_TOLERANCE * col(
        "target"
    )
    log_residual = log(try_divide("target", "words"))
    newton_tilt = col("tilt") + try_divide(log_residual * col("words"), "curvature")
    next_tilt = (
        when(converged, col("tilt"))
        .when(newton_tilt.between(col("low"), col("high")), newton_tilt)
        .otherwise((col("low") + col("high")) / 2)
    )
    # At this tilt even the shortest document reaches the average rate that the source needs.
    tilt_bound = log(try_divide("target", "source_size")) / col("least_size")
    tilt_bound *= 1 + RELATIVE_TOLERANCE
    zero = lit(0.0)
    state = targets.withColumns(
        {
            "tilt": zero,
            "low": least(tilt_bound, zero),
            "high": greatest(tilt_bound, zero),
        }
    )
    for _ in range(_MAX_NEWTON_STEPS):
        state = materialize(
            join_lookup(histogram, state, ["origin"], spread_by=["size"])
            .groupBy("origin", "source_size", "target", "tilt", "low", "high")
            .agg(
                F.sum(expected_words).alias("words"),
                F.sum(
                    when(_sampling_rate(cap) < cap, expected_words * col("size"))
                ).alias("curvature"),
            )
            .withColumn("low", when(below_target, col("tilt")).otherwise(col("low")))
            .withColumn("high", when(below_target, col("high")).otherwise(col("tilt")))
            .withColumns({"tilt": next_tilt, "solved": converged})
        )
        if state.filter(~col("solved")).isEmpty():
            return state.select("origin", "source_size", "target", "tilt")
    raise ArithmeticError(f"The tilts did not settle in {_MAX_NEWTON_STEPS} steps")


def _round_to_copies(histogram: DataFrame, tilts: DataFrame, cap: int) -> DataFrame:
    """Assign each bin an integer ``quota`` of copies by systematic rounding, longest first.

    Tries several starting phases and keeps two per source: those with the smallest residual
    (``gap``) below and above the target.
    """
    # Window partitions are bounded: a source's longest document limits its number of distinct sizes.
    size_desc_window = Window.partitionBy("origin").orderBy(desc("size"))
    rates = (
        join_lookup(histogram, tilts, ["origin"], spread_by=["size"])
        .withColumn("rate", _sampling_rate(cap))
        .withColumn("after", F.sum(col("docs") * col("rate")).over(size_desc_window))
        .withColumn("before", lag("after", 1, 0.0).over(size_desc_window))
    )
    quota = floor(col("after") + col("phase")) - floor(col("before") + col("phase"))
    phases = lit([n / _ROUNDING_PHASES for n in range(1, _ROUNDING_PHASES)])
    best_phases = (
        rates.withColumn("phase", explode(phases))
        .groupBy("origin", "phase")
        .agg((F.max("target") - F.sum(quota * col("size"))).alias("gap"))
        .groupBy("origin", col("gap") > 0)
        .agg(F.min(struct(F.abs("gap"), "phase", "gap")).alias("closest"))
        .select("origin", "closest.phase", "closest.gap")
    )
    # Floating-point summation order affects the last bits of a rate, so round for stable reruns.
    rounded_cols = {"quota": quota, "rate": F.round("rate", 6)}
    return (
        rates.join(best_phases, "origin")
        .withColumns(rounded_cols)
        .drop("tilt", "before", "after")
    )


def _correct_rounding_residuals(candidates: DataFrame) -> DataFrame:
    """Flip the rounding of the shortest documents, then keep the phase closest to the target.

    Usually only one phase has slack: nearly all short documents are already selected in a
    downsampled source, and nearly all are selected exactly once in an upsampled one.
    """
    size = col("size")
    gap = col("gap")
    quota = col("quota")
    partition_cols = ["origin", "phase"]
    min_quota = floor("rate") * col("docs")
    max_quota = ceil("rate") * col("docs")
    slack = greatest(
        when(gap > 0, max_quota - quota).otherwise(quota - min_quota), lit(0)
    )
    residual = F.abs(gap) - zero_if_null(
        F.sum(slack * size).over(preceding_rows_window(partition_cols, ["size"]))
    )
    adjustment = least(greatest(F.round(try_divide(residual, size)), lit(0)), slack)
    sampled_words = F.sum(quota * size).over(Window.partitionBy(*partition_cols))
    return (
        candidates.withColumn("quota", quota + (signum(gap) * adjustment).cast("long"))
        .withColumn("miss", F.abs(col("target") - sampled_words))
        .withColumn(
            "place", rank().over(Window.partitionBy("origin").orderBy("miss", "phase"))
        )
        .filter("place = 1")
        .drop("phase", "gap", "miss", "place")
    )
