"""Filter documents by two fixed rules and robust multivariate outlier detection, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from sendledger.llm.corpus import WORD_PATTERN, extract_words
from sendledger.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_estimates,
    with_distance,
)
from sendledger.operators.joins import join_lookup
from sendledger.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Five documents per feature is the usual minimum for a robust covariance estimate.
MIN_PEER_GROUP_SIZE = 25
OUTLIER_QUANTILE = 0.999_999
SYMBOL_PATTERN = "[#*$%&|<>]"

# Each feature is transformed to be roughly normal on prose, and maps to its minimum meaningful scale.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.08,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.18,
    "sqrt(n_repeat_words / n_words)": 0.14,
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and full-text counts (0 for null text).

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word
    and duplicate an earlier line. ``n_repeat_words`` counts words covered by trigrams that occur
    more than once in the text. Everything is computed per row, without a shuffle.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = docs.select(
        col("doc_id").cast("long"),
        col("lang").cast("string"),
        col("source").cast("string"),
        extract_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_window_words(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
    }
    return tokenized.withColumn("windows", _sorted_windows(col("words"))).select(
        "doc_id",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def assess_quality(
    docs: DataFrame,
    min_peers: int = MIN_PEER_GROUP_SIZE,
    outlier_quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Return text statistics with ``base_failed``, a squared robust ``distance``, and ``kept``.

    A document fails the base rules if it is too short (including null and empty texts) or mostly
    repetitive; its distance is then null. Other documents are scored against the estimate for their
    language and source, and kept if within the chi-square quantile given by ``outlier_quantile``.
    Groups with fewer than ``min_peers`` such documents fall back to the language, then to the whole
    corpus. If that is also too small, only the base rules apply. A null language or source is
    treated as a regular value. Duplicate rows count separately, and an empty input gives no rows.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    statistics = materialize(compute_text_statistics(docs)).withColumn(
        "base_failed", base_failed
    )
    features = array(*(expr(feature) / scale for feature, scale in FEATURES.items()))
    with_features = statistics.withColumns(
        {"x": when(~base_failed, features), "own": _group_key(2)}
    )

    candidates = with_features.filter(~base_failed)
    peer_groups = _assign_peer_groups(candidates, min_peers)
    memberships = candidates.select(
        "doc_id", "x", explode(_group_keys()).alias("group")
    )
    active_groups = materialize(peer_groups.select("group").distinct())
    points = join_lookup(
        memberships, active_groups, ["group"], "left_semi", spread_by=["doc_id"]
    )
    estimates = fit_robust_estimates(materialize(points), len(FEATURES))

    with_groups = join_lookup(
        with_features, peer_groups, ["own"], "left", spread_by=["doc_id"]
    )
    is_outlier = col("distance") > chi_square_quantile(outlier_quantile, len(FEATURES))
    passes_filters = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    scored = with_distance(with_groups, estimates, len(FEATURES), "left")
    return scored.select(
        *statistics.columns,
        passes_filters.alias("kept"),
        F.round("distance", 4).alias("distance"),
    )


def _sorted_windows(words: Column) -> Column:
    num_trigrams = greatest(size(words) - 2, lit(0))
    columns = [
        F.slice(words, offset + 1, num_trigrams).alias(name)
        for offset, name in enumerate("abc")
    ]
    starts = F.slice(sequence(lit(0), num_trigrams), 1, num_trigrams)
    return sort_array(arrays_zip(*columns, starts.alias("start")))


def _count_repeated_window_words(trigrams: Column) -> Column:
    def words_equal(trigram: Column, other: Column) -> Column:
        return (trigram.c == other.c) & (trigram.b == other.b) & (trigram.a == other.a)

    def is_duplicate(trigram: Column, i: Column) -> Column:
        return words_equal(trigram, get(trigrams, i - 1)) | words_equal(
            trigram, get(trigrams, i + 1)
        )

    duplicates = F.filter(trigrams, is_duplicate)
    word_positions = transform(
        duplicates.start, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(word_positions)))


def _group_key(detail: int) -> Column:
    """Build the grouping key for a level: corpus (0), language (1), or language and source (2)."""
    fields = (
        when(lit(i < detail), col(name)).alias(name)
        for i, name in enumerate(("lang", "source"))
    )
    return struct(lit(detail).alias("detail"), *fields)


def _group_keys() -> Column:
    return array(*map(_group_key, range(3)))


def _assign_peer_groups(candidates: DataFrame, min_peers: int) -> DataFrame:
    """Map each language and source (``own``) to the most specific ``group`` with enough documents."""
    doc_counts = candidates.groupBy("own", "lang", "source").count()
    memberships = materialize(
        doc_counts.select("own", "count", explode(_group_keys()).alias("group"))
    )
    group_sizes = memberships.groupBy("group").agg(F.sum("count").alias("peers"))
    return materialize(
        join_lookup(
            memberships,
            group_sizes.filter(col("peers") >= min_peers),
            ["group"],
            spread_by=["own"],
        )
        .groupBy("own")
        .agg(F.max("group").alias("group"))
    )
