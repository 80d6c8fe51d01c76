"""Visit aggregations per email address.

A visit is one report row, that is, one email sent, whether or not it was opened. Its send,
open and click timestamps all count towards the first and last visit. These functions expect
timestamp-typed columns, as found in parsed report rows or stored facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    month,
    year,
)

from sendledger.functions.emails import normalize_address, is_valid_email
from sendledger.functions.values import null_if_missing
from sendledger.operators.joins import join_lookup
from sendledger.operators.ordering import with_ranks
from sendledger.schema import (
    FIRST_VISIT,
    LAST_VISIT,
    MONTH_VISITS,
    ROW_KEY,
    TIME_COLUMNS,
    TOTAL_VISITS,
    VISIT_COUNTERS,
    YEAR_VISITS,
)

FILES_PER_STRETCH = 10_000


def summarise_visits(
    df: DataFrame,
    as_of: Column,
    *,
    by: Sequence[str] = (),
    month_within_year: bool = False,
) -> DataFrame:
    """Aggregate first visit, last visit and visit counters per valid, lower-cased address.

    The year and month counters count sends in the year and month of ``as_of``. By default the
    month counter keeps the legacy behaviour of ignoring the year, so June matches every June;
    ``month_within_year`` corrects that. Uses one groupBy with map-side partial aggregation.
    """
    in_year = year("fecha_envio") == year(as_of)
    in_month = month("fecha_envio") == month(as_of)
    return (
        df.filter(is_valid_email(col("email")))
        .groupBy(*by, normalize_address().alias("email"))
        .agg(
            F.min(least(*TIME_COLUMNS)).alias(FIRST_VISIT),
            F.max(greatest(*TIME_COLUMNS)).alias(LAST_VISIT),
            count("*").alias(TOTAL_VISITS),
            count_if(in_year).alias(YEAR_VISITS),
            count_if(in_month & in_year if month_within_year else in_month).alias(
                MONTH_VISITS
            ),
        )
    )


def summarise_by_last_file(df: DataFrame, as_of: Column) -> DataFrame:
    """Aggregate visit times over all files, with counters from each address's last file by name."""
    return (
        summarise_visits(df, as_of, by=["file_name"])
        .groupBy("email")
        .agg(
            F.min(FIRST_VISIT).alias(FIRST_VISIT),
            F.max(LAST_VISIT).alias(LAST_VISIT),
            *(max_by(name, "file_name").alias(name) for name in VISIT_COUNTERS),
            F.max("file_name").alias("last_file"),
        )
    )


def replay_cumulative_load(df: DataFrame, as_of: Column) -> DataFrame:
    """Reproduce the result of a load that upserts its cumulative summary after every file.

    Such a load adds a file's counters again for each subsequent file that lacks the address.
    Instead of looping over files, each summary is weighted by the distance to the address's
    next file. ``overcount`` is the excess over the true number of visits.
    """
    file_names_df = df.select("file_name").distinct()
    file_offsets_df = with_ranks(file_names_df, ["file_name"])
    file_count = file_offsets_df.count()
    per_file_df = summarise_visits(df, as_of, by=["file_name"])
    ranges_df = join_lookup(
        per_file_df, file_offsets_df, ["file_name"], spread_by=["email"]
    ).select(
        "email",
        floor(col("offset") / FILES_PER_STRETCH).alias("stretch"),
        col("offset").alias("first_file"),
        col("offset").alias("last_file"),
        FIRST_VISIT,
        LAST_VISIT,
        col(TOTAL_VISITS).alias("true_visits"),
        *(col(name).alias(f"last_{name}") for name in VISIT_COUNTERS),
        *(lit(0).alias(name) for name in VISIT_COUNTERS),
    )
    # An address can be in every file, so merge per file bucket first to bound window partitions.
    ranges_df = _merge_file_ranges(
        ranges_df, ["email", "stretch"], end=col("last_file")
    )
    return _merge_file_ranges(ranges_df, ["email"], end=lit(file_count)).select(
        "email",
        FIRST_VISIT,
        LAST_VISIT,
        *VISIT_COUNTERS,
        (col(TOTAL_VISITS) - col("true_visits")).alias("overcount"),
    )


def with_visit_bounds(df: DataFrame) -> DataFrame:
    """Return each row's min and max timestamps alongside those of its address, valid or not."""
    row_bounds_df = df.select(
        *ROW_KEY,
        normalize_address(null_if_missing(col("email"))).alias("email"),
        least(*TIME_COLUMNS).alias("row_first"),
        greatest(*TIME_COLUMNS).alias("row_last"),
    )
    # Null join keys never match, but are counted so that skew handling applies to them too.
    address_bounds_df = row_bounds_df.groupBy("email").agg(
        F.min("row_first").alias(FIRST_VISIT),
        F.max("row_last").alias(LAST_VISIT),
        count("*").alias(TOTAL_VISITS),
    )
    joined_df = join_lookup(
        row_bounds_df,
        address_bounds_df,
        ["email"],
        "left",
        spread_by=ROW_KEY,
        rows_per_key=TOTAL_VISITS,
    )
    return joined_df.select(
        *row_bounds_df.columns, FIRST_VISIT, LAST_VISIT, TOTAL_VISITS
    )


def _merge_file_ranges(
    ranges_df: DataFrame, keys: Sequence[str], end: Column
) -> DataFrame:
    """Merge file ranges per key, re-adding each one's last counters up to the next or ``end``."""
    next_start = lead("first_file").over(
        Window.partitionBy(*keys).orderBy("first_file")
    )
    repeats = col("repeats")
    return (
        ranges_df.withColumn("repeats", coalesce(next_start, end) - col("last_file"))
        .groupBy(*keys)
        .agg(
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
            min_by(FIRST_VISIT, "first_file").alias(FIRST_VISIT),
            F.max(LAST_VISIT).alias(LAST_VISIT),
            F.sum("true_visits").alias("true_visits"),
            *(
                max_by(f"last_{n}", "last_file").alias(f"last_{n}")
                for n in VISIT_COUNTERS
            ),
            *(
                F.sum(col(n) + col(f"last_{n}") * repeats).alias(n)
                for n in VISIT_COUNTERS
            ),
        )
    )
