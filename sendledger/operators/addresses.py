"""Address-level deduplication, case collision detection and reconciliation with the facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct, when

from sendledger.functions.emails import normalize_address, is_valid_email
from sendledger.functions.values import is_present, zero_if_null
from sendledger.schema import (
    FIRST_VISIT,
    LAST_VISIT,
    REPORT_COLUMNS,
    ROW_KEY,
    TOTAL_VISITS,
)


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Keep each address's latest raw row by file name and row number, counting dropped rows."""
    value_columns = [name for name in REPORT_COLUMNS if name != "email"]
    return (
        df.filter(is_present(col("email")))
        .groupBy(normalize_address().alias("email"))
        .agg(
            max_by(struct(*value_columns, *ROW_KEY), struct(*ROW_KEY)).alias("latest"),
            (count("*") - 1).alias("rows_dropped"),
        )
        .select("email", "latest.*", "rows_dropped")
    )


def find_case_collisions(df: DataFrame, visitors: DataFrame) -> DataFrame:
    """Find addresses that differ only by case, and the spelling a case-insensitive key keeps."""
    batch_spellings = (
        df.filter(is_valid_email(col("email")))
        .groupBy(col("email").alias("spelling"))
        .agg(count("*").alias("rows"), F.min(struct(*ROW_KEY)).alias("first_row"))
    )
    stored_spellings = visitors.groupBy(col("email").alias("spelling")).agg(
        F.min("id_visitas").alias("stored_id")
    )
    kept_spelling = coalesce(
        min_by("spelling", "stored_id"), min_by("spelling", "first_row")
    )
    return (
        batch_spellings.join(stored_spellings, "spelling", "full")
        .groupBy(normalize_address("spelling").alias("email"))
        .agg(
            count("*").alias("spelling_count"),
            zero_if_null(F.sum("rows")).alias("batch_rows"),
            (count("stored_id") > 0).alias("stored"),
            kept_spelling.alias("kept_spelling"),
        )
        .filter(col("spelling_count") > 1)
    )


def reconcile_with_facts(visitors: DataFrame, fact_summary: DataFrame) -> DataFrame:
    """Reconcile stored visitors with the facts' visit summary, with the status in ``finding``."""
    expected_df = fact_summary.select(
        col("email").alias("address"),
        col(TOTAL_VISITS).alias("fact_visits"),
        col(FIRST_VISIT).alias("fact_first"),
        col(LAST_VISIT).alias("fact_last"),
    )
    first_visit_matches = col(FIRST_VISIT).eqNullSafe(col("fact_first"))
    last_visit_matches = col(LAST_VISIT).eqNullSafe(col("fact_last"))
    finding = (
        when(col("email").isNull(), "no_visitor")
        .when(col("address").isNull(), "no_facts")
        .when(col(TOTAL_VISITS) > col("fact_visits"), "overcounted")
        .when(col(TOTAL_VISITS) < col("fact_visits"), "undercounted")
        .when(~(first_visit_matches & last_visit_matches), "dates_differ")
        .otherwise("ok")
    )
    return visitors.join(
        expected_df, normalize_address() == col("address"), "full"
    ).select(
        coalesce("email", "address").alias("email"),
        col(TOTAL_VISITS).cast("bigint").alias("stored_visits"),
        "fact_visits",
        "fact_first",
        "fact_last",
        finding.alias("finding"),
    )
