"""Merge a batch of visit summaries into the visitor table.

A batch has one row per lower-cased address: the columns of a visit summary, the stamps of
the first and last run that saw the address (``created_at``, ``updated_at``), and
``runs_touched``, the number of such runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from sendledger.functions.emails import normalize_address
from sendledger.functions.values import zero_if_null
from sendledger.operators.ordering import with_unique_ids
from sendledger.schema import (
    MAX_EMAIL_LENGTH,
    FIRST_VISIT,
    LAST_VISIT,
    MONTH_VISITS,
    TOTAL_VISITS,
    VISIT_COUNTERS,
    VISITORS,
    YEAR_VISITS,
)
from sendledger.sources.scratch import materialize

_PRESERVED_COLUMNS = (VISITORS.id_column, "created_at", "email")


def build_single_run_batch(summary: DataFrame, stamp: Column) -> DataFrame:
    """The batch that a single run makes of its visit summary."""
    return summary.withColumns(
        {"created_at": stamp, "updated_at": stamp, "runs_touched": lit(1)}
    )


def build_multi_run_batch(
    summaries: DataFrame, *, widen_times: bool = False
) -> DataFrame:
    """Fold summaries per ``loaded_at`` into one batch that merges like those runs in order."""
    first = F.min(FIRST_VISIT) if widen_times else min_by(FIRST_VISIT, "loaded_at")
    last = F.max(LAST_VISIT) if widen_times else max_by(LAST_VISIT, "loaded_at")
    return summaries.groupBy("email").agg(
        first.alias(FIRST_VISIT),
        last.alias(LAST_VISIT),
        *(F.sum(name).alias(name) for name in VISIT_COUNTERS),
        F.min("loaded_at").alias("created_at"),
        F.max("loaded_at").alias("updated_at"),
        count("*").alias("runs_touched"),
    )


def merge_visitors(
    stored: DataFrame, batch: DataFrame, last_id: int, *, widen_times: bool = False
) -> DataFrame:
    """The rows of the visitor table that the batch updates or inserts, with that ``outcome``.

    Addresses match whatever their case. A matched row keeps its id, spelling and first visit,
    adds the counters and takes the batch's last visit, even an earlier one; with
    ``widen_times`` its two times only ever move apart. New addresses get ids above
    ``last_id``, except those too long for the table, which are left out.
    """
    # With its size known, a small batch is broadcast and the table is only scanned.
    batch = materialize(batch.filter(length("email") <= MAX_EMAIL_LENGTH))
    matched = _key_by_address(stored, "old").join(
        _key_by_address(batch, "new"), "address"
    )
    old, new = col("old"), col("new")
    first, last = old[FIRST_VISIT], new[LAST_VISIT]
    if widen_times:
        first = least(first, new[FIRST_VISIT])
        last = greatest(old[LAST_VISIT], last)
    updated = matched.select(
        *(old[name].alias(name) for name in _PRESERVED_COLUMNS),
        first.alias(FIRST_VISIT),
        last.alias(LAST_VISIT),
        *((old[name] + new[name]).alias(name) for name in VISIT_COUNTERS),
        "new.updated_at",
        lit("updated").alias("outcome"),
        new["runs_touched"].cast("bigint").alias("runs_touched"),
    )

    unmatched = batch.join(matched.select("new.email"), "email", "left_anti")
    inserted = with_unique_ids(unmatched, VISITORS.id_column, last_id, ["email"])
    inserted = inserted.withColumn("outcome", lit("inserted"))
    return updated.unionByName(inserted.select(updated.columns))


def roll_over_counters(stored: DataFrame, as_of: Column) -> DataFrame:
    """Reset the year and month counters of rows last updated in another year or month.

    ``rolled_over`` tells whether that changed the row.
    """
    same_year = F.year("updated_at") == F.year(as_of)
    same_month = same_year & (F.month("updated_at") == F.month(as_of))
    year = when(same_year, col(YEAR_VISITS)).otherwise(0)
    month = when(same_month, col(MONTH_VISITS)).otherwise(0)
    changed = (year != col(YEAR_VISITS)) | (month != col(MONTH_VISITS))
    return stored.withColumns(
        {YEAR_VISITS: year, MONTH_VISITS: month, "rolled_over": changed}
    )


def subtract_visits(
    stored: DataFrame,
    lost: DataFrame,
    before: DataFrame,
    rest: DataFrame,
    stamp: Column,
) -> DataFrame:
    """The rows of the visitor table that change when the ``lost`` visits are taken back.

    Counters fall by subtraction. Times can't, so they are merged anew from the table as it was
    ``before`` those visits and the batch of the ``rest`` since. If these two don't add up to the
    remaining total, as after visits without facts, the times stay. A visitor that is left with
    nothing has the ``outcome`` "removed".
    """
    joined = _key_by_address(stored, "now").join(
        _key_by_address(lost, "lost"), "address"
    )
    for name, rows in {"before": before, "rest": rest}.items():
        joined = joined.join(_key_by_address(rows, name), "address", "left")
    now, lost, before, rest = map(col, ("now", "lost", "before", "rest"))
    total = now[TOTAL_VISITS] - lost[TOTAL_VISITS]
    adds_up = total == zero_if_null(before[TOTAL_VISITS]) + zero_if_null(
        rest[TOTAL_VISITS]
    )
    first = when(before.isNull(), rest[FIRST_VISIT]).otherwise(before[FIRST_VISIT])
    last = when(rest.isNull(), before[LAST_VISIT]).otherwise(rest[LAST_VISIT])
    return joined.select(
        *(now[name].alias(name) for name in _PRESERVED_COLUMNS),
        when(adds_up, first).otherwise(now[FIRST_VISIT]).alias(FIRST_VISIT),
        when(adds_up, last).otherwise(now[LAST_VISIT]).alias(LAST_VISIT),
        *((now[name] - lost[name]).alias(name) for name in VISIT_COUNTERS),
        stamp.alias("updated_at"),
        when(before.isNull() & (total == 0), "removed")
        .otherwise("reduced")
        .alias("outcome"),
    )


def _key_by_address(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(normalize_address().alias("address"), struct("*").alias(name))
