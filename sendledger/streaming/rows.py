"""Streaming jobs over raw report rows.

Rows can arrive years late, so none of these jobs uses a watermark. Their results are independent
of row order and micro-batch boundaries.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, sha2, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from sendledger.functions.times import truncate_to_hour
from sendledger.operators.cleaning import clean_rows, parse_times
from sendledger.operators.domains import with_address_error
from sendledger.operators.row_checks import (
    filter_accepted_rows,
    filter_rejected_rows,
    with_rejection_reason,
)
from sendledger.operators.visitor_merge import build_single_run_batch
from sendledger.operators.visits import summarise_visits
from sendledger.plans.concurrency import side_by_side
from sendledger.plans.run import Run
from sendledger.plans.visitor_jobs import upsert_batch
from sendledger.schema import FACTS, INTEGER, REPORT_COLUMNS, TEXT, TIME, struct_of
from sendledger.shipping import ship_package
from sendledger.sources.scratch import cached
from sendledger.sources.store import Store
from sendledger.sources.table import Table
from sendledger.streaming.runner import AVAILABLE_NOW, Schedule, start, state_on_disk

FACT_AND_VISITOR, FACT_ONLY, QUARANTINE = OUTLETS = (
    "fact_and_visitor",
    "fact_only",
    "quarantine",
)
_EVENT_COUNT_COLUMNS = {
    "fecha_envio": "send_events",
    "fecha_open": "open_events",
    "fecha_click": "click_events",
}


def sink_table(store: Store, name: str) -> Table:
    """Return the sink table for one of ``OUTLETS``. Quarantined rows are raw; the rest are cleaned."""
    fields = (
        dict.fromkeys(REPORT_COLUMNS, TEXT) if name == QUARANTINE else FACTS.content
    )
    schema = struct_of(file_name=TEXT, row_no=INTEGER, **fields, reason=TEXT)
    return store.table(f"outlet_{name}", schema)


def distinct_rows_table(store: Store) -> Table:
    """Return the table of all rows seen so far, deduplicated on the 15 raw columns."""
    return store.table(
        "distinct_rows", struct_of(**dict.fromkeys(REPORT_COLUMNS, TEXT))
    )


def hourly_activity_table(store: Store) -> Table:
    """Return the table of send, open and click counts per clock hour."""
    count_fields = dict.fromkeys(_EVENT_COUNT_COLUMNS.values(), INTEGER)
    return store.table("hourly_activity", struct_of(hour_start=TIME, **count_fields))


def stream_visitor_upserts(
    stream_df: DataFrame, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each micro-batch into the visitor table. Visit time ranges only ever widen."""

    def upsert_visitors(batch_df: DataFrame, run: Run) -> None:
        summary_df = summarise_visits(parse_times(batch_df), run.time)
        upsert_batch(
            store, build_single_run_batch(summary_df, run.time), run, widen_times=True
        )

    return start("visitors", stream_df, store, upsert_visitors, schedule)


def route_rows(
    stream_df: DataFrame,
    store: Store,
    schedule: Schedule = AVAILABLE_NOW,
    mail_domains: DataFrame | None = None,
) -> StreamingQuery:
    """Route each row to exactly one ``sink_table``.

    Rows that fail fact table validation are quarantined. Rows with an invalid address or a
    rejected domain count as facts but not as visits.
    """

    def route_batch(batch_df: DataFrame, run: Run) -> None:
        with cached(
            with_rejection_reason(with_address_error(batch_df, mail_domains))
        ) as checked_df:
            accepted_df = clean_rows(
                filter_accepted_rows(checked_df)
            ).withColumnRenamed("address_fault", "reason")
            dfs_by_sink = {
                FACT_AND_VISITOR: accepted_df.filter(col("reason").isNull()),
                FACT_ONLY: accepted_df.filter(col("reason").isNotNull()),
                QUARANTINE: filter_rejected_rows(checked_df),
            }
            side_by_side(
                store.spark,
                (
                    partial(sink_table(store, name).append, run.id, df)
                    for name, df in dfs_by_sink.items()
                ),
            )

    return start("routing", stream_df, store, route_batch, schedule)


def deduplicate_rows(
    stream_df: DataFrame, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the first occurrence of each row to ``distinct_rows_table``.

    The state holds one SHA-256 digest per distinct row and is never evicted, so it is kept on disk.
    Each Arrow batch is deduplicated before the shuffle, so heavily repeated rows don't cause skew.
    """
    ship_package(store.spark)
    report_df = stream_df.select(*REPORT_COLUMNS)
    digest = unhex(sha2(to_json(array(*map(F.hex, REPORT_COLUMNS))), 256))
    deduplicated_df = (
        report_df.mapInArrow(_deduplicate_arrow_batches, report_df.schema)
        .withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )

    def append_batch(batch_df: DataFrame, run: Run) -> None:
        _advance_state_on_replay(distinct_rows_table(store), batch_df, run)
        distinct_rows_table(store).append(run.id, batch_df)

    with state_on_disk(stream_df.sparkSession):
        return start("repeats", deduplicated_df, store, append_batch, schedule)


def count_hourly_activity(
    stream_df: DataFrame, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Refresh ``hourly_activity_table`` after each micro-batch. The state holds one row per hour."""
    hourly_counts_df = (
        parse_times(stream_df)
        .unpivot([], list(_EVENT_COUNT_COLUMNS), "event", "moment")
        .groupBy(truncate_to_hour(col("moment")).alias("hour_start"))
        .agg(
            *(
                count_if(col("event") == event).alias(name)
                for event, name in _EVENT_COUNT_COLUMNS.items()
            )
        )
    )

    def refresh_table(batch_df: DataFrame, run: Run) -> None:
        _advance_state_on_replay(hourly_activity_table(store), batch_df, run)
        hourly_activity_table(store).replace(
            run.id, batch_df.filter(col("hour_start").isNotNull())
        )

    return start(
        "activity",
        hourly_counts_df,
        store,
        refresh_table,
        schedule,
        output_mode="complete",
    )


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def _advance_state_on_replay(table: Table, batch_df: DataFrame, run: Run) -> None:
    """Force evaluation of an already written batch, as Spark only commits state when it is computed."""
    if table.has_run(run.id):
        batch_df.write.format("noop").mode("append").save()
