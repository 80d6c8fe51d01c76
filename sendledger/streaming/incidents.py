"""Group a stream of logged errors into incidents, so that operations gets one alert per incident."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sendledger.operators.error_log import (
    filter_overlapping_bursts,
    merge_bursts,
    aggregate_error_bursts,
)
from sendledger.plans.run import Run
from sendledger.schema import INTEGER, TEXT, TIME, struct_of
from sendledger.sources.scratch import materialize
from sendledger.sources.store import Store
from sendledger.sources.table import Table
from sendledger.streaming.runner import AVAILABLE_NOW, Schedule, start

_INCIDENT_KEY = ["name_register", "started_at"]
_INCIDENTS_SCHEMA = struct_of(
    name_register=TEXT,
    started_at=TIME,
    ended_at=TIME,
    error_count=INTEGER,
    first_message=TEXT,
    first_error_id=INTEGER,
)


def incidents_table(store: Store) -> Table:
    """Return the incidents table: one row per file and error burst with no gap over five minutes."""
    return store.table("incidents", _INCIDENTS_SCHEMA, _INCIDENT_KEY)


def track_incidents(
    errors_df: DataFrame, store: Store, schedule: Schedule = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge each micro-batch into ``incidents_table``, upserting only new and affected incidents.

    A session window would require a watermark and drop late errors. Using the table as the state
    lets an arbitrarily late error extend an incident or merge two.
    """

    def merge_batch(batch_df: DataFrame, run: Run) -> None:
        bursts_df = materialize(aggregate_error_bursts(batch_df))
        affected_df = materialize(
            filter_overlapping_bursts(incidents_table(store).read(), bursts_df)
        )
        merged_df = materialize(merge_bursts(affected_df.unionByName(bursts_df)))
        incidents_table(store).upsert(
            run.id,
            merged_df,
            removed=affected_df.join(merged_df, _INCIDENT_KEY, "left_anti"),
        )

    return start("incidents", errors_df, store, merge_batch, schedule)
