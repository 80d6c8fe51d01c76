"""Check that streams match batch results regardless of micro-batch boundaries and failures."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sendledger.operators.cleaning import parse_times
from sendledger.queries import sql
from sendledger.queries.defaults import RUN_STAMP
from sendledger.schema import REPORT_COLUMNS, ROW_KEY, TIME_COLUMNS, VISITOR_COLUMNS
from sendledger.sources.store import Store, read_table
from sendledger.sources.table import Table
from sendledger.streaming import rows as row_jobs
from sendledger.streaming.incidents import incidents_table, track_incidents
from sendledger.streaming.runner import Schedule, stream_errors, stream_report_rows
from tests.odd_tables import SCHEMAS
from tests.support import assert_same_table, collect_sorted_rows, run_sql

SCHEDULE = Schedule(clock=lambda: RUN_STAMP)


def crash_and_restart(start_stream):
    """Fail a micro-batch after its write, then restart the stream so that Spark replays it."""
    original_write = Table._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("lost before the batch was committed")

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(StreamingQueryException, match="lost"),
    ):
        patch.setattr(Table, "_write", write_and_fail)
        start_stream().awaitTermination()
    start_stream().awaitTermination()


def feed(input_dir, batches, start_stream):
    """Write each batch and run the stream to completion, injecting a failure in the second."""
    input_dir.mkdir()
    for batch_index, batch in enumerate(batches):
        pq.write_table(batch, input_dir / f"{batch_index}.parquet")
        if batch_index == 1:
            crash_and_restart(start_stream)
        else:
            start_stream().awaitTermination()


@pytest.fixture
def feed_rows(spark, tmp_path, odd_dir):
    rows = pq.read_table(f"{odd_dir}/report_rows.parquet")
    input_dir = tmp_path / "in"
    batches = [rows[:200], rows[200:500], rows[500:]]
    return lambda job: feed(
        input_dir, batches, lambda: job(stream_report_rows(spark, str(input_dir)))
    )


def test_visitor_upserts_are_independent_of_batch_boundaries(
    spark, tmp_path, odd_dir, feed_rows
):
    store = Store(spark, str(tmp_path / "store"), odd_dir)
    feed_rows(lambda df: row_jobs.stream_visitor_upserts(df, store, SCHEDULE))
    expected = run_sql(sql.load_statement("widened_visitors"), odd_dir)
    assert_same_table(
        store.visitors.read().select(*VISITOR_COLUMNS).toArrow(), expected
    )


def test_each_row_is_routed_to_exactly_one_sink(spark, store, odd_dir, feed_rows):
    mail_domains_df = read_table(spark, odd_dir, "mail_domains")
    feed_rows(lambda df: row_jobs.route_rows(df, store, SCHEDULE, mail_domains_df))
    for sink in row_jobs.OUTLETS:
        source = (
            "report_rows" if sink == row_jobs.QUARANTINE else "{{clean_report_rows}}"
        )
        expected_sql = sql.expand_references(
            f"SELECT {', '.join(ROW_KEY + REPORT_COLUMNS)}, reason FROM {source}"
            f" JOIN {{{{routed_rows}}}} USING (file_name, row_no) WHERE outlet = '{sink}'"
        )
        assert_same_table(
            row_jobs.sink_table(store, sink).read().toArrow(),
            run_sql(expected_sql, odd_dir),
        )


def test_deduplicates_rows_across_restarts(spark, store, odd_dir, feed_rows):
    feed_rows(lambda df: row_jobs.deduplicate_rows(df, store, SCHEDULE))
    input_rows = collect_sorted_rows(
        read_table(spark, odd_dir, "report_rows"), *REPORT_COLUMNS
    )
    assert collect_sorted_rows(row_jobs.distinct_rows_table(store).read()) == list(
        dict.fromkeys(input_rows)
    )


def test_late_events_update_hourly_counts(spark, store, odd_dir, feed_rows):
    feed_rows(lambda df: row_jobs.count_hourly_activity(df, store, SCHEDULE))
    event_times = collect_sorted_rows(
        parse_times(read_table(spark, odd_dir, "report_rows")), *TIME_COLUMNS
    )
    hourly_counts = [
        Counter(ts.replace(minute=0) for ts in column if ts)
        for column in zip(*event_times)
    ]
    expected = [
        (hour, *(counts[hour] for counts in hourly_counts))
        for hour in sorted(set().union(*hourly_counts))
    ]
    assert collect_sorted_rows(row_jobs.hourly_activity_table(store).read()) == expected


def test_late_error_merges_two_incidents(spark, store, tmp_path):
    def at_minute(minutes):
        return datetime(2024, 3, 10, 1, 58) + timedelta(minutes=minutes)

    def make_error_batch(*entries):
        rows = [
            {"id_error": error_id, "created_at": at_minute(minute)}
            | {"name_register": file_name, "message_error": f"m{error_id}"}
            for error_id, file_name, minute in entries
        ]
        return pa.Table.from_pylist(rows, pa.schema(SCHEMAS["errores"]))

    batches = [
        make_error_batch(
            (5, "a", 0), (6, "a", 10), (7, "a", 14), (8, "a", 19.001), (9, "A", 5)
        ),
        make_error_batch((4, "a", 5), (3, "a", 11)),
        make_error_batch((2, "a", 0), (1, "a", -900_000)),
    ]
    input_dir = tmp_path / "in"
    feed(
        input_dir,
        batches,
        lambda: track_incidents(stream_errors(spark, str(input_dir)), store),
    )

    assert collect_sorted_rows(
        incidents_table(store).read().drop("first_error_id")
    ) == [
        ("A", at_minute(5), at_minute(5), 1, "m9"),
        ("a", at_minute(-900_000), at_minute(-900_000), 1, "m1"),
        ("a", at_minute(0), at_minute(14), 6, "m2"),
        ("a", at_minute(19.001), at_minute(19.001), 1, "m8"),
    ]
