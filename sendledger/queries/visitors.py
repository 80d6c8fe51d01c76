"""Queries that summarise visits and merge them into ``visitante``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sendledger.functions.times import time_literal
from sendledger.operators import addresses, domains, visits
from sendledger.operators.cleaning import parse_times
from sendledger.plans import visitor_jobs
from sendledger.plans.run import Run
from sendledger.queries.defaults import LAST_STORED_LOAD, RUN_STAMP, scratch_store
from sendledger.schema import VISITOR_COLUMNS
from sendledger.sources.store import read_table


def visitor_summary(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Return first and last visit and total, current-year and month counts per valid address."""
    return visits.summarise_visits(_timed_rows(spark, data_dir), time_literal(stamp))


def visitor_summary_deliverable(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Return the visitor summary, excluding addresses on known undeliverable domains."""
    mail_domains_df = read_table(spark, data_dir, "mail_domains")
    deliverable_df = domains.filter_deliverable(
        _timed_rows(spark, data_dir), mail_domains_df
    )
    return visits.summarise_visits(deliverable_df, time_literal(stamp))


def visitor_file_summaries(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Summarise visits per file and address, to trace each source file's contribution."""
    rows_df = _timed_rows(spark, data_dir)
    return visits.summarise_visits(rows_df, time_literal(stamp), by=["file_name"])


def visitor_summary_last_file(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Return the manual load's summary, with counters from each address's last file only."""
    store = scratch_store(spark, data_dir)
    rows_df = read_table(spark, data_dir, "report_rows")
    return visitor_jobs.upsert_last_files(store, rows_df, Run("manual", stamp))


def visitor_summary_replay(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Replay a load that upserts its cumulative summary after each file, and report overcounts."""
    return visits.replay_cumulative_load(
        _timed_rows(spark, data_dir), time_literal(stamp)
    )


def row_visit_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's min and max timestamps alongside those of its address."""
    return visits.with_visit_bounds(_timed_rows(spark, data_dir))


def upsert_visitors(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Upsert the new rows and return the visitor table with IDs, audit timestamps and outcomes."""
    store = scratch_store(spark, data_dir)
    rows_df = read_table(spark, data_dir, "report_rows")
    merged_df = visitor_jobs.upsert_rows(store, rows_df, Run("upsert", stamp))
    return merged_df.select(
        *VISITOR_COLUMNS, "id_visitas", "created_at", "updated_at", "outcome"
    )


def upsert_visitors_corrected(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Return visitors after an upsert that never narrows visit ranges and rolls counters over."""
    store = scratch_store(spark, data_dir)
    rows_df = read_table(spark, data_dir, "report_rows")
    merged_df = visitor_jobs.upsert_rows(
        store, rows_df, Run("upsert", stamp), corrected=True
    )
    return merged_df.select(*VISITOR_COLUMNS)


def rebuild_visitors(
    spark: SparkSession, data_dir: str, stamp: datetime = LAST_STORED_LOAD
) -> DataFrame:
    """Rebuild the visitor table from all stored facts, with correct year and month counts."""
    facts_df = read_table(spark, data_dir, "estadistica")
    rebuilt_df = visitor_jobs.rebuild(
        scratch_store(spark), facts_df, Run("rebuild", stamp)
    )
    return rebuilt_df.select(*VISITOR_COLUMNS)


def reconcile_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored visitors against the facts, to detect double counting and wrong dates."""
    facts_df = read_table(spark, data_dir, "estadistica")
    summary_df = visits.summarise_visits(facts_df, time_literal(LAST_STORED_LOAD))
    return addresses.reconcile_with_facts(
        read_table(spark, data_dir, "visitante"), summary_df
    )


def email_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address variants that collide on the visitor table's case-insensitive key."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return addresses.find_case_collisions(
        rows_df, read_table(spark, data_dir, "visitante")
    )


def _timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_times(read_table(spark, data_dir, "report_rows"))
