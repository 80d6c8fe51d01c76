"""Queries on the report files landed in ``inbox_files`` and ``inbox_lines``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sendledger.operators import deliveries, layout
from sendledger.operators.parsing import index_reports
from sendledger.operators.screening import address_errors, has_addresses
from sendledger.plans import load, recovery, visitor_jobs
from sendledger.plans.run import Run
from sendledger.queries.defaults import RUN_STAMP, scratch_store
from sendledger.schema import REPORT_COLUMNS, ROW_KEY, VISITOR_COLUMNS
from sendledger.sources.inbox import Inbox, read_landed_files
from sendledger.sources.scratch import materialize
from sendledger.sources.store import read_table


def discover_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending reports with their line counts and sizes."""
    return deliveries.list_reports(_read_reports(spark, data_dir))


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports delivered under another name, which would be double-counted."""
    return deliveries.resent_files(_read_reports(spark, data_dir))


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and null count of every column in each report."""
    return layout.infer_column_types(
        index_reports(_read_reports(spark, data_dir)).shapes()
    )


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header variants and when each was used, to detect schema drift."""
    return layout.summarise_header_variants(
        index_reports(_read_reports(spark, data_dir)).files
    )


def check_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's failed checks of column count, names and types."""
    return layout.layout_errors(_read_validated_files(spark, data_dir))


def check_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are out of the expected order, even in files that pass validation."""
    return layout.find_misplaced_columns(_read_validated_files(spark, data_dir))


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's validation result under the exact and lenient type rules."""
    return _read_validated_files(spark, data_dir).select(
        "file_name",
        "data_rows",
        col("accepted").alias("valid_exact"),
        col("compatible").alias("valid_compatible"),
        layout.error_codes().alias("error_codes"),
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows that a load would find and accept, per arrival date."""
    return layout.summarise_daily_acceptance(_read_validated_files(spark, data_dir))


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the reports that pass layout validation."""
    reports = index_reports(_read_reports(spark, data_dir))
    valid_files_df = materialize(
        layout.validate_files(reports.shapes()).filter("accepted").select("file_name")
    )
    return reports.only(valid_files_df).parse().rows.select(*ROW_KEY, *REPORT_COLUMNS)


def email_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses in the reports that are malformed or have an undeliverable domain."""
    reports = index_reports(_read_reports(spark, data_dir))
    rows_df = reports.only(reports.files.filter(has_addresses())).parse().rows
    mail_domains_df = read_table(spark, data_dir, "mail_domains")
    return address_errors(
        materialize(rows_df.select(*ROW_KEY, "email")), mail_domains_df
    )


def repair_rejected_reports(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Repair and load the rejected reports, returning the results per report."""
    reports = _read_reports(spark, data_dir)
    return recovery.repair_inbox(scratch_store(spark), reports, Run("repair", stamp))


def backfill_daily_runs(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Return the visitor table after a backfill with one run per arrival date."""
    store = scratch_store(spark, data_dir)
    run = Run("backfill", stamp)
    load.backfill(store, _read_reports(spark, data_dir), run)
    return visitor_jobs.table_after(store, run).select(*VISITOR_COLUMNS, "runs_touched")


def _read_reports(spark: SparkSession, data_dir: str) -> Inbox:
    return read_landed_files(spark, data_dir).reports()


def _read_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.validate_files(index_reports(_read_reports(spark, data_dir)).shapes())
