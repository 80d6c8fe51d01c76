"""Queries that validate, clean and profile the raw rows of ``report_rows``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sendledger.operators import addresses, cleaning, domains, quality, row_checks
from sendledger.plans import fact_jobs
from sendledger.plans.run import Run
from sendledger.queries.defaults import RUN_STAMP, scratch_store
from sendledger.schema import REPORT_COLUMNS, ROW_KEY
from sendledger.sources.store import read_table


def flag_valid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's address with a validity flag and the failure reason, if any."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return row_checks.flag_emails(rows_df.select(*ROW_KEY, "email"))


def check_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each well-formed address's domain accepts mail, using stored lookup results."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return domains.check_domains(rows_df, read_table(spark, data_dir, "mail_domains"))


def suggest_domain_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely correction for each misspelt domain, for support to apply."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return domains.suggest_domain_corrections(
        rows_df, read_table(spark, data_dir, "mail_domains")
    )


def clean_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear sentinel values, fill missing numbers and parse timestamps in every row."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return cleaning.clean_rows(rows_df.select(*ROW_KEY, *REPORT_COLUMNS))


def convert_dates_strict(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_STAMP
) -> DataFrame:
    """Convert timestamps to database-format strings, for files with no malformed dates."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return fact_jobs.convert_dates(scratch_store(spark), rows_df, Run("convert", stamp))


def refused_date_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files rejected by strict conversion, each with its first malformed date."""
    return row_checks.find_first_invalid_dates(
        read_table(spark, data_dir, "report_rows")
    )


def date_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that don't match the expected day-first format."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return row_checks.find_violations(rows_df, row_checks.date_checks()).drop(
        "broken_rule"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate the fact table's not-null, length or range constraints."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return row_checks.find_violations(rows_df, row_checks.limit_checks())


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's duplicates and rows with address, date or constraint errors."""
    return quality.build_file_scorecard(read_table(spark, data_dir, "report_rows"))


def profile_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field per arrival date, to size columns and detect data drift."""
    return quality.profile_columns(read_table(spark, data_dir, "report_rows"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays and count rows that predate their visitor's stored last visit."""
    rows_df = read_table(spark, data_dir, "report_rows")
    return quality.summarise_arrival_delays(
        rows_df, read_table(spark, data_dir, "visitante")
    )


def latest_row_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each address, by load order."""
    return addresses.get_latest_rows(read_table(spark, data_dir, "report_rows"))
