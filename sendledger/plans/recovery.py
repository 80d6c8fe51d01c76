"""Repair and reload rejected reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, count, sort_array

from sendledger.operators.layout import validate_files, error_codes
from sendledger.operators.parsing import IndexedReports, index_reports
from sendledger.operators.repair import repair_reports
from sendledger.operators.screening import LoadRules
from sendledger.plans.load import run_load, verdicts
from sendledger.plans.run import Run
from sendledger.sources.archive import Archive
from sendledger.sources.inbox import Inbox
from sendledger.sources.scratch import materialize
from sendledger.sources.store import Store


def repair_run(store: Store, source_run_id: str, stamp: datetime) -> DataFrame:
    """Like ``repair_inbox``, but for exactly the reports that an earlier run archived and rejected.

    The repair's run ID is derived from the source run ID, so repeated calls are idempotent.
    """
    run = Run(f"repair-{source_run_id}", stamp, batch_no=0)
    reports = index_reports(Archive(store).open(source_run_id))
    validation_df = (
        verdicts(store)
        .read_run(source_run_id)
        .select("file_name", "accepted", "errors")
    )
    return _repair(store, reports, reports.files.join(validation_df, "file_name"), run)


def repair_inbox(store: Store, inbox: Inbox, run: Run) -> DataFrame:
    """Repair and load the reports that fail validation.

    They are loaded with lenient type checks, as no repair can add an unsubscribe value to a file
    that has none. Unreliable lines are quarantined in the ``set_aside_lines`` table. Returns one
    row per rejected report with its error codes, applied repairs and load results.
    """
    reports = index_reports(inbox)
    return _repair(store, reports, validate_files(reports.shapes()), run)


def _repair(
    store: Store, reports: IndexedReports, validation_df: DataFrame, run: Run
) -> DataFrame:
    rejected_df = materialize(validation_df.filter(~col("accepted")))
    repair_result = repair_reports(rejected_df, reports.only(rejected_df).parse().rows)
    quarantined_df = store.table("set_aside_lines").append(
        run.id, repair_result.set_aside
    )
    run_load(store, repair_result.inbox, run, LoadRules(lenient_types=True))

    quarantine_summary_df = quarantined_df.groupBy("file_name").agg(
        count("*").alias("lines_set_aside"),
        array_join(sort_array(collect_set("reason")), ",").alias("set_aside_for"),
    )
    reloaded_df = (
        verdicts(store).read_run(run.id).selectExpr("file_name", "accepted AS salvaged")
    )
    facts_loaded = count("*").alias("facts_loaded")
    fact_counts_df = store.facts.read_run(run.id).groupBy("file_name").agg(facts_loaded)
    return (
        repair_result.files.select(
            "file_name", error_codes().alias("error_codes"), "repairs"
        )
        .join(quarantine_summary_df, "file_name", "left")
        .join(reloaded_df, "file_name", "left")
        .join(fact_counts_df, "file_name", "left")
        .fillna(
            {
                "lines_set_aside": 0,
                "set_aside_for": "",
                "salvaged": False,
                "facts_loaded": 0,
            }
        )
    )
