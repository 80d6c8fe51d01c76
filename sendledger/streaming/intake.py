"""Watch the drop folder and load every report exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sendledger.operators.screening import DEFAULT_RULES, LoadRules
from sendledger.plans.load import run_load
from sendledger.plans.run import Run
from sendledger.sources.drop_folder import DropFolder
from sendledger.sources.store import Store
from sendledger.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    read_batch_file_paths,
    start,
)


def watch_drop_folder(
    store: Store,
    folder: DropFolder,
    rules: LoadRules = DEFAULT_RULES,
    schedule: Schedule = AVAILABLE_NOW,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run the load pipeline on each micro-batch of new reports, writing one run-log row per batch.

    Files must arrive atomically, e.g. via a rename. They are tracked by name and left in place.
    """

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        run_load(
            store,
            folder.inbox_of_batch(batch_df, read_batch_file_paths(store, run)),
            run,
            rules,
        )

    return start(
        "intake", folder.read_stream(max_files_per_batch), store, load_batch, schedule
    )
