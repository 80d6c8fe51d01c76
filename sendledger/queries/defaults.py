"""Default timestamps for queries, and the scratch store for their writes."""

from datetime import datetime

from pyspark.sql import SparkSession

from sendledger.sources.scratch import scratch_folder
from sendledger.sources.store import Store

# Run timestamp of the load that ingests the pending reports.
RUN_STAMP = datetime(2024, 6, 10, 6)
# Date of the latest load in the stored tables.
LAST_STORED_LOAD = datetime(2024, 5, 26)
# Train/test split: models are trained on earlier sends and evaluated on the rest.
TRAINING_CUTOFF = datetime(2024, 1, 1)


def scratch_store(spark: SparkSession, data_dir: str | None = None) -> Store:
    """Create an application-scoped temporary store, seeded from ``data_dir`` if given."""
    return Store(spark, scratch_folder(spark), history_dir=data_dir)
