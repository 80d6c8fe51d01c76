"""Identifiers and timestamps for job runs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column

from sendledger.functions.times import time_literal

STAMP_FORMAT = "%Y-%m-%d-%H-%M-%S"


def current_stamp() -> datetime:
    """Return the current local time, truncated to seconds."""
    return datetime.now().replace(microsecond=0)


@dataclass(frozen=True)
class Run:
    """One execution of a job. Retrying a run resumes it without repeating completed writes.

    ``stamp`` is the logical run time: it is the audit timestamp of the rows written, and the
    reference date for the current year and month. A streaming run is identified by its
    ``batch_no`` instead, because the wall-clock time differs when a batch is retried.
    """

    job: str
    stamp: datetime
    batch_no: int | None = None

    @property
    def id(self) -> str:
        """The run ID that the store uses to track this run's writes."""
        if self.batch_no is None:
            return f"{self.job}-{self.stamp.strftime(STAMP_FORMAT)}"
        return f"{self.job}-batch-{self.batch_no}"

    @property
    def time(self) -> Column:
        """The run timestamp as a literal column."""
        return time_literal(self.stamp)
