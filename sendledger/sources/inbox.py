"""Report files as two DataFrames, read from a drop folder or from landing tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from sendledger.sources.filesystem import packing_small_files
from sendledger.sources.scratch import materialize
from sendledger.sources.store import read_table

REPORT_PREFIX = "report"
REPORT_SUFFIX = ".txt"
LINES_PER_BLOCK = 10_000
BLOCK_KEY = ["file_name", "block_no"]


@dataclass(frozen=True)
class Inbox:
    """A set of report files.

    ``files`` has ``file_name``, ``arrived_at`` and ``size_bytes``. The size is null when the
    file consists of exactly its lines, each terminated by a line feed.

    ``lines`` has ``file_name``, ``block_no``, ``line_no`` and ``line_text``. A block is a
    bounded-size chunk of one file. Lines are shuffled by block, so no single task receives an
    entire large file. Block and line numbers define the line order and may have gaps.
    Lines whose file is not in ``files`` are ignored.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, files: DataFrame, lines: DataFrame) -> "Inbox":
        """Build an inbox from a file listing and its ``(file_name, line_no, line_text)`` rows."""
        null_size = lit(None).cast("bigint").alias("size_bytes")
        block_no = floor(col("line_no") / LINES_PER_BLOCK).alias("block_no")
        return cls(
            files.select("file_name", "arrived_at", null_size),
            lines.select("file_name", block_no, "line_no", "line_text"),
        )

    def reports(self) -> "Inbox":
        """Filter to top-level files that match the report name pattern (case-sensitive)."""
        name = col("file_name")
        is_report = (
            name.startswith(REPORT_PREFIX)
            & name.endswith(REPORT_SUFFIX)
            & ~name.contains("/")
        )
        return Inbox(self.files.filter(is_report), self.lines.filter(is_report))

    def snapshot(self) -> "Inbox":
        """Return the inbox with its lines materialized to a scratch table for repeated reads."""
        with packing_small_files(self.lines.sparkSession):
            return Inbox(self.files, materialize(self.lines))


def read_landed_files(spark: SparkSession, data_dir: str) -> Inbox:
    """Read an inbox from the ``inbox_files`` and ``inbox_lines`` tables of a data folder."""
    return Inbox.from_tables(
        read_table(spark, data_dir, "inbox_files"),
        read_table(spark, data_dir, "inbox_lines"),
    )
