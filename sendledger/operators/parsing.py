"""Parse inbox lines into per-file headers and numbered data rows."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    left,
    length,
    lit,
    ltrim,
    regexp_replace,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
)

from sendledger.functions.delimited import BYTE_ORDER_MARK, null_if_marker, split_fields
from sendledger.functions.values import kind_of, zero_if_null
from sendledger.operators.ordering import preceding_rows_window
from sendledger.schema import HEADER_NAMES, REPORT_COLUMNS
from sendledger.sources.inbox import BLOCK_KEY, LINES_PER_BLOCK, Inbox
from sendledger.sources.scratch import materialize

LINES_PER_TASK = 200_000


@dataclass(frozen=True)
class ParsedReports:
    """Parsed inbox contents, before validation.

    ``files`` has the inbox's file columns, ``data_rows``, the raw header (``header_line``) and
    its array of column names (``header``). Both header columns are null for an empty file.

    ``rows`` has one row per data line: ``file_name``, ``block_no``, a one-based ``row_no`` and
    the 15 raw report fields, resolved by header name. For schema validation it also includes
    ``line_no``, ``line_text``, the value ``kinds`` of all fields by position, and ``is_long``,
    which flags rows with more fields than the header.
    """

    files: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class Shapes:
    """Structural statistics used to validate the schema of ``files``.

    ``patterns`` holds the row count (``rows``) per file and ``kinds`` pattern. ``long_rows``
    holds the number (``long_row``) of each file's first row with too many fields, if any.
    """

    files: DataFrame
    patterns: DataFrame
    long_rows: DataFrame

    @classmethod
    def of_rows(cls, reports: ParsedReports) -> "Shapes":
        """Compute structural statistics from already parsed rows."""
        patterns_df = reports.rows.groupBy("file_name", "kinds").agg(
            count("*").alias("rows")
        )
        long_rows_by_file = reports.rows.filter("is_long").groupBy("file_name")
        return cls(
            reports.files,
            patterns_df,
            long_rows_by_file.agg(F.min("row_no").alias("long_row")),
        )


@dataclass(frozen=True)
class IndexedReports:
    """Report ``files`` with their headers, non-blank ``lines`` and an index of ``blocks``."""

    files: DataFrame
    lines: DataFrame
    blocks: DataFrame

    def only(self, files_df: DataFrame) -> "IndexedReports":
        """Restrict to the given files. Lines are filtered later, when joined to the small index."""
        blocks_df = self.blocks.join(files_df, "file_name", "left_semi")
        return IndexedReports(
            self.files.join(files_df, "file_name", "left_semi"), self.lines, blocks_df
        )

    def parse(self, num_tasks: int | None = None) -> ParsedReports:
        """Number the data rows and split them into fields, using ``num_tasks`` tasks if given.

        Lines are shuffled once, by block. A row's number is its rank plus its block's offset.
        """
        positions = transform(
            expected_header(), lambda name: array_position("header", name) - 1
        )
        layouts_df = self.blocks.select(
            *BLOCK_KEY,
            "offset",
            size("header").alias("width"),
            positions.alias("positions"),
        )
        rank = row_number().over(Window.partitionBy(*BLOCK_KEY).orderBy("line_no"))
        field_exprs = [
            expr(f"get(fields, positions[{index}]) AS {name}")
            for index, name in enumerate(REPORT_COLUMNS)
        ]
        lines_df = (
            self.lines.repartition(num_tasks, *BLOCK_KEY) if num_tasks else self.lines
        )
        rows_df = (
            lines_df.withColumn("rank", rank)
            .join(layouts_df, BLOCK_KEY)
            .withColumn("row_no", col("offset") + col("rank"))
            .filter(col("row_no") > 0)
            .withColumn("fields", _parse_fields())
            .select(
                *BLOCK_KEY,
                "row_no",
                # Use a generator to block predicate pushdown on these fields. Otherwise each
                # term of a filter would split the line again.
                inline(array(struct(*field_exprs))),
                "line_no",
                "line_text",
                transform("fields", kind_of).alias("kinds"),
                (size("fields") > col("width")).alias("is_long"),
            )
        )
        return ParsedReports(self.files, rows_df)

    def shapes(self) -> Shapes:
        """Compute structural statistics directly from the scan, without shuffling raw lines."""
        position = struct("block_no", "line_no")
        first_position = col("first")
        # Group BOM-prefixed lines separately: they may split differently from the stripped header.
        bom_position = when(col("line_text").startswith(BYTE_ORDER_MARK), position)
        headers_df = self.blocks.filter("opens_file").select(
            "file_name", "header_at", "header"
        )
        patterns_df = materialize(
            self.lines.withColumns(
                {"kinds": transform(_parse_fields(), kind_of), "alone": bom_position}
            )
            .groupBy(*BLOCK_KEY, "kinds", "alone")
            .agg(count("*").alias("lines"), F.min("line_no").alias("line_no"))
            .join(headers_df, "file_name")
            .select(
                "file_name",
                "kinds",
                position.alias("first"),
                (col("lines") - (position <= col("header_at")).cast("int")).alias(
                    "rows"
                ),
                (size("kinds") > size("header")).alias("is_long"),
            )
            .filter(col("rows") > 0)
        )
        # To number a file's first row with too many fields, count only the lines in its block.
        long_lines_df = (
            patterns_df.filter("is_long")
            .groupBy("file_name")
            .agg(F.min(first_position).alias("first"))
        )
        long_lines_df = long_lines_df.selectExpr(
            "file_name", "first.block_no", "first.line_no AS last"
        )
        long_lines_df = long_lines_df.join(
            self.blocks.select(*BLOCK_KEY, "offset"), BLOCK_KEY
        )
        long_rows_df = (
            self.lines.join(materialize(long_lines_df), BLOCK_KEY)
            .filter(col("line_no") <= col("last"))
            .groupBy("file_name")
            .agg((F.max("offset") + count("*")).alias("long_row"))
        )
        return Shapes(
            self.files, patterns_df.select("file_name", "kinds", "rows"), long_rows_df
        )


def expected_header() -> Column:
    """Return the expected header names, in order, as an array column."""
    return split(lit(",".join(HEADER_NAMES)), ",")


def index_reports(inbox: Inbox) -> IndexedReports:
    """Extract headers and count data rows in a single pass.

    Drops a leading byte-order mark (BOM), trailing carriage returns and blank lines.
    """
    text = col("line_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    lines_df = inbox.lines.withColumn("line_text", stripped_text)
    blocks_df = materialize(
        _index_blocks(lines_df).join(inbox.files, "file_name", "left_semi")
    )
    headers_df = blocks_df.filter("opens_file").select(
        "file_name", "header_line", "header", "data_rows"
    )
    files_df = inbox.files.join(headers_df, "file_name", "left").fillna(
        0, ["data_rows"]
    )
    return IndexedReports(files_df, lines_df.filter(~_is_blank(text)), blocks_df)


def parse_reports(inbox: Inbox, num_tasks: int | None = None) -> ParsedReports:
    """Parse every file in the inbox into a header and numbered rows."""
    return index_reports(inbox).parse(num_tasks)


def estimate_parsing_tasks(inbox: Inbox) -> int:
    """Estimate the task count that keeps all cores busy while parsing a backup or snapshot.

    Lines compress well but are expensive to parse. Partitioning by byte size produces a few
    long-running tasks, often one more than the number of cores.
    """
    num_lines = inbox.lines.count()
    num_cores = inbox.lines.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = ceil(num_lines / (num_cores * LINES_PER_TASK))
    return max(1, min(num_cores * tasks_per_core, ceil(num_lines / LINES_PER_BLOCK)))


def _parse_fields() -> Column:
    return transform(split_fields(col("line_text")), null_if_marker)


def _index_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per block with its row number offset and its file's header and row count."""
    text = col("line_text")
    is_bom_only = text.startswith(BYTE_ORDER_MARK) & _is_blank(_strip_bom(text))
    header_candidate = struct("block_no", "line_no", "line_text")
    blocks_df = lines_df.groupBy(*BLOCK_KEY).agg(
        F.min("line_no").alias("first_line"),
        F.min(when(is_bom_only, col("line_no"))).alias("first_mark"),
        count_if(~_is_blank(text)).alias("filled"),
        F.min(when(~_is_blank(text) & ~is_bom_only, header_candidate)).alias("head"),
    )

    # Strip the BOM only at the very start of a file, where doing so may leave a blank line.
    file_window = Window.partitionBy("file_name")
    is_first_block = col("opens_file")
    first_line = col("first_line")
    header_text = col("head.line_text")
    starts_with_header = is_first_block & (col("head.line_no") == first_line)
    starts_with_bom_line = is_first_block & first_line.eqNullSafe(col("first_mark"))
    stripped_header = when(starts_with_header, _strip_bom(header_text)).otherwise(
        header_text
    )
    # The header and a leading BOM-only line are ranked but get no row number.
    num_skipped_lines = 1 + F.max(starts_with_bom_line.cast("int")).over(file_window)
    num_preceding_lines = zero_if_null(
        F.sum("filled").over(preceding_rows_window(["file_name"], ["block_no"]))
    )
    return (
        blocks_df.withColumn(
            "opens_file", col("block_no") == F.min("block_no").over(file_window)
        )
        .select(
            *BLOCK_KEY,
            "opens_file",
            (num_preceding_lines - num_skipped_lines).alias("offset"),
            greatest(
                F.sum("filled").over(file_window) - num_skipped_lines, lit(0)
            ).alias("data_rows"),
            F.min(col("head").withField("line_text", stripped_header))
            .over(file_window)
            .alias("head"),
        )
        .withColumns({"header_line": header_text, "header": split_fields(header_text)})
        .withColumn("header_at", col("head").dropFields("line_text"))
        .drop("head")
    )


def _is_blank(text: Column) -> Column:
    return ltrim(text) == ""


def _strip_bom(text: Column) -> Column:
    return regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")
