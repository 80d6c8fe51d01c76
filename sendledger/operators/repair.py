"""Rewrite rejected reports to match the expected layout where possible without guessing values.

Layout errors are repaired. Unreliable lines are quarantined with a reason and are never
modified or dropped.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from sendledger.functions.delimited import join_fields, null_if_marker, split_fields
from sendledger.functions.values import null_if_missing, parse_decimal, parse_integer
from sendledger.operators.joins import join_lookup
from sendledger.operators.parsing import expected_header
from sendledger.schema import (
    DECIMAL,
    HEADER_NAMES,
    INTEGER,
    REPORT_COLUMNS,
    REPORT_FIELDS,
)
from sendledger.sources.inbox import Inbox
from sendledger.sources.scratch import materialize

DELIMITERS = (",", ";", "\t", "|")
# Only these columns are optional. Loading a file missing any other would fabricate its values.
DESCRIPTIVE_HEADERS = ("jyv", "Links", "IPs", "Navegadores", "Plataformas")
_WIDTH = len(HEADER_NAMES)
_PARSERS = {INTEGER: parse_integer, DECIMAL: parse_decimal}
# Lines added to a file use a block number that sorts before all its existing blocks.
_HEADER_BLOCK_NO = -(2**63)


@dataclass(frozen=True)
class RepairResult:
    """The result of repairing rejected reports.

    ``files`` lists the ``repairs`` for each file, ``set_aside`` holds quarantined lines with
    their ``reason``, and ``inbox`` holds the rewritten files with at least one remaining row.
    """

    files: DataFrame
    set_aside: DataFrame
    inbox: Inbox


def repair_reports(rejected_files_df: DataFrame, rows_df: DataFrame) -> RepairResult:
    """Repair the delimiter, header and column order of rejected files from their parsed rows."""
    files_df = materialize(_detect_layout(rejected_files_df))
    lines_df = materialize(_rewrite_lines(files_df, rows_df))
    valid_lines_df = lines_df.filter(col("reason").isNull()).select(
        "file_name", "block_no", col("row_no").alias("line_no"), "line_text"
    )
    repaired_files_df = files_df.join(
        valid_lines_df.select("file_name").distinct(), "file_name"
    ).select("file_name", "arrived_at", lit(None).cast("bigint").alias("size_bytes"))
    header_line = lit(",".join(HEADER_NAMES))
    headers_df = repaired_files_df.select(
        "file_name", lit(_HEADER_BLOCK_NO), lit(-1), header_line
    )
    return RepairResult(
        files_df.select(*rejected_files_df.columns, "repairs"),
        lines_df.filter(col("reason").isNotNull()).drop("block_no"),
        Inbox(repaired_files_df, valid_lines_df.union(headers_df)),
    )


def _detect_layout(files_df: DataFrame) -> DataFrame:
    """Detect each file's ``delimiter`` and field positions (``sources``: 1-based, 0 if missing)."""
    line, names, matches, source_positions = map(
        col, ("header_line", "names", "matches", "sources")
    )
    best_delimiter = greatest(
        *(
            struct(
                size(split_fields(line, delimiter)),
                lit(-rank),
                lit(delimiter).alias("mark"),
            )
            for rank, delimiter in enumerate(DELIMITERS)
        )
    )
    expected_names = expected_header()
    is_headerless = col("headless")
    normalised_names = transform(names, _normalise_header)
    matched_positions = transform(
        expected_names,
        lambda name: array_position(normalised_names, _normalise_header(name)),
    )

    def resolve_source_position(match: Column, index: Column) -> Column:
        # If the report has the expected column count, map unknown names by position.
        is_report = is_headerless | (size(array_remove(matches, 0)) > _WIDTH / 2)
        is_position_free = (size(names) == _WIDTH) & ~array_contains(matches, index + 1)
        return (
            when((match == 0) & is_report & is_position_free, index + 1)
            .otherwise(match)
            .cast("int")
        )

    found_positions = array_remove(source_positions, 0)
    renamed_flags = zip_with(
        source_positions,
        expected_names,
        lambda position, name: get(names, position - 1) != name,
    )
    repair_conditions = {
        "delimiter": col("delimiter") != ",",
        "missing_header": is_headerless,
        "renamed_columns": ~is_headerless & array_contains(renamed_flags, True),
        "reordered_columns": found_positions != sort_array(found_positions),
        "missing_columns": array_contains(source_positions, 0),
        "extra_columns": array_size(names) > array_size(found_positions),
    }
    required_repairs = concat_ws(
        ",", *(when(condition, name) for name, condition in repair_conditions.items())
    )
    return (
        files_df.withColumn("delimiter", best_delimiter["mark"])
        .withColumn("names", _split_line(line))
        .withColumn("matches", matched_positions)
        .withColumn(
            "headless", (array_max(matches) == 0) & line.rlike(r"@|\d/\d\d?/\d")
        )
        .withColumn("sources", transform(matches, resolve_source_position))
        .withColumn(
            "repairs",
            when(_lacks_required_column(source_positions), "").otherwise(
                required_repairs
            ),
        )
    )


def _lacks_required_column(source_positions: Column) -> Column:
    required_indices = (
        index
        for index, name in enumerate(HEADER_NAMES)
        if name not in DESCRIPTIVE_HEADERS
    )
    return least(*(source_positions[index] for index in required_indices)) == 0


def _rewrite_lines(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Rewrite each data line in the expected layout, or keep it with a quarantine ``reason``."""
    headerless_first_lines_df = files_df.filter("headless").select(
        "file_name", lit(_HEADER_BLOCK_NO), lit(0), "header_line"
    )
    lines_df = rows_df.select("file_name", "block_no", "row_no", "line_text").union(
        headerless_first_lines_df
    )
    layouts_df = files_df.select(
        "file_name", "delimiter", "names", "sources", "headless", "data_rows"
    )

    fields = col("fields")
    names = col("names")
    source_positions = col("sources")
    field_exprs, parse_failures = {}, []
    for index, field in enumerate(REPORT_FIELDS):
        field_exprs[field.column] = null_if_marker(
            get(fields, source_positions[index] - 1)
        )
        if parser := _PARSERS.get(field.data_type):
            field_exprs[field.column] = null_if_missing(field_exprs[field.column])
            parse_failures.append(
                col(field.column).isNotNull() & parser(col(field.column)).isNull()
            )
    is_repeated_header = ~col("headless") & (
        transform(fields, _normalise_header) == transform(names, _normalise_header)
    )
    reason = (
        when(source_positions[0] == 0, "unknown_layout")
        .when(_lacks_required_column(source_positions), "needed_column_missing")
        .when(is_repeated_header, "repeated_header")
        .when(size(fields) > size(names), "surplus_fields")
        .when(
            (col("row_no") == col("data_rows")) & (size(fields) < size(names)),
            "cut_off",
        )
        .when(reduce(or_, parse_failures), "not_a_number")
    )
    rewritten_line = join_fields(array(*REPORT_COLUMNS))
    output_line = when(col("reason").isNull(), rewritten_line).otherwise(
        col("line_text")
    )
    return (
        join_lookup(lines_df, layouts_df, ["file_name"], spread_by=["row_no"])
        .withColumn("fields", _split_line(col("line_text")))
        .withColumns(field_exprs)
        .withColumn("reason", reason)
        .select(
            "file_name", "block_no", "row_no", output_line.alias("line_text"), "reason"
        )
    )


def _split_line(line: Column) -> Column:
    file_delimiter = col("delimiter")
    return coalesce(
        *(
            when(file_delimiter == delimiter, split_fields(line, delimiter))
            for delimiter in DELIMITERS
        )
    )


def _normalise_header(name: Column) -> Column:
    """Lowercase a header name and strip accents, whitespace and punctuation."""
    return regexp_replace(translate(lower(name), "áéíóúü", "aeiouu"), "[^a-z0-9]", "")
