"""File-level schema validation: column count, names, order and types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from sendledger.functions.values import ValueKind, zero_if_null
from sendledger.operators.parsing import Shapes, expected_header
from sendledger.schema import DECIMAL, HEADER_NAMES, INTEGER, REPORT_FIELDS

# Expected type at each column position. Timestamps are written as strings, hence "object".
EXPECTED_TYPES = tuple(
    {INTEGER: "int64", DECIMAL: "float64"}.get(field.data_type, "object")
    for field in REPORT_FIELDS
)
_INTEGER_HEADERS = [
    field.header for field in REPORT_FIELDS if field.data_type == INTEGER
]
_DECIMAL_HEADERS = [
    field.header for field in REPORT_FIELDS if field.data_type == DECIMAL
]


def infer_column_types(shapes: Shapes) -> DataFrame:
    """Return the null count and inferred type for each column of each file."""
    profile_df = _profile_columns(shapes).filter(col("column_no").isNotNull())
    return profile_df.select(
        "file_name", "column_no", "column_name", "null_count", "inferred_type"
    )


def validate_files(
    shapes: Shapes, *, lenient_types: bool = False, check_order: bool = False
) -> DataFrame:
    """Validate each file's schema, adding ``errors``, ``accepted`` and ``compatible`` columns.

    ``errors`` is an array of ``(error_code, detail)``; all checks run even if one fails.
    By default, inferred types must match the expected types exactly, which can reject an
    otherwise valid file, e.g. one with no unsubscribes. A file is ``compatible`` if it passes
    the structural checks and its numeric columns parse; ``lenient_types`` accepts such files.
    Columns are loaded by name, so their order is only enforced with ``check_order``.
    """
    header = col("header")
    missing_columns = array_except(expected_header(), header)
    error_details = {
        "empty_file": when(header.isNull(), ""),
        "long_row": col("long_row"),
        "column_count": nullif(array_size(header), lit(len(HEADER_NAMES))),
        "column_names": _join_names(missing_columns),
    }
    is_well_formed = coalesce(
        *(detail.cast("string") for detail in error_details.values())
    ).isNull()
    error_details["column_types"] = _join_names(
        col("unreadable" if lenient_types else "mistyped")
    )
    if check_order:
        error_details["column_order"] = _join_names(
            _misplaced_columns(header)["column_name"]
        )
    errors = array(
        *(
            struct(lit(code).alias("error_code"), detail.cast("string").alias("detail"))
            for code, detail in error_details.items()
        )
    )
    return (
        _summarise_columns(shapes)
        .join(shapes.long_rows, "file_name", "left")
        .withColumn(
            "errors", F.filter(errors, lambda error: error["detail"].isNotNull())
        )
        .withColumn("accepted", size("errors") == 0)
        .withColumn("compatible", is_well_formed & (size("unreadable") == 0))
        .drop("long_row", "mistyped", "unreadable")
    )


def layout_errors(validated_files_df: DataFrame) -> DataFrame:
    """Explode ``errors`` into one row per file and failed check."""
    return validated_files_df.select("file_name", inline("errors"))


def error_codes() -> Column:
    """Return a validated file's error codes as a sorted, comma-separated string."""
    return array_join(sort_array("errors.error_code"), ",")


def summarise_daily_acceptance(validated_files_df: DataFrame) -> DataFrame:
    """Count the files and rows received and accepted per arrival date."""
    accepted_rows = when(col("accepted"), col("data_rows")).otherwise(0)
    return validated_files_df.groupBy(to_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("files_found"),
        count_if("accepted").alias("files_valid"),
        F.sum("data_rows").alias("rows_found"),
        F.sum(accepted_rows).alias("rows_accepted"),
    )


def find_misplaced_columns(validated_files_df: DataFrame) -> DataFrame:
    """Return expected columns found in the wrong position, and whether their file was accepted."""
    return validated_files_df.select(
        "file_name",
        inline(_misplaced_columns(col("header"))),
        col("accepted").alias("layout_valid"),
    )


def summarise_header_variants(files_df: DataFrame) -> DataFrame:
    """Return usage statistics and missing and unknown column counts for each distinct header."""
    header = col("header_names")
    missing_columns = array_except(expected_header(), header)
    unknown_columns = F.filter(header, lambda name: ~name.isin(*HEADER_NAMES))
    return (
        files_df.filter(col("header").isNotNull())
        .groupBy(col("header").alias("header_names"))
        .agg(
            F.min("file_name").alias("first_file"),
            count("*").alias("file_count"),
            F.sum("data_rows").alias("data_rows"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .select(
            "first_file",
            "header_names",
            "file_count",
            "data_rows",
            "first_arrived",
            "last_arrived",
            size(missing_columns).cast("bigint").alias("missing_names"),
            size(unknown_columns).cast("bigint").alias("unknown_names"),
        )
    )


def _count_values(patterns_df: DataFrame) -> DataFrame:
    """Count values of each kind per file and column position."""

    def count_kinds(*kinds: ValueKind) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("rows")).otherwise(0))

    return (
        patterns_df.select("*", posexplode_outer("kinds").alias("index", "kind"))
        .groupBy("file_name", "index")
        .agg(
            count_kinds(*ValueKind).alias("values"),
            count_kinds(ValueKind.INTEGER).alias("integers"),
            count_kinds(ValueKind.INTEGER, ValueKind.DECIMAL).alias("numbers"),
            count_kinds(ValueKind.BOOLEAN).alias("booleans"),
        )
    )


def _profile_columns(shapes: Shapes) -> DataFrame:
    """Return one profile row per header position, or one row of nulls for a file with no header."""
    row_count = col("data_rows")
    non_null_count = zero_if_null("values")
    inferred_type = (
        when(row_count == 0, "object")
        .when(col("integers") == row_count, "int64")
        .when(zero_if_null("numbers") == non_null_count, "float64")
        .when(col("booleans") == row_count, "bool")
        .otherwise("object")
    )
    return (
        shapes.files.select(
            "*", posexplode_outer("header").alias("index", "column_name")
        )
        .join(_count_values(shapes.patterns), ["file_name", "index"], "left")
        .withColumns(
            {
                "column_no": col("index").cast("bigint") + 1,
                "null_count": row_count - non_null_count,
                "inferred_type": inferred_type,
            }
        )
    )


def _summarise_columns(shapes: Shapes) -> DataFrame:
    """List, for each file, the columns that fail the strict and the lenient type checks."""
    column_name = col("column_name")
    has_type_mismatch = col("inferred_type") != get(lit(list(EXPECTED_TYPES)), "index")
    parseable_count = when(column_name.isin(_INTEGER_HEADERS), col("integers")).when(
        column_name.isin(_DECIMAL_HEADERS), col("numbers")
    )

    def collect_column_names(condition: Column) -> Column:
        matching_columns = collect_list(when(condition, struct("index", "column_name")))
        return sort_array(matching_columns)["column_name"]

    return (
        _profile_columns(shapes)
        .groupBy(*shapes.files.columns)
        .agg(
            collect_column_names(has_type_mismatch).alias("mistyped"),
            collect_column_names(parseable_count < col("values")).alias("unreadable"),
        )
    )


def _misplaced_columns(header: Column) -> Column:
    def locate_column(name: Column, index: Column) -> Column:
        return struct(
            name.alias("column_name"),
            (index + 1).cast("bigint").alias("expected_position"),
            array_position(header, name).alias("actual_position"),
        )

    def is_misplaced(column: Column) -> Column:
        return ~column["actual_position"].isin(0, column["expected_position"])

    return F.filter(transform(expected_header(), locate_column), is_misplaced)


def _join_names(names: Column) -> Column:
    return when(size(names) > 0, array_join(names, ", "))
