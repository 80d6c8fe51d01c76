"""Running totals and row numbering that avoid sorting an entire table or key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sendledger.functions.values import zero_if_null
from sendledger.operators.joins import MAX_HOT_KEYS
from sendledger.sources.scratch import materialize

LANES_PER_PARTITION = 16
SAMPLED_SHARE = 0.001
ROWS_UNSLICED = 100_000
IDS_PER_SLICE = 1_000_000
# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_IN_TASK_MASK = 2**33 - 1


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_hot_key_slices(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``slice_no``, which splits hot keys into small, ordered ranges to reduce skew.

    The last ``order_by`` column must be a unique ID. The slice is derived from the row itself,
    so a window over key and slice is the only shuffle. All other keys get a single slice.
    """
    # Detect hot keys from a sample. Missing one affects partition balance, not correctness.
    key_counts_df = df.select(key).sample(SAMPLED_SHARE, seed=0).groupBy(key).count()
    hot_keys_df = key_counts_df.filter(
        col("count") > ROWS_UNSLICED * SAMPLED_SHARE
    ).orderBy(desc("count"))
    hot_keys = [row[key] for row in hot_keys_df.take(MAX_HOT_KEYS)]
    *leading_columns, id_column = order_by
    slice_key = struct(
        *leading_columns, floor(col(id_column) / IDS_PER_SLICE).alias("ids")
    )
    return df.withColumn("slice_no", struct(when(col(key).isin(hot_keys), slice_key)))


def with_offsets(df: DataFrame, order_by: Sequence[str], weight: Column) -> DataFrame:
    """Add ``offset``, the sum of ``weight`` over preceding rows. ``order_by`` must be unique."""
    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    partitioned_df = df.repartitionByRange(*order_by)
    sliced_df = materialize(partitioned_df.withColumn("slice_no", spark_partition_id()))
    local_offset = zero_if_null(
        F.sum(weight).over(preceding_rows_window(["slice_no"], order_by))
    )
    return sliced_df.withColumn(
        "offset", _slice_offset(sliced_df, weight) + local_offset
    ).drop("slice_no")


def with_ranks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``offset``, a zero-based global row number. Ties are broken arbitrarily.

    Rows are numbered directly from the sort output, which takes one shuffle and no window.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_offset = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
    position_columns = {"slice_no": spark_partition_id(), "offset": local_offset}
    sliced_df = materialize(sorted_df.withColumns(position_columns))
    global_offset = _slice_offset(sliced_df, lit(1)) + col("offset")
    return sliced_df.withColumn("offset", global_offset).drop("slice_no")


def _slice_offset(sliced_df: DataFrame, weight: Column) -> Column:
    # Safe to collect: one total per shuffle partition, regardless of table size.
    totals = dict(sliced_df.groupBy("slice_no").agg(F.sum(weight)).collect())
    start_offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    literals = ", ".join(f"{offset}L" for offset in start_offsets)
    return expr(f"array({literals})[slice_no]")


def with_consecutive_ids(
    df: DataFrame,
    name: str,
    last_id: int,
    block_sizes_df: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Assign consecutive IDs from ``last_id + 1``, ordered by block and then by ``order_by``.

    ``block_sizes_df`` holds the row ``count`` per block. Its other columns form the block key,
    which must partition the rows into groups of bounded size.
    """
    block_key = block_sizes_df.drop("count").columns
    offsets_df = with_offsets(block_sizes_df, block_key, col("count")).drop("count")
    row_number = F.row_number().over(Window.partitionBy(*block_key).orderBy(*order_by))
    numbered_df = df.join(offsets_df, block_key).withColumn(
        name, col("offset") + row_number + last_id
    )
    return numbered_df.drop("offset")


def with_unique_ids(
    df: DataFrame, name: str, last_id: int, key: Sequence[str]
) -> DataFrame:
    """Assign unique IDs above ``last_id`` in one pass. IDs are unordered and may have small gaps.

    Rows are hashed into buckets by ``key``, and IDs are interleaved across the buckets.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * LANES_PER_PARTITION
    row_index = (
        F.row_number().over(Window.partitionBy("lane").orderBy(*key)).cast("bigint") - 1
    )
    return (
        df.withColumn("lane", pmod(xxhash64(*key), lit(num_buckets)))
        .withColumn(name, row_index * num_buckets + col("lane") + (last_id + 1))
        .drop("lane")
    )
