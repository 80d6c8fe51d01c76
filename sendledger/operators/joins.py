"""Joins that handle data skew by broadcasting or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sendledger.sources.scratch import materialize

ROWS_PER_SALT = 2_000
MAX_SALTS = 8_192
MAX_HOT_KEYS = 2_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    ``lookup_df`` is broadcast only if its size is within the session's threshold. Otherwise,
    the hot keys of ``df`` are salted with a hash of the ``spread_by`` columns, which should
    distinguish rows with the same key. ``how`` must be an inner or a left join type.
    ``rows_per_key`` can name a lookup column of per-key row counts, to avoid rescanning ``df``.
    """
    join_keys = list(join_keys)
    if _under_broadcast_threshold(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)

    # Equal keys of different types, such as int and bigint, must have the same hash on both sides.
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    if rows_per_key:
        lookup_df = materialize(lookup_df)
    key_counts = (
        lookup_df.select(*join_keys, rows_per_key)
        if rows_per_key
        else df.select(*join_keys, lit(1))
    )
    hot_keys = broadcast(_find_hot_keys(key_counts.toDF(*join_keys, "_rows"), key_hash))
    num_salts = coalesce("_salts", lit(1))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )

    salted_df = with_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_key_hash", "_salts")
        .join(replicated_df.drop("_key_hash", "_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(key_counts: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt count of up to ``MAX_HOT_KEYS`` hot keys.

    Any key beyond that limit has less than ``1 / MAX_HOT_KEYS`` of the rows and is joined unsalted.
    """
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    return (
        key_counts.groupBy(key_hash.alias("_key_hash"))
        .agg(F.sum("_rows").alias("count"))
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", num_salts.alias("_salts"))
    )


def _under_broadcast_threshold(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
