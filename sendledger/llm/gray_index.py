"""Link 64-bit codes within a given Hamming distance using a Gray-order hierarchical index.

The index follows Tang et al. (2015). Codes are sorted by Gray code rank so that adjacent codes
share many bits. Each node covers a contiguous range of codes and stores a ``mask`` of the bits
they all share and the ``pattern`` of those bits. If two nodes already differ in too many of the
bits covered by both masks, none of their codes can match and the pair is pruned.

The upper levels are DataFrames, traversed with joins down to pairs of fixed-size blocks. Tasks
then traverse the levels within each block. Because blocks are split by rank, dense clusters of
similar codes are distributed across tasks like any other range, which avoids skew.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
)

from sendledger.operators.components import label_local_components
from sendledger.operators.ordering import with_ranks
from sendledger.shipping import ship_package
from sendledger.sources.scratch import materialize

CODES_PER_BLOCK = 1 << 14
_BRANCHING_FACTOR = 8
_PAIRS_PER_BATCH = 1 << 15


def find_hamming_edges(
    codes: DataFrame, max_distance: int, block_size: int = CODES_PER_BLOCK
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct ``code`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    ship_package(codes.sparkSession)
    ranked = with_ranks(_with_gray_rank(codes), ["gray_rank"])
    blocks = materialize(
        ranked.groupBy(floor(col("offset") / block_size).alias("node")).agg(
            bit_and("code").alias("all_set"),
            bit_or("code").alias("any_set"),
            sort_array(collect_list(struct("gray_rank", "code")))["code"].alias(
                "codes"
            ),
        )
    )
    pairs = _find_candidate_node_pairs(
        blocks.drop("codes"), blocks.count(), max_distance
    )
    # Swap about half of the pairs, or partitioning by "right" would skew towards the last blocks.
    block_ids = array("left", "right")
    swap = pmod(F.hash("left", "right"), lit(2))
    pairs = pairs.select(
        block_ids[swap].alias("left"), block_ids[1 - swap].alias("right")
    )
    # Blocks are small but compute-heavy, so these partitions must not be coalesced by size.
    num_partitions = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = pairs.join(blocks.selectExpr("node AS left", "codes AS left_codes"), "left")
    right = blocks.selectExpr("node AS right", "codes AS right_codes")
    joined = left.repartition(num_partitions, "right").join(
        right.repartition(num_partitions, "right"), "right"
    )
    return joined.mapInArrow(
        partial(_compare_block_pairs, max_distance=max_distance), "a long, b long"
    )


def _with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add ``gray_rank``, the prefix XOR of the code's bits starting at the most significant bit."""
    ranked = codes.withColumn("gray_rank", col("code"))
    rank = col("gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return ranked


def _find_candidate_node_pairs(
    nodes: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Return one level's node pairs ``left <= right`` that can't be pruned by their shared bits."""
    if num_nodes <= 1:
        return nodes.selectExpr("node AS left", "node AS right")
    parent_id = floor(col("node") / _BRANCHING_FACTOR)
    parents = nodes.groupBy(parent_id.alias("node")).agg(
        bit_and("all_set").alias("all_set"), bit_or("any_set").alias("any_set")
    )
    pairs = _find_candidate_node_pairs(
        materialize(parents), -(-num_nodes // _BRANCHING_FACTOR), max_distance
    )
    for side, child in (("left", "x"), ("right", "y")):
        pairs = pairs.join(
            nodes.select(parent_id.alias(side), struct("*").alias(child)), side
        )
    x, y = col("x"), col("y")
    min_distance = bit_count(_exclusive_bits(x, y).bitwiseOR(_exclusive_bits(y, x)))
    candidates = pairs.filter((x["node"] <= y["node"]) & (min_distance <= max_distance))
    return candidates.selectExpr("x.node AS left", "y.node AS right")


def _exclusive_bits(node: Column, other: Column) -> Column:
    return node["all_set"].bitwiseAND(bitwise_not(other["any_set"]))


class _TreeLevel(NamedTuple):
    masks: np.ndarray
    patterns: np.ndarray


def _compare_block_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left_codes"], batch["right_codes"]):
            yield _find_spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Reduce the matching pairs between two blocks to at most one spanning edge per code."""
    height = max(len(left) - 1, len(right) - 1, 1).bit_length()
    same_block = left[0] == right[0]
    root = np.zeros(1, np.int64)
    levels = list(zip(_levels(left, height), _levels(right, height)))
    pairs = [
        np.empty((2, 0), np.int64),
        *_find_near_leaf_pairs(levels, root, root, max_distance, same_block),
    ]
    left_idx, right_idx = np.minimum(
        np.hstack(pairs), [[len(left) - 1], [len(right) - 1]]
    )

    codes = left if same_block else np.concatenate([left, right])
    component_roots = label_local_components(
        left_idx, right_idx + len(codes) - len(right), len(codes)
    )
    non_root_idx = np.flatnonzero(component_roots != np.arange(len(codes)))
    return pa.record_batch(
        {"a": codes[non_root_idx], "b": codes[component_roots[non_root_idx]]}
    )


def _levels(codes: np.ndarray, height: int) -> list[_TreeLevel]:
    """Return binary tree levels top-down, without the root. Pad the leaves with the last code."""
    patterns = np.pad(codes, (0, 2**height - len(codes)), "edge").view(np.uint64)
    masks = ~np.zeros_like(patterns)
    levels = []
    for _ in range(height):
        levels.append(_TreeLevel(masks, patterns))
        masks = masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2])
        patterns = patterns[::2] & masks
    return levels[::-1]


def _find_near_leaf_pairs(
    levels: list[tuple[_TreeLevel, _TreeLevel]],
    x: np.ndarray,
    y: np.ndarray,
    max_distance: int,
    same_block: bool,
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs within ``max_distance`` under the node pairs ``(x, y)``.

    The traversal is depth-first to bound memory usage.
    """
    if not levels:
        yield np.stack([x, y])
        return
    left, right = levels[0]
    x = (2 * x + [[0], [0], [1], [1]]).ravel()
    y = (2 * y + [[0], [1], [0], [1]]).ravel()
    differing_bits = (
        (left.patterns[x] ^ right.patterns[y]) & left.masks[x] & right.masks[y]
    )
    is_candidate = np.bitwise_count(differing_bits) <= max_distance
    candidates = np.flatnonzero(is_candidate & (x <= y) if same_block else is_candidate)
    for start in range(0, len(candidates), _PAIRS_PER_BATCH):
        batch = candidates[start : start + _PAIRS_PER_BATCH]
        yield from _find_near_leaf_pairs(
            levels[1:], x[batch], y[batch], max_distance, same_block
        )
