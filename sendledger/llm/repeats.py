"""Co-locate identical windows across a corpus without shuffling one record per window.

Documents are hash-partitioned into shards of a few megabytes. Full texts are shuffled only once.

1. Shards count their anchors, and buckets aggregate the counts. A window whose anchor occurs only
   once in the corpus can't be a duplicate, which rules out most of the text.
2. Shards deduplicate the remaining passages and route them to buckets by anchor. Each bucket
   therefore holds every occurrence of its windows, and searches them block by block.
3. Shards receive one duplicate flag per window and remove the duplicate spans.

Hashes are used only for routing. Passages are compared by content, so the result is exact.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from sendledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    gather,
    find_run_starts,
    slice_by_weight,
    sum_segments,
)
from sendledger.llm.corpus import select_texts
from sendledger.llm.packets import PACKET_SCHEMA, MessageRouter, unpack
from sendledger.llm.passages import (
    CROWDED,
    SHARED,
    UNIQUE,
    Passages,
    Shard,
    WindowSearch,
)
from sendledger.shipping import ship_package

_ROW_BYTES = 64
# Topic for anchor messages. Passage messages use their bundle index as the topic.
_ANCHORS_TOPIC = -1
_EMPTY_ARRAY = np.empty(0, np.int64)
# A lane is the lowest byte of an address. A bucket never splits a lane across blocks.
_HEADER_DTYPE = np.dtype(
    [
        ("size", "<u4"),
        ("windows", "<u2"),
        ("lane", "u1"),
        ("copies", "u1"),
        ("owner", "<i8"),
    ]
)


@dataclass(frozen=True)
class TaskSizing:
    """Per-task size limits. They affect the execution plan, never the result.

    An anchor that occurs more than ``crowded_above`` times is a hot key and is spread across all
    buckets. With more than ``direct_shards`` shards, messages are routed through relays.
    """

    shard_bytes: int = 8 << 20
    block_bytes: int = 1 << 19
    crowded_above: int = 20_000
    direct_shards: int = 8_192


def remove_repeats(
    docs: DataFrame, search: WindowSearch, sizing: TaskSizing
) -> DataFrame:
    """Return ``doc_id``, ``length``, the maximal removed ``spans`` and ``kept`` bytes per row."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = select_texts(docs)
    total_bytes, row_count = texts.agg(F.sum(octet_length("text")), count("*")).first()
    num_shards = math.ceil(
        ((total_bytes or 0) + row_count * _ROW_BYTES) / sizing.shard_bytes
    )
    router = MessageRouter(
        max(num_shards, spark.sparkContext.defaultParallelism), sizing.direct_shards
    )
    tasks = _DedupTasks(search, sizing, router)

    # The shuffle outputs for texts and anchor classes are written once and reused across stages.
    shard_id = pmod(xxhash64("doc_id", "text"), lit(router.places)).cast("int")
    by_shard = router.by_place(texts.withColumn("place", shard_id))
    anchor_counts = by_shard.applyInArrow(
        lambda docs: tasks.count_anchors(docs), PACKET_SCHEMA
    )
    by_bucket = router.by_place(router.deliver(anchor_counts))
    classes = by_bucket.applyInArrow(
        lambda counts: tasks.classify_anchors(counts), PACKET_SCHEMA
    )
    classes = router.dealt(router.deliver(classes))
    passages = by_shard.cogroup(classes.groupBy("place")).applyInArrow(
        lambda docs, responses: tasks.send_passages(docs, responses), PACKET_SCHEMA
    )
    by_bucket = router.by_place(router.deliver(passages))
    duplicate_flags = by_bucket.applyInArrow(
        lambda passages: tasks.judge_passages(passages), PACKET_SCHEMA
    )
    return by_shard.cogroup(
        router.by_place(classes.union(router.deliver(duplicate_flags)))
    ).applyInArrow(
        lambda docs, responses: tasks.cut_repeats(docs, responses),
        "doc_id long, length long, spans array<struct<start: long, end: long>>, kept binary",
    )


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side deduplication steps. The number of buckets equals the number of shards."""

    search: WindowSearch
    sizing: TaskSizing
    post: MessageRouter

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        addresses, counts = np.unique(self._shard(docs).addresses, return_counts=True)
        keys = addresses.astype("<u4")
        key_offsets = np.arange(len(addresses) + 1)
        return self._ask(
            docs, _ANCHORS_TOPIC, addresses, counts.astype("<u4"), keys, key_offsets
        )

    def classify_anchors(self, packets: pa.Table) -> pa.Table:
        requests = unpack(packets)
        keys, offsets = _deserialize_segments(requests["body"], "<u4")
        key_ids = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(
            key_ids, _deserialize_segments(requests["head"], "<u4")[0]
        )[key_ids]
        is_hot_key = totals > self.sizing.crowded_above
        classes = np.select([totals == 1, is_hot_key], [UNIQUE, CROWDED], SHARED)
        return self._answer(requests, classes.astype(np.uint8), offsets)

    def send_passages(self, docs: pa.Table, packets: pa.Table) -> pa.Table:
        bundles = self._shard(docs).bundles(
            _group_responses_by_topic(packets).get(_ANCHORS_TOPIC, _EMPTY_ARRAY)
        )
        outgoing = [packets[:0]]
        for bundle_index, (passages, addresses, _) in enumerate(bundles):
            data, offsets = flatten_to_bytes(passages.content)
            headers = np.empty(len(addresses), _HEADER_DTYPE)
            headers["size"], headers["windows"] = np.diff(offsets), passages.windows
            headers["lane"], headers["owner"] = addresses, passages.owners
            headers["copies"] = np.minimum(passages.copies, 2)
            outgoing.append(
                self._ask(docs, bundle_index, addresses, headers, data, offsets)
            )
        return pa.concat_tables(outgoing)

    def judge_passages(self, packets: pa.Table) -> pa.Table:
        requests = unpack(packets)
        headers, message_offsets = _deserialize_segments(
            requests["head"], _HEADER_DTYPE
        )
        content = to_binary_array(
            _deserialize_segments(requests["body"], np.uint8)[0],
            lengths_to_offsets(headers["size"]),
        )
        window_counts = headers["windows"].astype(np.int64)
        order = np.argsort(headers["lane"], kind="stable")
        lane_offsets = lengths_to_offsets(np.bincount(headers["lane"]))
        lane_bytes = sum_segments(headers["size"][order], lane_offsets, np.int64)
        block_flags = []
        for lanes in slice_by_weight(lane_bytes, self.sizing.block_bytes):
            indices = order[lane_offsets[lanes.start] : lane_offsets[lanes.stop]]
            owners = headers["owner"][indices]
            copies = headers["copies"][indices]
            block = Passages(
                content.take(indices), window_counts[indices], owners, copies
            )
            block_flags.append(self.search.judge(block, self.search.window))
        starts = np.empty_like(order)
        starts[order] = lengths_to_offsets(window_counts[order])[:-1]
        flags_in_request_order = gather(
            np.concatenate(block_flags), starts, window_counts
        )
        return self._answer(
            requests,
            flags_in_request_order,
            lengths_to_offsets(window_counts)[message_offsets],
        )

    def cut_repeats(self, docs: pa.Table, packets: pa.Table) -> pa.Table:
        shard = self._shard(docs)
        responses = _group_responses_by_topic(packets)
        bundles = enumerate(shard.bundles(responses.get(_ANCHORS_TOPIC, _EMPTY_ARRAY)))
        return shard.without(
            bundle.repeated_starts(responses[i] > 0) for i, bundle in bundles
        )

    def _shard(self, docs: pa.Table) -> Shard:
        return Shard(docs, self.search, self.post.places)

    def _ask(
        self,
        docs: pa.Table,
        topic: int,
        addresses: np.ndarray,
        headers: np.ndarray,
        body: np.ndarray,
        body_offsets: np.ndarray,
    ) -> pa.Table:
        """Send each bucket a request with the headers and body segments for its addresses."""
        offsets = np.append(find_run_starts(addresses >> 32), len(addresses))
        buckets = addresses[offsets[:-1]] >> 32
        requests = {
            "recipient": buckets,
            "sender": np.full_like(buckets, docs["place"][0].as_py()),
            "topic": np.full_like(buckets, topic),
            "head": _serialize_segments(headers, offsets),
            "body": _serialize_segments(body, body_offsets[offsets]),
        }
        return self.post.send(pa.table(requests))

    def _answer(
        self, requests: pa.Table, values: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        responses = {
            "recipient": requests["sender"],
            "sender": requests["recipient"],
            "topic": requests["topic"],
            "head": pa.nulls(len(requests), pa.binary()),
            "body": _serialize_segments(values, offsets),
        }
        return self.post.send(pa.table(responses).sort_by("recipient"))


def _group_responses_by_topic(packets: pa.Table) -> dict[int, np.ndarray]:
    """Return the response values for each topic, in request order."""
    responses = unpack(packets).sort_by(
        [("topic", "ascending"), ("sender", "ascending")]
    )
    values, offsets = _deserialize_segments(responses["body"], np.uint8)
    topics, topic_starts = np.unique(responses["topic"], return_index=True)
    return dict(zip(topics.tolist(), np.split(values, offsets[topic_starts[1:]])))


def _serialize_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize)


def _deserialize_segments(
    segments: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_serialize_segments`` into values and offsets."""
    data, offsets = flatten_to_bytes(segments.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
