"""Shuffle many small messages between logical partitions as a few compressed rows.

An all-to-all exchange between n partitions produces n squared messages, and on a large corpus each
holds only a few bytes, so messages are batched into packets. Up to a few thousand partitions, a
packet goes directly to its recipient. Beyond that it goes through a relay, which serves sqrt(n)
senders and as many recipients. Either way a task handles about as much data as one partition sends.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from sendledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    find_run_starts,
)

PACKET_SCHEMA = "place int, index binary, head binary, body binary"
_ROUTING_COLUMNS = ("recipient", "sender", "topic")
_PAYLOAD_COLUMNS = ("head", "body")


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages between logical partitions, which are identified by the ``place`` column.

    A message is a row of ``recipient``, ``sender``, ``topic``, and binary ``head`` and ``body``.
    """

    places: int
    direct_up_to: int

    def send(self, messages: pa.Table) -> pa.Table:
        """Batch one sender's messages into packets. Messages must be sorted by recipient."""
        next_hops = messages["recipient"].to_numpy()
        if self.places > self.direct_up_to:
            fanout = math.isqrt(self.places - 1) + 1
            next_hops = (
                messages["sender"].to_numpy() // fanout * fanout + next_hops // fanout
            )
        return _pack(messages, next_hops)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Relay messages if needed, so that each packet's ``place`` is its final recipient."""
        if self.places <= self.direct_up_to:
            return packets
        return self.by_place(packets).applyInArrow(_relay, PACKET_SCHEMA)

    def by_place(self, df: DataFrame) -> GroupedData:
        """Repartition and group rows by ``place``."""
        return self.dealt(df).groupBy("place")

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign ``place`` ids to Spark partitions round-robin, avoiding hash partitioning skew."""
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return df.repartitionById(min(shuffle_partitions, self.places), "place")


def unpack(packets: pa.Table) -> pa.Table:
    """Decompress packets into a table of messages."""

    def decompress_column(name: str) -> bytes:
        return b"".join(
            map(zstandard.ZstdDecompressor().decompress, packets[name].to_pylist())
        )

    index = np.frombuffer(decompress_column("index"), np.int64).reshape(
        -1, len(_ROUTING_COLUMNS + _PAYLOAD_COLUMNS)
    )
    columns = dict(zip(_ROUTING_COLUMNS + _PAYLOAD_COLUMNS, index.T))
    for name in _PAYLOAD_COLUMNS:
        data = np.frombuffer(decompress_column(name), np.uint8)
        columns[name] = to_binary_array(data, lengths_to_offsets(columns[name]))
    return pa.table(columns)


def _relay(packets: pa.Table) -> pa.Table:
    messages = unpack(packets).sort_by("recipient")
    return _pack(messages, messages["recipient"].to_numpy())


def _pack(messages: pa.Table, next_hops: np.ndarray) -> pa.Table:
    compressor = zstandard.ZstdCompressor(level=1)
    bounds = np.append(find_run_starts(next_hops), len(next_hops))

    def compress_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        slices = (data[start:end].tobytes() for start, end in pairwise(offsets))
        return pa.array(map(compressor.compress, slices), pa.binary())

    payloads = {
        name: flatten_to_bytes(messages[name].combine_chunks())
        for name in _PAYLOAD_COLUMNS
    }
    sizes = [np.diff(offsets) for _, offsets in payloads.values()]
    index = np.column_stack(
        [*(messages[name].to_numpy() for name in _ROUTING_COLUMNS), *sizes]
    )
    return pa.table(
        {
            "place": next_hops[bounds[:-1]].astype(np.int32),
            "index": compress_slices(index, bounds),
        }
        | {
            name: compress_slices(data, offsets[bounds])
            for name, (data, offsets) in payloads.items()
        }
    )
