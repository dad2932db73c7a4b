"""Shuffle large numbers of narrow integer rows as compressed packets.

Spark uses about 20 bytes to shuffle a row of three integers. Sorted and packed in a columnar
layout, the same row takes 4. Within tasks, rows are represented as a list of column arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SCHEMA = "shard long, packet binary"

Columns = Sequence[np.ndarray]
ShardHandler = Callable[[int, Iterator[Columns]], Iterable[pa.RecordBatch]]

# With more shards than this, a task's packets would be too small to be worth packing.
FAN_OUT = 4096

# Rows a task may buffer before forwarding them or merging them into the running totals.
_MAX_BUFFERED_ROWS = 2**21


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to ``shards`` shards. Above ``FAN_OUT``, adjacent shards share a relay.

    The column at index ``coded`` is dictionary-encoded, which suits wide, low-cardinality values.
    """

    shards: int
    coded: int | None = None

    def dealt(self, shards: np.ndarray, columns: Columns) -> pa.RecordBatch:
        """Partition rows into packets by destination shard. Runs inside a task."""
        if self._span == 1:
            return self._packed(shards, columns)
        return self._packed(shards // self._span, [*columns, shards % self._span])

    def gather(
        self,
        packets: DataFrame,
        handler: ShardHandler,
        schema: str = SCHEMA,
        whole: bool = True,
    ) -> DataFrame:
        """Stream each shard's rows through ``handler``.

        If ``whole`` is false, skewed shards may be split across tasks.
        """
        if self._span > 1:
            packets = _map_shards(packets, self._relay, SCHEMA, whole=False)
        return _map_shards(packets, handler, schema, whole)

    @property
    def _span(self) -> int:
        return 1 if self.shards <= FAN_OUT else isqrt(self.shards)

    def _relay(
        self, relay_id: int, packets: Iterator[Columns]
    ) -> Iterator[pa.RecordBatch]:
        for *columns, shard_offsets in rebatch(packets, _MAX_BUFFERED_ROWS):
            yield self._packed(relay_id * self._span + shard_offsets, columns)

    def _packed(self, shards: np.ndarray, columns: Columns) -> pa.RecordBatch:
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max())), kind="stable"
        )
        starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
        indices_by_shard = np.split(order, starts[1:])
        packets = [
            pack([column[indices] for column in columns], self.coded)
            for indices in indices_by_shard
        ]
        return pa.record_batch({"shard": shards[order[starts]], "packet": packets})


def sum_by_key(columns: Columns, keys: int) -> Columns:
    """Group by the first ``keys`` columns and sum the rest. The result is sorted by key."""
    codes, uniques = zip(
        *(pd.factorize(column, sort=True) for column in columns[:keys])
    )
    group_ids = np.ravel_multi_index(codes, [len(values) for values in uniques])
    del codes
    order = np.argsort(group_ids)
    starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
    sums = [np.add.reduceat(column[order], starts) for column in columns[keys:]]
    return [*(column[order[starts]] for column in columns[:keys]), *sums]


def sum_stream_by_key(packets: Iterable[Columns], keys: int) -> Columns:
    """Apply ``sum_by_key`` to a stream. Memory scales with distinct keys, not stream length."""
    buffer, buffered_rows = [], 0
    for packet in packets:
        if buffered_rows > max(_MAX_BUFFERED_ROWS, len(buffer[0][0]) if buffer else 0):
            buffer = [sum_by_key(_drain_packets(buffer), keys)]
            buffered_rows = 0
        buffer.append(packet)
        buffered_rows += len(packet[0])
    return sum_by_key(_drain_packets(buffer), keys)


def rebatch(packets: Iterable[Columns], rows: int) -> Iterator[Columns]:
    """Merge packets, in order, into batches of at least ``rows`` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for packet in packets:
        if buffered_rows >= rows:
            yield _drain_packets(buffer)
            buffered_rows = 0
        buffer.append(packet)
        buffered_rows += len(packet[0])
    yield _drain_packets(buffer)


def pack(columns: Columns, dict_col_index: int | None = None) -> bytes:
    """Serialise columns: delta-encode the first, then byte-shuffle and compress all values."""
    encoded = [np.diff(columns[0], prepend=0), *columns[1:]]
    dictionary = columns[0][:0]
    if dict_col_index is not None:
        encoded[dict_col_index], dictionary = pd.factorize(
            encoded[dict_col_index], sort=True
        )
    header = [len(columns), len(columns[0]), dict_col_index or 0]
    values = np.concatenate([header, *encoded, dictionary], dtype=np.int64)
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.copy(), 1)


def unpack(packet: bytes) -> Columns:
    """Deserialise a packet created by ``pack`` into its original columns."""
    planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(8, -1)
    (num_cols, num_rows, dict_col_index), values = np.split(
        np.stack(planes, axis=1).view(np.int64).ravel(), [3]
    )
    columns = values[: num_cols * num_rows].reshape(num_cols, num_rows)
    dictionary = values[num_cols * num_rows :]
    if len(dictionary):
        columns[dict_col_index] = dictionary[columns[dict_col_index]]
    np.cumsum(columns[0], out=columns[0])
    return list(columns)


def _map_shards(
    packets: DataFrame, handler: ShardHandler, schema: str, whole: bool
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["packet"])
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield from handler(
                shard, (unpack(packet.as_buffer()) for _, packet in shard_rows)
            )

    partitioned_df = (
        packets.repartition("shard") if whole else packets.hint("rebalance", "shard")
    )
    return partitioned_df.sortWithinPartitions("shard").mapInArrow(
        process_partition, schema
    )


def _drain_packets(packets: list[Columns]) -> Columns:
    """Concatenate the packets and clear the input list to free their memory."""
    columns = [np.concatenate(chunks) for chunks in zip(*packets)]
    packets.clear()
    return columns
