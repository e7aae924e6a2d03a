"""Shuffle large numbers of small integer rows as compressed blocks to avoid per-row overhead."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rodante.llm.arrays import as_list, run_offsets, mix64, stable_argsort
from rodante.llm.tasks import Batches, to_record_batch, map_batches, map_local_groups
from rodante.settings import get_shuffle_partitions

BLOCK_SCHEMA = pa.schema(
    {"share": pa.int64(), "size": pa.int64(), "block": pa.binary()}
)

# The target partition ID of each row, and the rows as a 2D array of 64-bit integers.
PartitionedRows = tuple[np.ndarray, np.ndarray]

_MAX_BUFFER_BYTES = 16 << 20
_MAX_PARTITIONS = 512
_MIN_PARTITIONS_PER_CORE = 4


def _compress(buffer: list[PartitionedRows]) -> pa.RecordBatch:
    """Encode one block per partition: a bitmap of the nonzero byte planes, followed by those planes compressed."""
    partition_ids, rows = map(np.concatenate, zip(*buffer))
    order = stable_argsort(partition_ids, rows[:, 0])
    partition_ids = partition_ids.take(order)
    rows = rows.take(order, axis=0)
    offsets = run_offsets(partition_ids)
    deltas = np.diff(rows[:, 0], prepend=0)
    blocks = []
    deltas[offsets[:-1]] = rows[offsets[:-1], 0]
    rows[:, 0] = deltas
    plane_mask = np.array([*map(np.bitwise_or.reduce, rows.T)]).view(np.uint8)
    header = np.packbits(plane_mask).tobytes()
    planes = [*compress(rows.view(np.uint8).T, plane_mask)]
    for start, stop in pairwise(offsets.tolist()):
        payload = np.concatenate(
            [plane[start:stop] for plane in planes] or [plane_mask[:0]]
        )
        blocks.append(
            (
                int(partition_ids[start]),
                stop - start,
                header + pa.compress(payload, "zstd", asbytes=True),
            )
        )
    return to_record_batch(blocks, BLOCK_SCHEMA)


def to_blocks(partitioned_rows: Iterable[PartitionedRows]) -> Batches:
    """Encode rows as blocks for Spark to group by `share`. A low-cardinality first column compresses best."""
    buffer, buffered_bytes = [], 0
    for partition_ids, rows in partitioned_rows:
        buffer.append((partition_ids, rows))
        buffered_bytes += rows.nbytes
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield _compress(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _compress(buffer)


def _decompress_block(block: bytes, num_rows: int, columns: int) -> np.ndarray:
    plane_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(block, np.uint8, columns))
    )
    planes = np.frombuffer(
        pa.decompress(
            block[columns:], num_rows * len(plane_indices), "zstd", asbytes=True
        ),
        np.uint8,
    )
    rows = np.zeros((num_rows, columns), np.int64)
    rows.view(np.uint8).T[plane_indices] = planes.reshape(len(plane_indices), num_rows)
    rows[:, 0] = np.cumsum(rows[:, 0])
    return rows


def from_blocks(
    batch: pa.RecordBatch, offsets: np.ndarray, columns: int
) -> Iterator[np.ndarray]:
    """Yield the decoded rows of each partition, given a batch and offsets from `map_groups`."""
    for start, stop in pairwise(offsets):
        blocks = zip(
            as_list(batch["block"][start:stop]), as_list(batch["size"][start:stop])
        )
        yield np.concatenate(
            [_decompress_block(block, num_rows, columns) for block, num_rows in blocks]
        )


@dataclass(frozen=True)
class Shares:
    """Two-level partitioning: shuffle blocks to `count` partitions, then split each locally into `parts` subpartitions.

    Every task sends blocks to every partition. If both counts scaled with the data, the number of
    blocks would grow quadratically.
    """

    count: int
    parts: int

    @classmethod
    def of(cls, spark: SparkSession, min_subpartitions: int) -> "Shares":
        """Choose enough partitions to use all cores, with at least `min_subpartitions` subpartitions in total."""
        count = max(
            min(min_subpartitions, _MAX_PARTITIONS),
            _MIN_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        return cls(count, max(math.ceil(min_subpartitions / count), 1))

    def map(
        self,
        blocks_df: DataFrame,
        columns: int,
        key: int,
        work: Callable[[Iterator], Batches],
        returns: pa.Schema,
    ) -> DataFrame:
        """Apply `work` to batches of subpartitions. A partition's rows that match on column `key` are colocated."""

        def split_partitions(batches: Batches) -> Iterator[PartitionedRows]:
            for batch in batches:
                for partition_id, num_rows, block in zip(*map(as_list, batch.columns)):
                    rows = _decompress_block(block, num_rows, columns)
                    subpartition_ids = (
                        mix64(rows[:, key].astype(np.uint64)) >> 32
                    ) % self.parts
                    yield partition_id * self.parts + subpartition_ids, rows

        spark = blocks_df.sparkSession
        shuffled_df = blocks_df.repartition(
            min(get_shuffle_partitions(spark), self.count), "share"
        )
        if self.parts > 1:
            shuffled_df = map_batches(
                shuffled_df.sortWithinPartitions("share"),
                lambda batches: to_blocks(split_partitions(batches)),
                BLOCK_SCHEMA,
            )
        return map_local_groups(
            shuffled_df,
            ["share"],
            lambda *group: work(from_blocks(*group, columns)),
            returns,
        )
