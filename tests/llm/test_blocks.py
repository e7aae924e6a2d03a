import numpy as np
import pyarrow as pa

from rodante.llm.arrays import run_offsets
from rodante.llm.blocks import Shares, from_blocks, to_blocks
from rodante.llm.tasks import to_record_batch


def test_seeds_round_trip_through_blocks_in_under_eight_bytes_each():
    rng = np.random.default_rng(0)
    indices = np.arange(200_000)
    rows = np.column_stack(
        [indices // 500, indices % 500, rng.integers(0, 1 << 40, len(indices))]
    )
    rows[:2, 0] = -(2**63), 2**63 - 1
    bucket_ids = rows[:, 2] % 7
    blocks = pa.concat_batches(
        [*to_blocks([(bucket_ids[:9], rows[:9]), (bucket_ids[9:], rows[9:])])]
    ).sort_by("share")
    assert blocks.nbytes < 8 * len(rows)
    decoded = from_blocks(blocks, run_offsets(blocks["share"].to_numpy()), 3)
    assert [sorted(bucket.tolist()) for bucket in decoded] == [
        sorted(rows[bucket_ids == i].tolist()) for i in range(7)
    ]


def test_larger_input_is_subpartitioned_after_shuffle_without_extra_blocks(spark):
    large, larger = (
        Shares.of(spark, min_partitions) for min_partitions in (10_000, 100_000)
    )
    assert large.count == larger.count and larger.count * larger.parts >= 100_000

    rows = np.column_stack([np.arange(6000), np.arange(6000) % 600])
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(to_blocks([(rows[:, 1] % 2, rows)]))
    )
    schema = pa.schema({"keys": pa.list_(pa.int64())})

    def extract_keys(partitions):
        yield to_record_batch([(partition[:, 1],) for partition in partitions], schema)

    partition_keys = [
        row["keys"]
        for row in Shares(2, 5).map(blocks_df, 2, 1, extract_keys, schema).collect()
    ]
    assert len(partition_keys) == 10 and sum(map(len, partition_keys)) == 6000
    assert sorted(key for keys in partition_keys for key in set(keys)) == [*range(600)]


def test_all_zero_rows_round_trip():
    (blocks,) = to_blocks([(np.zeros(3, np.int64), np.zeros((3, 2), np.int64))])
    assert next(from_blocks(blocks, np.array([0, 1]), 2)).tolist() == [[0, 0]] * 3
