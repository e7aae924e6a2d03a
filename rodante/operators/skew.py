"""Data skew detection: finds hot keys, which have too many rows for a single task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from rodante import settings
from rodante.operators.sizing import create_local_dataframe

# A DataFrame, or a function that samples a given fraction, for data that is cheaper to sample than to compute.
KeySource = DataFrame | Callable[[float], DataFrame]

PIECES = "_pieces"
_KEY_HASH = "_key_hash"

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLE_HITS_AT_LIMIT = 100


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys, each with the number of buckets to split it into.

    The list is capped at one key per shuffle partition, so it can always be broadcast. Any key
    excluded by the cap has fewer rows than an average partition.
    """

    keys: Sequence[str]
    pieces: DataFrame

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the bucket count column `PIECES`, which is null for keys that are not hot."""
        is_hot = xxhash64(*self.keys) == col(_KEY_HASH)
        return df.join(broadcast(self.pieces), is_hot, "left").drop(_KEY_HASH)


def find_hot_keys(
    spark: SparkSession,
    source: KeySource,
    keys: Sequence[str],
    threshold: int | None = None,
) -> HotKeys | None:
    """Find the keys with more rows than both `threshold` and half an average shuffle partition.

    `threshold` defaults to the per-task row limit. Counts are estimated from a sample and only
    affect partitioning, so a bad estimate hurts performance but never changes a result.
    """
    threshold = threshold or settings.get_task_rows(spark)
    num_partitions = settings.get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLE_HITS_AT_LIMIT / threshold)
    observation = Observation()
    sample_df = (
        source.sample(fraction=fraction, seed=0)
        if isinstance(source, DataFrame)
        else source(fraction)
    )
    top_keys = (
        sample_df.select(xxhash64(*keys).alias(_KEY_HASH))
        .observe(observation, F.count("*").alias("rows"))
        .groupBy(_KEY_HASH)
        .count()
        .where(col("count") > fraction * threshold)
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    if not top_keys:
        return None
    cutoff = max(fraction * threshold, observation.get["rows"] / num_partitions / 2)
    splits = [
        (key_hash, math.ceil(2 * count / cutoff))
        for key_hash, count in top_keys
        if count > cutoff
    ]
    return (
        HotKeys(
            keys,
            create_local_dataframe(spark, splits, f"{_KEY_HASH} long, {PIECES} int"),
        )
        if splits
        else None
    )


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate the rows of hot keys with `agg_fn`, so the result can be partitioned by key without skew.

    Other rows pass through: when most keys are unique, aggregating them before a shuffle only wastes task memory.
    """
    hot_keys = find_hot_keys(df.sparkSession, df, keys)
    if hot_keys is None:
        return df
    marked_df = hot_keys.mark(df)
    is_hot = col(PIECES).isNotNull()
    return (
        marked_df.where(~is_hot)
        .drop(PIECES)
        .unionByName(agg_fn(marked_df.where(is_hot).drop(PIECES)))
    )
