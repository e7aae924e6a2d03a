"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from rodante.llm.arrays import bounded_slices, run_offsets
from rodante.operators.sizing import Measured
from rodante.session import new_scratch_path, session_settings, get_scratch_dir
from rodante.settings import get_shuffle_partitions, task_bytes
from rodante.shipping import ship_library
from rodante.sources.tables import replace_table

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use a few dozen times as much memory as the input text.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64


def whole_text(column: str = "text") -> Column:
    """Normalize a text column for all operators: nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of strings or lists into slices of about `limit` bytes or elements, keeping each value intact."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return bounded_slices(lengths.fill_null(0).to_numpy() + _ROW_BYTES, limit)


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    limit: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of its input.

    `func` is broadcast, so any model or cache it holds is loaded once per worker process.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, limit):
                yield broadcast_func.value(values[row_slice]).cast(return_type)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in each filter on its result.
    return arrow_udf(run, from_arrow_type(return_type)).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Ship the library to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: pa.Schema,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply `func` to batches of complete groups, passing the group offsets within each batch.

    Unlike `applyInArrow`, one call handles many small groups. Keys must be non-null integers, and the caller
    must ensure that group sizes are bounded. `num_partitions` defaults to the session's shuffle partition count.
    """
    # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
    partitioned = df.repartition(
        num_partitions or get_shuffle_partitions(df.sparkSession), *keys
    )
    return map_local_groups(partitioned, keys, func, schema)


def map_local_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Like `map_groups`, but without a shuffle. Each group must already be in a single partition."""

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def run(batches: Batches) -> Batches:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            group_starts = get_group_offsets(batch)[:-1]
            pending = [batch[group_starts[-1] :]]
            if group_starts[-1]:
                yield from func(batch[: group_starts[-1]], group_starts)
        for batch in pending:
            yield from func(batch, get_group_offsets(batch))

    return map_batches(df.sortWithinPartitions(*keys), run, schema)


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array([tuple(row) for row in rows], pa.struct(schema))
    )


def write_temp_table(df: DataFrame, name: str) -> Measured:
    """Materialize `df` as Parquet in the shared scratch directory, so it is computed once and survives executor loss."""
    return replace_table(df, new_scratch_path(df.sparkSession, name))


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of large shuffles, and remove the shuffle files to free disk space before the next step."""
    get_scratch_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def checkpoint_by_key(df: DataFrame, key: str, total_bytes: int) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by `key`, so that joins on that key shuffle only the other side.

    The partition count is derived from `total_bytes`, the size of `df`.
    """
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(total_bytes / task_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )
    # A checkpoint loses its partitioning metadata if the plan is adaptive (AQE) or the key is aliased to its own name.
    partitioned = (
        df.withColumnRenamed(key, "_key")
        .repartition(num_partitions, "_key")
        .sortWithinPartitions("_key")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint_and_release_shuffle(partitioned).withColumnRenamed(
            "_key", key
        )
