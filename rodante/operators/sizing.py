"""DataFrame size statistics, which drive every decision to broadcast or run in a single task."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rodante import settings
from rodante.session import get_scratch_dir

_BYTES_PER_CELL = 8
_ROWS = "_rows"


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its exact row count and the uncompressed size in bytes of each variable-width column."""

    frame: DataFrame
    row_count: int
    column_bytes: Mapping[str, int]

    @property
    def total_bytes(self) -> int:
        return _BYTES_PER_CELL * (len(self.frame.columns) + 1) * self.row_count + sum(
            self.column_bytes.values()
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.total_bytes <= settings.broadcast_bytes(self.frame.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.row_count <= settings.get_task_rows(self.frame.sparkSession)

    def select(self, *names: str, **aliases: str) -> "Measured":
        """Select columns, preserving their size statistics. Pass `new_name="old_name"` to rename a column."""
        source_cols = {**{name: name for name in names}, **aliases}
        df = self.frame.selectExpr(
            *[f"`{source}` AS `{name}`" for name, source in source_cols.items()]
        )
        column_bytes = {
            name: self.column_bytes.get(source, 0)
            for name, source in source_cols.items()
        }
        return Measured(df, self.row_count, column_bytes)


def _size_metrics(df: DataFrame) -> list[Column]:
    metrics = [f"count(*) AS {_ROWS}"]
    for field in df.schema:
        name = f"`{field.name}`"
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            metrics.append(f"sum(octet_length(CAST({name} AS string))) AS {name}")
        elif isinstance(field.dataType, StringType | BinaryType):
            metrics.append(f"sum(octet_length({name})) AS {name}")
    return [expr(metric) for metric in metrics]


def _measured_from_metrics(
    df: DataFrame, metrics: Mapping[str, int | None]
) -> Measured:
    return Measured(
        df,
        metrics[_ROWS],
        {name: size or 0 for name, size in metrics.items() if name != _ROWS},
    )


def measure(df: DataFrame) -> Measured:
    """Compute size statistics for a stored table in one scan."""
    return _measured_from_metrics(df, df.agg(*_size_metrics(df)).first().asDict())


def measure_on_write(
    df: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> Measured:
    """Collect size statistics during a write, without an extra scan. `write_fn` must return the written data."""
    observation = Observation()
    written_df = write_fn(df.observe(observation, *_size_metrics(df)))
    return _measured_from_metrics(written_df, observation.get)


def materialize(df: DataFrame | Measured) -> Measured:
    """Compute `df` once into a reliable checkpoint, which survives executor loss."""
    if isinstance(df, Measured):
        return df
    get_scratch_dir(df.sparkSession)
    return measure_on_write(df, lambda observed_df: observed_df.checkpoint())


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], total_bytes: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `total_bytes` to keep task size bounded."""
    spark = df.sparkSession
    num_tasks = math.ceil(total_bytes / settings.task_bytes(spark))
    return (
        df
        if num_tasks <= 1
        else df.repartition(
            max(num_tasks, spark.sparkContext.defaultParallelism), *keys
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report, without using Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
