"""Helpers for building small inputs and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rodante import settings
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.fields import FIELDS, REGISTRATION_SCHEMA

START = datetime(2024, 1, 1, tzinfo=UTC)

# Low thresholds so that a few dozen rows trigger the query plans intended for billions.
TINY_LIMITS_CONF = {
    settings.TASK_ROWS_KEY: "12",
    settings.BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# A synthetic registration record.
DEFAULT_RECORD = {
    "categoria": "100",
    "codigo_vehiculo": "1",
    "tipo_transaccion": "COMPRA",
    "marca": "ALFA",
    "modelo": "UNO 1.6",
    "pais": "ECUADOR",
    "anio_modelo": "2024",
    "clase": "AUTO",
    "sub_clase": "SEDAN",
    "tipo": "LIVIANO",
    "avaluo": "10000",
    "fecha_proceso": "2024-01-15",
    "tipo_servicio": "PAR",
    "cilindraje": "1600",
    "tipo_combustible": "GASOLINA",
    "fecha_compra": "2024-01-10",
    "canton": "17001",
    "color_1": "BLA",
    "color_2": None,
    "tipo_persona": "NATURAL",
}


def at(**elapsed: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return START + timedelta(**elapsed)


def make_registration_rows(overrides: Iterable[Mapping]) -> list[dict]:
    """Build one row per mapping, overriding the default record. Rows are numbered and timestamped a minute apart."""
    return [
        {
            "row_ord": row_number,
            "received_at": at(minutes=row_number),
            **DEFAULT_RECORD,
            **override,
        }
        for row_number, override in enumerate(overrides, start=1)
    ]


def registrations(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    columns = ("row_ord", "received_at", *FIELDS)
    rows = [
        [row[name] for name in columns] for row in make_registration_rows(overrides)
    ]
    return create_local_dataframe(spark, rows, REGISTRATION_SCHEMA)


@contextmanager
def failing_write(path_part: str) -> Iterator[None]:
    """Make Parquet writes fail when the output path contains `path_part`."""
    original_write = DataFrameWriter.parquet

    def write(writer: DataFrameWriter, path: str, *args, **options) -> None:
        if path_part in path:
            raise OSError("a failure made up for the test")
        original_write(writer, path, *args, **options)

    with patch.object(DataFrameWriter, "parquet", write):
        yield


@contextmanager
def written_plans(path_part: str) -> Iterator[list[str]]:
    """Capture the query plans of Parquet writes whose output path contains `path_part`."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write(writer: DataFrameWriter, path: str, *args, **options) -> None:
        if path_part in path:
            plans.append(get_formatted_plan(writer._df))
        original_write(writer, path, *args, **options)

    with patch.object(DataFrameWriter, "parquet", write):
        yield plans


def shuffled_columns(*plans: str) -> set[str]:
    """Return the names of the columns shuffled in the given query plans."""
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput.*", "\n".join(plans)))
        )
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _strip_timezones(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    table = _strip_timezones(table.toArrow() if isinstance(table, DataFrame) else table)
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    is_table = isinstance(expected, DataFrame | pa.Table)
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        to_sorted_rows(expected) if is_table else sorted(expected, key=_sort_key)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB statement."""
    actual_table = _strip_timezones(actual.toArrow())
    expected_table = _strip_timezones(run_sql(statement, data_dir))
    assert actual_table.schema == expected_table.schema, (
        actual_table.schema,
        expected_table.schema,
    )
    assert_rows_equal(actual_table, expected_table)


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance (unoptimized reference implementation)."""
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right, start=1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def reference_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Compute connected components (unoptimized reference implementation)."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def get_formatted_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output without capturing stdout, which would not be thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def checks_in_background(
    request, check: Callable[..., None]
) -> Iterator[Callable[..., None]]:
    """Run `check` concurrently for the requesting module's selected test cases and yield a function to wait for each.

    Small Spark jobs are dominated by planning and scheduling overhead, so they benefit from running concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {frozenset(case.items()): pool.submit(check, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
