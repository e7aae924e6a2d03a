"""Read and write Parquet and catalog tables. Writes can replace, append, or load only if empty."""

import logging
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rodante.operators.sizing import Measured, measure_on_write
from rodante.sources.files import Location

log = logging.getLogger(__name__)

# A location with this prefix refers to a catalog table instead of a Parquet directory.
CATALOG_PREFIX = "table:"

_TABLE_NOT_FOUND_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)


class WriteMode(StrEnum):
    REPLACE = "replace"
    APPEND = "append"
    IF_EMPTY = "if_empty"


def table_location(warehouse: str, name: str) -> str:
    """Return a table's location in a warehouse directory, or in a catalog schema given as `table:schema`."""
    return (
        f"{warehouse}.{name}"
        if warehouse.startswith(CATALOG_PREFIX)
        else f"{warehouse}/{name}"
    )


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table or a Parquet directory."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def _read_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    try:
        return read_table(spark, location)
    except AnalysisException as error:
        if error.getCondition() not in _TABLE_NOT_FOUND_ERRORS:
            raise
        return None


def _write(rows: DataFrame, location: str, save_mode: str) -> Measured:
    spark = rows.sparkSession

    def write_and_read_back(observed_df: DataFrame) -> DataFrame:
        if location.startswith(CATALOG_PREFIX):
            observed_df.write.saveAsTable(
                location.removeprefix(CATALOG_PREFIX), mode=save_mode
            )
            return read_table(spark, location)
        Location(spark, location).require_replaceable()
        observed_df.write.parquet(location, mode=save_mode)
        return spark.read.schema(rows.schema).parquet(location)

    written = measure_on_write(rows, write_and_read_back)
    log.info("wrote %d rows to %s", written.row_count, location)
    return written


def replace_table(rows: DataFrame, location: str) -> Measured:
    """Create or replace a table with the schema of `rows`, log its row count and return the stored table."""
    return _write(rows, location, "overwrite")


def write_table(
    rows: DataFrame, location: str, mode: WriteMode | str = WriteMode.REPLACE
) -> bool:
    """Write a table in the given mode. Return False if the write was skipped.

    `if_empty` skips the write if the table already has rows. `append` raises ValueError if the
    schema does not match the existing table's.
    """
    mode = WriteMode(mode)
    existing_df = (
        None
        if mode is WriteMode.REPLACE
        else _read_if_exists(rows.sparkSession, location)
    )
    if existing_df is not None and mode is WriteMode.APPEND:
        if dict(existing_df.dtypes) != dict(rows.dtypes):
            raise ValueError(
                f"cannot append {rows.dtypes} to {location}, which holds {existing_df.dtypes}"
            )
        _write(rows.select(*existing_df.columns), location, "append")
    elif existing_df is None or existing_df.isEmpty():
        replace_table(rows, location)
    else:
        log.warning("%s already holds rows, so nothing was written", location)
        return False
    return True
