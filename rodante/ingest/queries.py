"""Ingest jobs that run on a data directory. Output goes to a new scratch directory unless `target` is set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rodante.ingest import exports
from rodante.ingest.code_lists import CODE_LIST_TABLE, combine_code_lists
from rodante.operators.sizing import create_local_dataframe
from rodante.registry import tables
from rodante.registry.readings import number
from rodante.session import new_scratch_path
from rodante.sources.csv_files import replace_null_tokens
from rodante.sources.tables import (
    WriteMode,
    read_table,
    replace_table,
    table_location,
    write_table,
)


def csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the input files into one raw table, regardless of CSV dialect and column order."""
    delivery = exports.Delivery.of(tables.export_lines(spark, data_dir))
    return exports.load_records(delivery, target or new_scratch_path(spark, "ingest"))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each input file before loading it."""
    return exports.check_headers(tables.export_lines(spark, data_dir))


def csv_bad_line_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine input lines that cannot be loaded, recording the rejection reason."""
    delivery = exports.Delivery.of(tables.export_lines(spark, data_dir))
    return exports.quarantine_bad_lines(
        delivery, target or new_scratch_path(spark, "ingest")
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input file from all its values."""
    return exports.infer_field_types(tables.export_lines(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registrations with tokens such as `NA` and `NULL` replaced by null."""
    return replace_null_tokens(
        tables.registrations(spark, data_dir).drop("received_at")
    )


def code_list_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the code lists from all sheets into one lookup table."""
    location = table_location(
        target or new_scratch_path(spark, "ingest"), CODE_LIST_TABLE
    )
    return replace_table(
        combine_code_lists(tables.read_sheets(spark, data_dir)), location
    ).frame


def table_overwrite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create or replace a warehouse copy of the registrations and return the stored table."""
    location = table_location(
        target or new_scratch_path(spark, "ingest"), "REGISTRATIONS"
    )
    return replace_table(tables.registrations(spark, data_dir), location).frame


def table_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each write mode to a scratch table and report the row count and appraisal total after each write."""
    registrations_df = tables.registrations(spark, data_dir)
    updates_df = tables.read_updates(spark, data_dir)
    location = new_scratch_path(spark, "write-modes")
    replace_table(registrations_df.where(lit(False)), location)
    writes = [
        (WriteMode.IF_EMPTY, updates_df),
        (WriteMode.REPLACE, registrations_df),
        (WriteMode.APPEND, updates_df),
        (WriteMode.IF_EMPTY, updates_df),
    ]
    report = []
    for step_no, (mode, df) in enumerate(writes, start=1):
        accepted = write_table(df, location, mode)
        totals = (
            read_table(spark, location).agg(count("*"), F.sum(number("avaluo"))).first()
        )
        report.append((step_no, mode.value, accepted, *totals))
    schema = "step_no int, write_mode string, accepted boolean, row_count bigint, avaluo_sum double"
    return create_local_dataframe(spark, report, schema)
