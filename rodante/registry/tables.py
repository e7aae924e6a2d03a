"""Readers for the registry's deliveries, stored in a data directory as `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from rodante.errors import MissingColumnsError
from rodante.sources.tables import read_table

DELIVERIES = ("registrations", "registration_updates")
SHEETS = (
    "brand_sheet",
    "canton_fuel_sheet",
    "subclass_service_sheet",
    "transaction_sheet",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def require_received_at(df: DataFrame) -> DataFrame:
    """A delivery for a job that goes by the time of receipt."""
    if "received_at" not in df.columns:
        reason = "this job goes by the time of receipt, which a table imported from a CSV export does not have"
        raise MissingColumnsError(["received_at"], reason)
    return df


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annual export (the first delivery)."""
    return read(spark, data_dir, "registrations")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrections and late-arriving records (the second delivery)."""
    return read(spark, data_dir, "registration_updates")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the delivered CSV files."""
    return read(spark, data_dir, "export_lines")


def read_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the code list worksheets, keyed by sheet name."""
    return {name: read(spark, data_dir, name) for name in SHEETS}
