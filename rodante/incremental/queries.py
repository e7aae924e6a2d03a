"""Incremental jobs that run on the two deliveries in a data directory.

Each delivery is loaded into a `target` once, regardless of its source directory, so a job can be rerun
whenever `registration_updates` changes. Without a `target`, jobs write to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rodante.incremental import history
from rodante.incremental.by_date import RegistrationsByDate
from rodante.incremental.current_records import CurrentRecords
from rodante.incremental.fleet import SNAPSHOT_TABLE, build_month_end_snapshot
from rodante.incremental.growing_star import IncrementalStar
from rodante.incremental.summary import BrandProvinceSummary
from rodante.operators.dimension import POSITION
from rodante.plans.star import FACT, VEHICULO
from rodante.registry import tables
from rodante.registry.readings import reading
from rodante.session import map_concurrently, new_scratch_path
from rodante.sources.files import digest, list_files
from rodante.sources.ledger import DeliveredFiles
from rodante.sources.tables import replace_table, table_location


def _read_deliveries(
    spark: SparkSession, data_dir: str, timed: bool = True
) -> list[tuple[DataFrame, DeliveredFiles]]:
    def read_delivery(name: str) -> tuple[DataFrame, DeliveredFiles]:
        df = tables.read(spark, data_dir, name)
        listing = list_files(spark, tables.table_path(data_dir, name))
        return tables.require_received_at(df) if timed else df, DeliveredFiles(
            name, digest(listing)
        )

    return map_concurrently(spark, read_delivery, tables.DELIVERIES)


def _read_timestamped_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        tables.require_received_at(tables.read(spark, data_dir, name))
        for name in tables.DELIVERIES
    ]


def _resolve_warehouse_path(spark: SparkSession, target: str | None) -> str:
    return target or new_scratch_path(spark, "incremental")


def dim_vehiculo_stable_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the vehicle dimension incrementally, keeping surrogate keys stable across deliveries."""
    star, (first, second) = IncrementalStar(
        spark, _resolve_warehouse_path(spark, target)
    ), _read_deliveries(spark, data_dir, timed=False)
    star.add_members(VEHICULO, *first)
    return star.add_members(VEHICULO, *second)


def fact_incremental_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each delivery's dimension members and facts to the star schema, and return the fact table."""
    star = IncrementalStar(spark, _resolve_warehouse_path(spark, target))
    for delivery in _read_deliveries(spark, data_dir, timed=False):
        star.add(*delivery)
    return star.tables()[FACT].frame


def registration_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert corrections into the current records, and label each record as inserted, updated or kept."""
    records = CurrentRecords(spark, _resolve_warehouse_path(spark, target))
    _, update_delivery = [
        records.merge(*delivery).delivery
        for delivery in _read_deliveries(spark, data_dir)
    ]
    outcome = (
        when(col("first_delivery") == update_delivery, "inserted")
        .when(col("delivery") == update_delivery, "updated")
        .otherwise("kept")
    )
    value_columns = map(reading, ["categoria", "canton", "avaluo"])
    return records.read().select(
        "record_code",
        "delivery",
        POSITION,
        "received_at",
        *value_columns,
        outcome.alias("outcome")
    )


def summary_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update totals by brand and province as corrections replace earlier versions."""
    summary = BrandProvinceSummary(spark, _resolve_warehouse_path(spark, target))
    for delivery in _read_deliveries(spark, data_dir):
        summary.apply(*delivery)
    return summary.read()


def late_date_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store registrations by date, apply the corrections, and report the effect on each date."""
    table, (base, corrections) = RegistrationsByDate(
        spark, _resolve_warehouse_path(spark, target)
    ), _read_deliveries(spark, data_dir)
    table.load(*base)
    return table.report(table.apply(*corrections))


def registration_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each record's canton, service type and owner type."""
    versions = history.build_scd2_history(_read_timestamped_deliveries(spark, data_dir))
    return replace_table(
        versions,
        table_location(_resolve_warehouse_path(spark, target), history.HISTORY_TABLE),
    ).frame


def fleet_month_end_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write month-end fleet size and value per province and fuel type, with counts of new and moved records."""
    snapshot = build_month_end_snapshot(_read_timestamped_deliveries(spark, data_dir))
    return replace_table(
        snapshot, table_location(_resolve_warehouse_path(spark, target), SNAPSHOT_TABLE)
    ).frame


def update_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the second delivery makes to records in the first."""
    return history.find_changed_fields(*_read_timestamped_deliveries(spark, data_dir))
