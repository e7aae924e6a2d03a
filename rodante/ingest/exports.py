"""Load the registry's CSV exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    substring,
    when,
)

from rodante.errors import require_columns
from rodante.functions.numbers import to_integer, to_number
from rodante.operators.dimension import POSITION
from rodante.operators.rows import cells
from rodante.operators.sizing import Measured, materialize
from rodante.registry import tables
from rodante.registry.fields import EXPORT_LAYOUT, FIELDS, REQUIRED_FIELDS
from rodante.sources import deliveries
from rodante.sources.csv_files import replace_null_tokens
from rodante.sources.ordered_csv import CsvFiles, number_records
from rodante.sources.tables import replace_table, table_location

log = logging.getLogger(__name__)

RAW_TABLE = "RAW_REGISTRATIONS"
QUARANTINE_TABLE = "REJECTED_LINES"
UNUSABLE_FILES_TABLE = "UNUSABLE_FILES"
LOAD_LOG_TABLE = "LOAD_LOG"
LOAD_LOG_SCHEMA = (
    "file_name string, usable boolean, loaded_rows bigint, rejected_lines bigint, blank_lines bigint, "
    "missing_required string"
)

# The types that can be inferred, narrowest first.
_TYPES = ["bigint", "double", "string"]


def read_export(files: CsvFiles) -> DataFrame:
    """Read `row_ord` and the 20 fields from an export of one or more files with the same header.

    Columns are matched by header, in any order. The first of any duplicate columns is used, and
    optional columns may be absent. Raises `MissingColumnsError` if a required column is missing.
    """
    header_fields = [
        EXPORT_LAYOUT.field_by_header.get(header) for header in files.headers
    ]
    require_columns(header_fields, REQUIRED_FIELDS)
    return files.columns(
        POSITION,
        **{
            name: header_fields.index(name) if name in header_fields else None
            for name in FIELDS
        }
    )


def import_export(
    spark: SparkSession, export_path: str, data_dir: str, separator: str = ","
) -> Measured:
    """Create or replace a data directory's `registrations` from a CSV export, so that the jobs can run on it.

    The table holds the 20 raw fields, and `row_ord` numbers the records from 1. Exports have no
    receipt timestamp, so there is no `received_at`, and jobs that require it reject the directory.
    A missing, incomplete or corrupt export fails before anything is written.
    """
    df = replace_null_tokens(
        read_export(CsvFiles(spark, export_path, separator))
    ).withColumnRenamed(POSITION, "place")
    numbered_df = number_records(df, "place", POSITION).select(POSITION, *FIELDS)
    return replace_table(numbered_df, tables.table_path(data_dir, "registrations"))


@dataclass(frozen=True)
class Delivery:
    """The parsed headers and classified lines of a set of delivered files."""

    headers: Measured
    classified: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Delivery":
        headers = materialize(deliveries.parse_file_headers(lines, EXPORT_LAYOUT))
        return cls(headers, deliveries.classify_lines(lines, headers, EXPORT_LAYOUT))

    def records(self) -> DataFrame:
        """Return `line_id`, `file_name` and the 20 raw fields of every valid line."""
        return deliveries.records(self.classified)

    def bad_lines(self) -> DataFrame:
        """Return the lines that cannot be loaded, each with its rejection reason."""
        return deliveries.bad_lines(self.classified)

    def unusable_files(self) -> DataFrame:
        """Return the files whose header is missing a required field."""
        return self.headers.frame.where("NOT usable").select(
            "file_name", "missing_required", "data_lines"
        )

    def load_log(self, loaded_df: DataFrame) -> DataFrame:
        """Count the loaded, rejected and blank lines per file, given the records in `loaded_df`."""
        counts = loaded_df.groupBy("file_name").count()
        loaded_rows = coalesce("count", lit(0))
        return self.headers.frame.join(counts, "file_name", "left").select(
            "file_name",
            "usable",
            loaded_rows.alias("loaded_rows"),
            (col("data_lines") - loaded_rows).alias("rejected_lines"),
            "blank_lines",
            "missing_required",
        )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its CSV dialect, column and line counts, and missing required fields."""
    return deliveries.parse_file_headers(lines, EXPORT_LAYOUT).select(
        "file_name",
        "has_bom",
        "separator",
        "header_cells",
        "unknown_cells",
        "missing_required",
        "usable",
        "data_lines",
    )


def quarantine_bad_lines(delivery: Delivery, warehouse: str) -> DataFrame:
    """Write rejected lines to the quarantine table, so that they do not block the load and can be resubmitted."""
    location = table_location(warehouse, QUARANTINE_TABLE)
    quarantined = replace_table(delivery.bad_lines(), location)
    if quarantined.row_count:
        log.warning(
            "%d lines cannot be loaded; see %s", quarantined.row_count, location
        )
    return quarantined.frame


def load_records(delivery: Delivery, warehouse: str) -> DataFrame:
    """Write the records to the raw table and per-file counts to the load log."""
    loaded_df = replace_table(
        delivery.records(), table_location(warehouse, RAW_TABLE)
    ).frame
    replace_table(
        delivery.load_log(loaded_df), table_location(warehouse, LOAD_LOG_TABLE)
    )
    return loaded_df


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field in each usable file.

    A column with nulls cannot be `bigint`, as in DataFrame libraries without nullable integers.
    `leading_zero_count` counts the codes that would lose leading zeros in a numeric cast.
    """
    delivery = Delivery.of(lines)
    value = col("value")
    # Numbers start with a character that sorts before ":", so most text skips both regex checks.
    type_index = (
        when(value >= ":", _TYPES.index("string"))
        .when(to_integer(value).isNotNull(), _TYPES.index("bigint"))
        .when(value.isNull() | to_number(value).isNotNull(), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )
    field_stats = (
        cells(delivery.records(), FIELDS, keep=["file_name"])
        .groupBy("file_name", "field_name")
        .agg(
            get(lit(_TYPES), F.max(type_index)).alias("inferred_type"),
            count_if(value.isNull()).alias("null_count"),
            count_if(substring(value, 1, 2).between("00", "09")).alias(
                "leading_zero_count"
            ),
        )
    )
    header_fields = (
        delivery.headers.frame.where("usable")
        .select("file_name", explode(map_from_arrays(lit(list(FIELDS)), "positions")))
        .where(col("value") > 0)
        .select("file_name", col("key").alias("field_name"))
    )
    return (
        header_fields.join(field_stats, ["file_name", "field_name"], "left")
        .fillna(0)
        .fillna({"inferred_type": "string"})
    )
