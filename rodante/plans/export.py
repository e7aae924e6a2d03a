"""Denormalized CSV export of the star schema, for analysts outside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rodante.functions.codes import decode
from rodante.functions.text import ACCENTED_LETTERS, UNACCENTED_LETTERS
from rodante.plans.star import FACT, StoredTables, with_dimension_attributes
from rodante.registry.fields import (
    PROVINCES,
    TECHNOLOGY_FIELDS,
    UNKNOWN_PROVINCE,
    VEHICLE_FIELDS,
)
from rodante.session import session_settings
from rodante.sources.csv_files import read_written_csv, write_csv

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

WIDE_COLUMNS = (
    "categoria",
    *VEHICLE_FIELDS,
    *TECHNOLOGY_FIELDS,
    "categoria_cilindraje",
    "canton",
    "provincia_nombre",
    "fecha",
    "trimestre",
    "avaluo",
)

# Partition directory names are plain ASCII for portability across file systems and archive tools.
PROVINCE_FOLDERS = {
    name: name.translate(
        str.maketrans(ACCENTED_LETTERS + " ", UNACCENTED_LETTERS + "_")
    )
    for name in (*PROVINCES.values(), UNKNOWN_PROVINCE)
}


def flatten(star: StoredTables) -> DataFrame:
    """Denormalize the star schema into one wide row per fact."""
    return with_dimension_attributes(star[FACT].frame, star, WIDE_COLUMNS).select(
        *WIDE_COLUMNS
    )


def export_by_province(star: StoredTables, output_dir: str) -> DataFrame:
    """Create or overwrite the export, partitioned as `provincia=NAME`, and return the data read back from it.

    Rows are not shuffled by province: each task writes its own file to each partition directory,
    so a skewed province is written with the same parallelism as the rest. Concurrent output
    writers also let each task avoid buffering and sorting its rows.
    """
    wide_df = flatten(star)
    export_df = wide_df.withColumn(
        "provincia", decode(col("provincia_nombre"), PROVINCE_FOLDERS)
    )
    with session_settings(
        wide_df.sparkSession, {OPEN_FILES: str(len(PROVINCE_FOLDERS) + 1)}
    ):
        write_csv(export_df, output_dir, folders_by=["provincia"])
    return read_written_csv(
        wide_df.sparkSession, output_dir, wide_df.schema.toNullable().toDDL()
    )
