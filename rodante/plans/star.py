"""Table definitions and load logic for the vehicle registration star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rodante.errors import require_columns
from rodante.functions.dates import calendar_attributes
from rodante.operators.dimension import POSITION, Dimension
from rodante.operators.lookup import bounded_join
from rodante.operators.sizing import Measured, measure
from rodante.operators.skew import KeySource
from rodante.registry import readings
from rodante.registry.fields import REQUIRED_FIELDS, TECHNOLOGY_FIELDS, VEHICLE_FIELDS
from rodante.registry.readings import (
    province,
    province_code,
    size_band,
    parse_fields,
    parse_first_occurrences,
)
from rodante.session import map_concurrently
from rodante.sources.files import repartition_if_needed
from rodante.sources.tables import read_table, replace_table, table_location

STAGING = "STAGING"
FACT = "FACT_MATRICULACIONES"

VEHICULO = Dimension("DIM_VEHICULO", "vehiculo_key", VEHICLE_FIELDS)
TECNOLOGIA = Dimension(
    "DIM_TECNOLOGIA",
    "tecnologia_key",
    TECHNOLOGY_FIELDS,
    describe=lambda: [size_band().alias("categoria_cilindraje")],
)
UBICACION = Dimension(
    "DIM_UBICACION",
    "ubicacion_key",
    ("canton",),
    describe=lambda: [
        province_code(col("canton")).alias("provincia_codigo"),
        province().alias("provincia_nombre"),
    ],
)
TIEMPO = Dimension(
    "DIM_TIEMPO",
    "tiempo_key",
    ("fecha",),
    describe=lambda: calendar_attributes(col("fecha")),
    has_null_member=False,
)

RAW_VEHICULO = replace(VEHICULO, looked_up_by={"pais": "pais_raw"})
RAW_UBICACION = replace(
    UBICACION, told_apart_by=("canton_raw",), looked_up_by={"canton": "canton_raw"}
)

KEYS = (VEHICULO.key, TECNOLOGIA.key, UBICACION.key, TIEMPO.key)
FACT_COLUMNS = ("categoria", *KEYS, "avaluo", "cilindraje")
STAGED_COLUMNS = (
    POSITION,
    "categoria",
    *VEHICLE_FIELDS,
    "tipo_combustible",
    "canton",
    "pais_raw",
    "canton_raw",
    "avaluo",
    "cilindraje",
)
TABLES = (VEHICULO.name, TECNOLOGIA.name, UBICACION.name, TIEMPO.name, FACT)

StoredTables = Mapping[str, Measured]


class Mode(StrEnum):
    """How source rows are matched to dimension members.

    `RAW` preserves the warehouse's existing figures. Lookups use the raw country and canton as
    join keys, and each whitespace-padded variant of a canton is a separate member. As a result,
    rows with an unnormalized country or a padded canton are dropped, and the remaining rows of
    a canton with padded variants fan out to one fact row per variant.

    `CONFORMED` normalizes both sides of the join: each row with a valid date yields exactly one fact row.
    """

    RAW = "raw"
    CONFORMED = "conformed"

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        if self is Mode.RAW:
            return RAW_VEHICULO, TECNOLOGIA, RAW_UBICACION, TIEMPO
        return VEHICULO, TECNOLOGIA, UBICACION, TIEMPO


def stage(source_df: DataFrame, day_first: bool = False) -> DataFrame:
    """Clean and cast the source columns required by the dimension and fact tables."""
    require_columns(source_df.columns, [POSITION, *REQUIRED_FIELDS])
    parsed_date = (readings.day_first if day_first else readings.month_first)(
        "fecha_proceso"
    )
    return parse_fields(
        repartition_if_needed(source_df, POSITION), *STAGED_COLUMNS, fecha=parsed_date
    )


def resolve_keys(
    staged_df: DataFrame,
    dimensions: Sequence[Dimension],
    dim_tables: StoredTables,
    how: str = "left",
    key_source: KeySource | None = None,
) -> DataFrame:
    """Join the staged rows to each dimension table to look up their surrogate keys.

    Dimensions are joined smallest first. By the time a large one requires a shuffle, the earlier
    joins have replaced string columns with keys and, for inner joins, dropped unmatched rows.
    """
    resolved_df = staged_df
    key_source = staged_df if key_source is None else key_source
    for dimension in sorted(
        dimensions, key=lambda dim: dim_tables[dim.name].total_bytes
    ):
        resolved_df = dimension.resolve(
            resolved_df, dim_tables[dimension.name], how, key_source
        )
    return resolved_df


def resolve_source_keys(
    source_df: DataFrame,
    dimensions: Sequence[Dimension],
    dim_tables: StoredTables,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Return the requested surrogate keys and parsed columns, reading and parsing only the required fields."""
    required_columns = [
        *columns,
        *(name for dimension in dimensions for name in dimension.lookup_columns),
    ]
    field_names = [name for name in dict.fromkeys(required_columns) if name not in KEYS]

    def sample_source(fraction: float) -> DataFrame:
        return parse_fields(source_df.sample(fraction=fraction, seed=0), *field_names)

    staged_df = parse_fields(repartition_if_needed(source_df, POSITION), *field_names)
    return resolve_keys(staged_df, dimensions, dim_tables, how, sample_source).select(
        *columns
    )


def build_fact(
    staged_df: DataFrame, dim_tables: StoredTables, mode: Mode = Mode.RAW
) -> DataFrame:
    """Build one fact row per staged row and combination of matching members. Drop rows that fail any lookup."""
    return resolve_keys(staged_df, mode.dimensions, dim_tables, "inner").select(
        *FACT_COLUMNS
    )


def with_dimension_attributes(
    fact_df: DataFrame, star_tables: StoredTables, attributes: Sequence[str]
) -> DataFrame:
    """Join the requested dimension attributes onto the fact rows."""
    enriched_df = fact_df
    fact_bytes = star_tables[FACT].total_bytes if FACT in star_tables else 0
    for dimension in Mode.CONFORMED.dimensions:
        dim_table = star_tables[dimension.name]
        columns_to_add = [
            name
            for name in dim_table.frame.columns
            if name in attributes and name not in fact_df.columns
        ]
        if columns_to_add:
            lookup_table = dim_table.select(dimension.key, *columns_to_add)
            enriched_df = bounded_join(
                enriched_df, lookup_table, dimension.key, fact_bytes, keys_from=fact_df
            )
    return enriched_df


def load_dimension(
    source_df: DataFrame, dimension: Dimension, warehouse: str
) -> Measured:
    """Create or replace a dimension table, reading only the source columns that it needs."""
    dim_df = dimension.build(parse_first_occurrences(source_df, *dimension.identity))
    return replace_table(dim_df, table_location(warehouse, dimension.name))


def load_dimensions(
    source_df: DataFrame, warehouse: str, mode: Mode = Mode.RAW
) -> StoredTables:
    """Create or replace the four dimension tables concurrently."""
    dimensions = mode.dimensions
    dim_tables = map_concurrently(
        source_df.sparkSession,
        lambda dim: load_dimension(source_df, dim, warehouse),
        dimensions,
    )
    return {dimension.name: table for dimension, table in zip(dimensions, dim_tables)}


def load_fact(
    source_df: DataFrame,
    warehouse: str,
    dim_tables: StoredTables,
    mode: Mode = Mode.RAW,
) -> Measured:
    """Create or replace the fact table, looking up its keys in the stored dimensions."""
    fact_df = resolve_source_keys(
        source_df, mode.dimensions, dim_tables, FACT_COLUMNS, "inner"
    )
    return replace_table(fact_df, table_location(warehouse, FACT))


def load_star(
    source_df: DataFrame, warehouse: str, mode: Mode = Mode.RAW
) -> StoredTables:
    """Create or replace all five tables in place. Use `refresh_star` if there may be concurrent readers."""
    dim_tables = load_dimensions(source_df, warehouse, mode)
    return {**dim_tables, FACT: load_fact(source_df, warehouse, dim_tables, mode)}


def read_dimensions(spark: SparkSession, warehouse: str) -> StoredTables:
    """Read the dimension tables previously written by `load_dimensions`."""
    table_names = [dimension.name for dimension in Mode.CONFORMED.dimensions]
    dim_tables = map_concurrently(
        spark,
        lambda name: measure(read_table(spark, table_location(warehouse, name))),
        table_names,
    )
    return dict(zip(table_names, dim_tables))
