"""Individual steps of the star schema load, each run on all registrations in a data directory.

Each step returns its input columns alongside its output, so an unexpected warehouse value can be
traced back to the step that produced it.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from rodante.functions import dates, numbers
from rodante.functions.codes import decode
from rodante.operators.dimension import POSITION, Dimension, assign_surrogate_keys
from rodante.operators.rows import union_all
from rodante.plans import star
from rodante.registry import tables
from rodante.registry.fields import PROVINCES, REQUIRED_FIELDS
from rodante.registry.readings import (
    number,
    province_code,
    raw,
    size_band,
    stripped,
    parse_fields,
    parse_first_occurrences,
)
from rodante.session import new_scratch_path

_CLEANED_FIELDS = ("marca", "modelo", "pais", "tipo_combustible")


def _select_typed_columns(
    spark: SparkSession, data_dir: str, *field_names: str, **extra_columns: Column
) -> DataFrame:
    return parse_fields(
        tables.registrations(spark, data_dir), POSITION, *field_names, **extra_columns
    )


def _build_dimension_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return dimension.members(
        parse_first_occurrences(
            tables.registrations(spark, data_dir), *dimension.identity
        )
    )


def _lookup_dimension_key(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    source_df = tables.registrations(spark, data_dir)
    dim_table = star.load_dimension(
        source_df, dimension, new_scratch_path(spark, "warehouse")
    )
    resolved_df = dimension.resolve(
        parse_fields(source_df, POSITION, *dimension.lookup_columns), dim_table
    )
    return resolved_df.select(POSITION, *dimension.lookup_columns, dimension.key)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw source columns required by the star schema."""
    return tables.registrations(spark, data_dir).select(POSITION, *REQUIRED_FIELDS)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's province and size band, keeping the input columns."""
    typed_df = _select_typed_columns(
        spark, data_dir, "canton", "provincia_nombre", "cilindraje"
    )
    return typed_df.withColumn("categoria_cilindraje", size_band())


def str_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase brand, model, country and fuel, preserving accents and whitespace."""
    return _select_typed_columns(
        spark, data_dir, **{name: upper(raw(name)) for name in _CLEANED_FIELDS}
    )


def str_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from brand, model, country, fuel and canton, preserving case."""
    return _select_typed_columns(
        spark,
        data_dir,
        **{name: stripped(name) for name in (*_CLEANED_FIELDS, "canton")},
    )


def str_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the province code prefix from each canton code."""
    return _select_typed_columns(spark, data_dir, "canton").withColumn(
        "provincia_codigo", province_code(col("canton"))
    )


def map_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each province code to its name, or to null if the code is unknown."""
    province_name = decode(col("provincia_codigo"), PROVINCES)
    return str_prefix(spark, data_dir).withColumn("provincia_nombre", province_name)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each canton's province, filling missing values with a default label."""
    return _select_typed_columns(spark, data_dir, "canton", "provincia_nombre")


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse appraisal and displacement as numbers; unparseable values become null."""
    raw_columns = {"avaluo_text": col("avaluo"), "cilindraje_text": col("cilindraje")}
    return _select_typed_columns(spark, data_dir, "avaluo", "cilindraje", **raw_columns)


def is_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows whose appraisal or displacement is missing after parsing."""
    flags = {
        f"{name}_missing": numbers.is_missing(number(name))
        for name in ("avaluo", "cilindraje")
    }
    return _select_typed_columns(spark, data_dir, **flags)


def bucket_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket engine displacement into size bands."""
    return _select_typed_columns(spark, data_dir, "cilindraje").withColumn(
        "categoria_cilindraje", size_band()
    )


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registration date as a timestamp; unparseable values become null."""
    return _select_typed_columns(
        spark,
        data_dir,
        "fecha_proceso",
        processed_at=dates.parse_datetime(col("fecha_proceso")),
    )


def to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registration date, discarding the time component."""
    return _select_typed_columns(spark, data_dir, "fecha_proceso", "fecha")


def filter_null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose registration date is missing or unparseable."""
    return _select_typed_columns(spark, data_dir, "fecha").where(
        col("fecha").isNotNull()
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each registration date into year, month and day."""
    return _select_typed_columns(spark, data_dir, "fecha").select(
        "*", *dates.date_parts(col("fecha"))
    )


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each registration date with its quarter."""
    return _select_typed_columns(spark, data_dir, "fecha").withColumn(
        "trimestre", dates.quarter_label(col("fecha"))
    )


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day-of-week name for each registration date."""
    return _select_typed_columns(spark, data_dir, "fecha").withColumn(
        "dia_semana", dates.day_name(col("fecha"))
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the registrations dated on a Saturday or Sunday."""
    return _select_typed_columns(spark, data_dir, "fecha").withColumn(
        "es_fin_semana", dates.is_weekend(col("fecha"))
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vehicles after cleaning, keeping the first source position of each."""
    return _build_dimension_members(spark, data_dir, star.VEHICULO)


def distinct_raw_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate canton codes before trimming, keeping the first source position of each."""
    return _build_dimension_members(spark, data_dir, star.RAW_UBICACION)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate registration dates, keeping the first source position of each."""
    return _build_dimension_members(spark, data_dir, star.TIEMPO)


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes for each distinct registration date."""
    return distinct_dates(spark, data_dir).select(
        "fecha", *dates.calendar_attributes(col("fecha"))
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys 1..N to distinct vehicles by first source position, keeping the position column."""
    return assign_surrogate_keys(distinct_rows(spark, data_dir), star.VEHICULO.key)


def reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technology dimension in table column order: surrogate key, natural key, derived attributes."""
    return star.TECNOLOGIA.keyed(
        _build_dimension_members(spark, data_dir, star.TECNOLOGIA)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimensions, read them back, and union them into one DataFrame with all their attributes."""
    warehouse = new_scratch_path(spark, "warehouse")
    star.load_dimensions(tables.registrations(spark, data_dir), warehouse)
    dim_tables = star.read_dimensions(spark, warehouse)
    return union_all(
        dim_tables[dimension.name]
        .frame.withColumnRenamed(dimension.key, "member_key")
        .select(lit(dimension.name).alias("table_name"), "*")
        for dimension in star.Mode.RAW.dimensions
    )


def lookup_vehicle_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's vehicle key; rows with an unnormalized country get a null key."""
    return _lookup_dimension_key(spark, data_dir, star.RAW_VEHICULO)


def lookup_technology_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's technology key using a null-safe join."""
    return _lookup_dimension_key(spark, data_dir, star.TECNOLOGIA)


def lookup_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's location key; a row may match zero, one or several dimension members."""
    return _lookup_dimension_key(spark, data_dir, star.RAW_UBICACION)


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's date key; rows with a null date get a null key."""
    return _lookup_dimension_key(spark, data_dir, star.TIEMPO)


def filter_unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four lookups and return the source position and keys of rows that matched every dimension."""
    source_df = tables.registrations(spark, data_dir)
    dim_tables = star.load_dimensions(source_df, new_scratch_path(spark, "warehouse"))
    resolved_df = star.resolve_keys(
        star.stage(source_df), star.Mode.RAW.dimensions, dim_tables
    )
    has_all_keys = reduce(and_, [col(key).isNotNull() for key in star.KEYS])
    return resolved_df.where(has_all_keys).select(POSITION, *star.KEYS)
