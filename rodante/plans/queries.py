"""Star schema jobs that run on a data directory. Output goes to a new scratch directory if `target` is omitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rodante.ingest.code_lists import read_brand_list
from rodante.operators.dimension import POSITION, Dimension
from rodante.operators.sizing import materialize, create_local_dataframe
from rodante.plans import extensions, star
from rodante.plans.export import export_by_province
from rodante.plans.refresh import (
    Source,
    read_published_star,
    refresh_from_delivery,
    refresh_star,
)
from rodante.plans.star import FACT, Mode
from rodante.registry import tables
from rodante.registry.fields import VEHICLE_FIELDS
from rodante.registry.readings import parse_first_occurrences
from rodante.session import new_scratch_path
from rodante.sources.tables import replace_table, table_location


def _resolve_warehouse(spark: SparkSession, target: str | None) -> str:
    return target or new_scratch_path(spark, "warehouse")


def _store(df: DataFrame, target: str | None, table_name: str) -> DataFrame:
    return replace_table(
        df, table_location(_resolve_warehouse(df.sparkSession, target), table_name)
    ).frame


def _load(
    spark: SparkSession, data_dir: str, target: str | None, dimension: Dimension
) -> DataFrame:
    source_df = tables.registrations(spark, data_dir)
    return star.load_dimension(
        source_df, dimension, _resolve_warehouse(spark, target)
    ).frame


def _parquet_source(spark: SparkSession, data_dir: str, *table_names: str) -> Source:
    return Source.parquet(
        spark, *[tables.table_path(data_dir, name) for name in table_names]
    )


def typed_staging_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and cast the source once, writing a staging table that downstream builds can share."""
    return _store(
        star.stage(tables.registrations(spark, data_dir)), target, star.STAGING
    )


def dim_vehiculo(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the vehicle dimension: distinct vehicle descriptions with surrogate keys."""
    return _load(spark, data_dir, target, star.VEHICULO)


def dim_tecnologia(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the technology dimension: distinct fuel and displacement pairs with surrogate keys and size bands."""
    return _load(spark, data_dir, target, star.TECNOLOGIA)


def dim_ubicacion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the location dimension: one row per distinct raw canton code, with its surrogate key and province."""
    return _load(spark, data_dir, target, star.RAW_UBICACION)


def dim_tiempo(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the date dimension: observed registration dates with surrogate keys and calendar attributes."""
    return _load(spark, data_dir, target, star.TIEMPO)


def fact_matriculaciones(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the four dimensions, then the fact table that references them."""
    return star.load_star(
        tables.registrations(spark, data_dir), _resolve_warehouse(spark, target)
    )[FACT].frame


def row_count_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the five tables and return their row counts, collected during the writes."""
    star_tables = star.load_star(
        tables.registrations(spark, data_dir), _resolve_warehouse(spark, target)
    )
    row_counts = [(name, table.row_count) for name, table in star_tables.items()]
    return create_local_dataframe(
        spark, row_counts, "table_name string, row_count bigint"
    )


def stored_dimension_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Left join the second delivery to the dimensions built from the first, keeping unmatched rows."""
    dim_tables = star.load_dimensions(
        tables.registrations(spark, data_dir), _resolve_warehouse(spark, target)
    )
    return star.resolve_source_keys(
        tables.read_updates(spark, data_dir),
        Mode.RAW.dimensions,
        dim_tables,
        [POSITION, *star.KEYS],
    )


def star_conformed_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh in conformed mode and return the fact table, with exactly one row per source row with a valid date."""
    target = _resolve_warehouse(spark, target)
    refresh_star(
        spark, _parquet_source(spark, data_dir, "registrations"), target, Mode.CONFORMED
    )
    return read_published_star(spark, target)[FACT].frame


def star_refresh_from_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the star schema from export files in mixed CSV dialects and return the fact table."""
    target = _resolve_warehouse(spark, target)
    refresh_from_delivery(
        Source.stored_lines(spark, tables.table_path(data_dir, "export_lines")), target
    )
    return read_published_star(spark, target)[FACT].frame


def star_daily_rerun(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the same target before and after the second delivery arrives, and compare the row counts."""
    target = _resolve_warehouse(spark, target)
    first_counts_df = refresh_star(
        spark, _parquet_source(spark, data_dir, "registrations"), target
    )
    second_counts_df = refresh_star(
        spark,
        _parquet_source(spark, data_dir, "registrations", "registration_updates"),
        target,
    )
    joined_df = first_counts_df.toDF("table_name", "rows_first").join(
        second_counts_df.toDF("table_name", "rows_second"), "table_name"
    )
    return joined_df.where(col("table_name").isin(*star.TABLES))


def star_refresh_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stop a refresh after loading dimensions, resume it, and return the published daily fact counts per phase."""
    target = _resolve_warehouse(spark, target)

    def count_facts_per_day(phase: str) -> DataFrame:
        published_tables = read_published_star(spark, target)
        counts_df = (
            published_tables[FACT]
            .frame.groupBy(star.TIEMPO.key)
            .agg(count("*").alias("row_count"))
        )
        daily_counts_df = star.with_dimension_attributes(
            counts_df, published_tables, ["fecha"]
        )
        return daily_counts_df.select(lit(phase).alias("phase"), "fecha", "row_count")

    refresh_star(spark, _parquet_source(spark, data_dir, "registrations"), target)
    reordered_source = _parquet_source(
        spark, data_dir, "registration_updates", "registrations"
    )
    refresh_star(spark, reordered_source, target, stop_after_dimensions=True)
    stopped_counts_df = materialize(count_facts_per_day("stopped")).frame
    refresh_star(spark, reordered_source, target)
    return stopped_counts_df.unionByName(count_facts_per_day("restarted"))


def star_wide_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the conformed star schema and export it as denormalized CSV files partitioned by province."""
    target = _resolve_warehouse(spark, target)
    star_tables = star.load_star(
        tables.registrations(spark, data_dir), target, Mode.CONFORMED
    )
    return export_by_province(star_tables, f"{target}/export")


def dim_vehiculo_brand_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the vehicle dimension, enriched with brand segment and family if a brand list is available."""
    vehicles_df = star.VEHICULO.build(
        parse_first_occurrences(tables.registrations(spark, data_dir), *VEHICLE_FIELDS)
    )
    brands_df = read_brand_list(spark, tables.table_path(data_dir, "brand_sheet"))
    return _store(
        extensions.with_brand_details(vehicles_df, brands_df),
        target,
        extensions.ENRICHED_VEHICULO_TABLE,
    )


def dim_ubicacion_canton_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the conformed location dimension, enriched with names and provinces from the canton list."""
    locations_df = star.UBICACION.build(
        parse_first_occurrences(tables.registrations(spark, data_dir), "canton")
    )
    enriched_df = extensions.with_canton_details(
        locations_df, tables.read(spark, data_dir, "canton_fuel_sheet")
    )
    return _store(enriched_df, target, extensions.ENRICHED_UBICACION_TABLE)


def dim_registro(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the record dimension: distinct record codes with consecutive surrogate keys."""
    records_df = extensions.build_record_dimension(
        tables.registrations(spark, data_dir)
    )
    return _store(records_df, target, extensions.REGISTRO_TABLE)


def dim_perfil_with_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the profile dimension (transaction, service, colours and owner type) and add its key to every row."""
    source_df = tables.registrations(spark, data_dir)
    profile_table = star.load_dimension(
        source_df, extensions.PERFIL, _resolve_warehouse(spark, target)
    )
    return extensions.with_profile_keys(source_df, profile_table)
