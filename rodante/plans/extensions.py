"""Dimensions beyond the core star schema: brand and canton details, record codes and registration profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, upper, when

from rodante.ingest.code_lists import deduplicate_sheet
from rodante.operators.dimension import (
    POSITION,
    Dimension,
    assign_surrogate_keys,
    first_occurrences,
)
from rodante.operators.lookup import lookup
from rodante.operators.sizing import Measured
from rodante.registry.fields import PROFILE_FIELDS, PROVINCES
from rodante.registry.readings import province_name, raw, stripped, parse_fields

ENRICHED_VEHICULO_TABLE = "DIM_VEHICULO_ENRIQUECIDA"
ENRICHED_UBICACION_TABLE = "DIM_UBICACION_ENRIQUECIDA"
REGISTRO_TABLE = "DIM_REGISTRO"

PERFIL = Dimension("DIM_PERFIL", "perfil_key", PROFILE_FIELDS)


def with_brand_details(vehicles_df: DataFrame, brand_sheet: DataFrame) -> DataFrame:
    """Enrich vehicles with their brand's segment and family. Brands are deduplicated to avoid join fan-out."""
    brands_df = deduplicate_sheet(
        brand_sheet, "marca", "marca", segmento=raw("segmento"), familia=raw("familia")
    )
    is_listed = col("rec_no").isNotNull().alias("is_listed")
    return lookup(vehicles_df, brands_df, ["marca"]).select(
        *vehicles_df.columns, is_listed, "segmento", "familia"
    )


def with_canton_details(locations_df: DataFrame, canton_sheet: DataFrame) -> DataFrame:
    """Enrich locations with the canton name and province from the canton list, matching codes case-insensitively.

    Many canton codes are not prefixed with their province code, so the listed province takes
    precedence. The province derived from the code is the fallback when the list has none.
    """
    listed_code = when(stripped("provincia").isin(*PROVINCES), stripped("provincia"))
    attributes = {"canton_nombre": raw("descripcion"), "listed_code": listed_code}
    cantons_df = deduplicate_sheet(canton_sheet, "codigo", "listed_as", **attributes)
    province_code = coalesce("listed_code", "provincia_codigo")
    return (
        lookup(
            locations_df.withColumn("listed_as", upper("canton")),
            cantons_df,
            ["listed_as"],
        )
        .withColumns(
            {
                "provincia_codigo": province_code,
                "provincia_nombre": province_name(province_code),
                "is_province_listed": col("listed_code").isNotNull(),
            }
        )
        .drop("rec_no", "listed_as", "listed_code")
    )


def build_record_dimension(df: DataFrame) -> DataFrame:
    """Build one dimension row per record code, with its surrogate key, first position and row count.

    The dimension is nearly as large as the source, so it is numbered by range partition if too large for one task.
    """
    codes_df = parse_fields(df, POSITION, "record_code").where(
        col("record_code").isNotNull()
    )
    return assign_surrogate_keys(
        first_occurrences(codes_df, ["record_code"], count("*").alias("row_count")),
        "registro_key",
    )


def with_profile_keys(df: DataFrame, profile_dim: Measured) -> DataFrame:
    """Return each source row's position, its surrogate key in `profile_dim` and its profile fields."""
    return PERFIL.resolve(
        parse_fields(df, POSITION, *PROFILE_FIELDS), profile_dim
    ).select(POSITION, PERFIL.key, *PROFILE_FIELDS)
