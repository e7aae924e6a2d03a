"""Read the registry's code lists, which arrive as padded spreadsheets with lists side by side."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from rodante.errors import require_columns
from rodante.operators.rows import union_all
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.readings import cleaned, raw
from rodante.sources.csv_files import read_csv, replace_null_tokens
from rodante.sources.files import Location, list_files, with_file_position

log = logging.getLogger(__name__)

CODE_LIST_TABLE = "CODE_LISTS"
BRAND_SHEET_COLUMNS = ("etiqueta", "marca", "segmento", "familia")


class CodeList(NamedTuple):
    """A code list's source sheet and columns, and the registration field it applies to."""

    name: str
    field: str
    sheet: str
    code_column: str
    description_column: str
    headings: tuple[str, ...] = ()


CODE_LISTS = (
    CodeList("marca", "marca", "brand_sheet", "marca", "segmento"),
    CodeList("canton", "canton", "canton_fuel_sheet", "codigo", "descripcion"),
    CodeList(
        "combustible",
        "tipo_combustible",
        "canton_fuel_sheet",
        "combustible",
        "definicion",
    ),
    CodeList(
        "subclase", "sub_clase", "subclass_service_sheet", "subclase", "descripcion"
    ),
    CodeList(
        "servicio",
        "tipo_servicio",
        "subclass_service_sheet",
        "servicio",
        "significado",
        ("CLAVE",),
    ),
    CodeList(
        "transaccion", "tipo_transaccion", "transaction_sheet", "valor", "definicion"
    ),
)


def read_sheet(
    spark: SparkSession, path: str, columns: Sequence[str | None], **csv_options: str
) -> DataFrame:
    """Read a sheet's `rec_no` and raw `columns` from a `.parquet` table or a `;`-delimited CSV file.

    CSV columns are mapped by position, and None skips one, such as the spacer between two lists.
    CSV rows are numbered in file order unless the first column is `rec_no`. Sheets are optional: a
    missing one logs a warning and returns an empty DataFrame, while any other error is raised.
    """
    column_names = [name for name in columns if name]
    if not Location(spark, path).exists():
        log.warning("optional file %s is absent; going on without it", path)
        return create_local_dataframe(
            spark,
            [],
            ", ".join(["rec_no bigint", *[f"{name} string" for name in column_names]]),
        )
    if path.endswith(".parquet"):
        return replace_null_tokens(
            spark.read.parquet(path).select("rec_no", *column_names)
        )

    df = read_csv(spark, path, ";", enforceSchema=True, **csv_options)
    headers = df.drop("rec_no").columns
    require_columns(columns[: len(headers)], column_names)
    if df.columns[0] != "rec_no":
        df = with_file_position(df, list_files(spark, path), "rec_no")
    selected_columns = [
        col(f"`{headers[index]}`").alias(name)
        for index, name in enumerate(columns)
        if name
    ]
    return replace_null_tokens(
        df.select(col("rec_no").cast("bigint"), *selected_columns)
    )


def read_brand_list(spark: SparkSession, path: str, **csv_options: str) -> DataFrame:
    """Read the optional brand sheet; see `read_sheet`."""
    return read_sheet(spark, path, BRAND_SHEET_COLUMNS, **csv_options)


def deduplicate_sheet(
    sheet: DataFrame, code_column: str, name: str, **attributes: Column
) -> DataFrame:
    """Return one row per cleaned code, aliased as `name`, with the `attributes` of its first occurrence.

    Sheets contain duplicate codes, so joining one directly would cause join fan-out.
    """
    return (
        sheet.groupBy(cleaned(code_column).alias(name))
        .agg(
            F.min("rec_no").alias("rec_no"),
            *[min_by(v, "rec_no").alias(k) for k, v in attributes.items()],
        )
        .where(col(name) != "")
    )


def combine_code_lists(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all code lists into one row per list and code, keeping each code's first description."""
    entries = union_all(
        sheets[code_list.sheet]
        .select(
            lit(code_list.name).alias("list_name"),
            cleaned(code_list.code_column).alias("code"),
            raw(code_list.description_column).alias("description"),
            "rec_no",
        )
        .where(~col("code").isin("", *code_list.headings))
        for code_list in CODE_LISTS
    )
    return entries.groupBy("list_name", "code").agg(
        min_by("description", "rec_no").alias("description"),
        count("*").alias("times_listed"),
    )
