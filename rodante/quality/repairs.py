"""Repair values that the load parses incorrectly or leaves null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lpad, rint, struct, when

from rodante.functions.dates import utc_day
from rodante.functions.numbers import to_number_leniently
from rodante.functions.written_dates import with_parsed_date
from rodante.ingest.code_lists import deduplicate_sheet
from rodante.operators.dimension import POSITION
from rodante.operators.lookup import lookup
from rodante.operators.ordered import OrderedGroups, previous_non_null
from rodante.operators.rows import cells
from rodante.operators.sizing import materialize
from rodante.quality.profiles import DATE_FIELDS, NUMBER_FIELDS
from rodante.registry.readings import (
    cleaned,
    day_first,
    month_first,
    number,
    province,
    raw,
    parse_fields,
)

# A displacement written like `1,6` is in litres.
LITRES_PATTERN = r"\A *\d\d?,\d *\z"


def resolve_ambiguous_dates(df: DataFrame) -> DataFrame:
    """Return ambiguous registration dates, resolved to the interpretation closest to the received date.

    Ties use the documented day-first format. `shift_days` is the offset from the loaded date.
    """
    month_first_date = col("month_first")
    day_first_date = col("day_first")
    received = utc_day(col("received_at"))
    date_cols = {
        "month_first": month_first("fecha_proceso"),
        "day_first": day_first("fecha_proceso"),
    }
    use_month_first = F.abs(datediff(month_first_date, received)) < F.abs(
        datediff(day_first_date, received)
    )
    return (
        parse_fields(
            df.where(col("fecha_proceso").contains("/")),
            POSITION,
            "received_at",
            **date_cols,
        )
        .where(month_first_date != day_first_date)
        .withColumn(
            "repaired",
            when(use_month_first, month_first_date).otherwise(day_first_date),
        )
        .withColumn("shift_days", datediff("repaired", month_first_date))
        .drop("received_at")
    )


def parse_free_form_dates(df: DataFrame) -> DataFrame:
    """Parse both date fields leniently, returning the source text, parsed date and detected format.

    Trying many formats is expensive and values repeat, so each distinct string is parsed only once.
    """
    values_df = cells(df, DATE_FIELDS).select("value").distinct()
    parsed_dates = materialize(with_parsed_date(values_df, "value", "date", "form"))
    result_df = source_df = df.select(
        POSITION, *[col(name).alias(f"{name}_text") for name in DATE_FIELDS]
    )
    for name in DATE_FIELDS:
        columns = {f"{name}_text": "value", name: "date", f"{name}_form": "form"}
        result_df = lookup(
            result_df,
            parsed_dates.select(**columns),
            [f"{name}_text"],
            keys_from=source_df,
        )
    return result_df.select(
        POSITION,
        *[name + suffix for name in DATE_FIELDS for suffix in ("_text", "", "_form")],
    )


def recover_numbers(df: DataFrame) -> DataFrame:
    """Return each appraisal and displacement that the load cannot parse, with its leniently parsed value, if any."""
    unparsed_df = cells(df, NUMBER_FIELDS, keep=[POSITION]).where(
        raw("value").isNotNull() & number("value").isNull()
    )
    text_df = parse_fields(
        unparsed_df,
        POSITION,
        "field_name",
        raw_value=col("value"),
        text=cleaned("value"),
    )
    parsed_df = parse_fields(
        text_df,
        POSITION,
        "field_name",
        "raw_value",
        recovered=to_number_leniently(col("text")),
    )
    recovered = col("recovered")
    is_in_litres = (col("field_name") == "cilindraje") & col("raw_value").rlike(
        LITRES_PATTERN
    )
    return parsed_df.withColumn(
        "recovered", when(is_in_litres, rint(recovered * 1000)).otherwise(recovered)
    )


def restore_canton_zeros(df: DataFrame, canton_sheet: DataFrame) -> DataFrame:
    """Return rows whose canton is a listed code missing its leading zero, with the corrected code and province.

    Spreadsheets that treat the codes as numbers drop the zero, which assigns the row to the wrong province.
    """
    short_codes_df = parse_fields(df, POSITION, "canton").where(
        col("canton").rlike(r"\A\d{4}\z")
    )
    listed_df = deduplicate_sheet(canton_sheet, "codigo", "repaired_canton")
    padded_df = short_codes_df.withColumn("repaired_canton", lpad("canton", 5, "0"))
    return lookup(padded_df, listed_df, ["repaired_canton"], "left_semi").withColumns(
        {
            "loaded_province": province("canton"),
            "repaired_province": province("repaired_canton"),
        }
    )


def fill_appraisals_as_of(df: DataFrame) -> DataFrame:
    """Return rows missing an appraisal, filled with their subcategory's latest one as of `received_at`.

    Donor rows (positive appraisals) and null rows are sorted by time within each subcategory, donors
    first on ties, and forward-filled. This avoids joining each null row to all of its earlier donors.
    """
    is_missing = col("avaluo").isNull()
    is_donor = col("categoria").isNotNull() & (col("avaluo") > 0)
    timeline_df = (
        parse_fields(df, POSITION, "received_at", "categoria", "avaluo")
        .where(is_missing | is_donor)
        .withColumn("is_gap", is_missing)
    )
    donor = struct(
        col(POSITION).alias("donor_row_ord"), col("avaluo").alias("filled_avaluo")
    )
    return (
        OrderedGroups.of(
            timeline_df, ["categoria"], ["received_at", "is_gap", POSITION]
        )
        .with_columns(donor=previous_non_null(when(is_donor, donor)))
        .frame.where("is_gap")
        .select(POSITION, "categoria", "donor.*")
    )
