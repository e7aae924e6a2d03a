"""Profile source values and audit the effects of parsing and cleaning.

These jobs aggregate by distinct value per field first, so each value is cleaned or parsed only once,
and even a skewed value that fills a third of the table is shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    length,
    lit,
    min_by,
    regexp_replace,
    trunc,
    try_divide,
    when,
)

from rodante.functions.text import NULL_TOKENS, clean, is_null_token
from rodante.operators.dimension import POSITION
from rodante.operators.rows import cells, commonest, select_once, sum_if, value_counts
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.fields import FIELDS
from rodante.registry.readings import cleaned, day_first, month_first, number, raw
from rodante.session import run_concurrently

CLEANED_FIELDS = ("marca", "modelo", "pais", "tipo_combustible")
DATE_FIELDS = ("fecha_proceso", "fecha_compra")
NUMBER_FIELDS = ("avaluo", "cilindraje")
DRIFT_FIELDS = ("marca", "modelo", "pais", "clase", "tipo_combustible", "canton")


def _fill_missing_fields(stats_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Expand `stats_df` from at most one row per field to exactly one, even if the source is empty."""
    fields_df = create_local_dataframe(
        stats_df.sparkSession, [(name,) for name in fields], "field_name string"
    )
    return fields_df.join(broadcast(stats_df), "field_name", "left")


def profile_columns(df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Profile each field's raw values: null count, exact distinct count, length range and most frequent value."""
    value = col("value")
    stats_df = (
        value_counts(df, fields)
        .withColumn("value", raw("value"))
        .groupBy("field_name")
        .agg(
            sum_if(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            commonest(value).alias("top_value"),
            F.max(when(value.isNotNull(), col("row_count"))).alias("top_count"),
        )
    )
    return _fill_missing_fields(stats_df, fields).fillna(
        0, ["null_count", "distinct_count", "top_count"]
    )


def audit_null_tokens(df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Count null tokens, along with their case and whitespace variants that are read as text."""
    tokens = sorted({token.upper() for token in NULL_TOKENS})
    return (
        cells(df, fields)
        .where(clean(col("value")).isin(tokens))
        .groupBy("field_name", col("value").alias("stored_text"))
        .agg(count("*").alias("row_count"))
        .select(
            "field_name",
            "stored_text",
            is_null_token(col("stored_text")).alias("read_as_null"),
            "row_count",
        )
    )


def audit_merged_spellings(
    df: DataFrame, fields: Sequence[str] = CLEANED_FIELDS
) -> DataFrame:
    """Find cleaned values that multiple raw spellings normalize to."""
    spellings_df = value_counts(df, fields).withColumn(
        "cleaned_value", cleaned("value")
    )
    return (
        spellings_df.groupBy("field_name", "cleaned_value")
        .agg(
            count("cleaned_value").alias("spellings"),
            F.sum("row_count").alias("row_count"),
            sum_if(col("value") != col("cleaned_value")).alias("changed_rows"),
            commonest("value").alias("top_spelling"),
        )
        .where(col("spellings") > 1)
    )


def audit_unparseable_numbers(
    df: DataFrame, fields: Sequence[str] = NUMBER_FIELDS
) -> DataFrame:
    """Group values that fail numeric parsing by pattern, with each run of digits replaced by `9`."""
    return (
        cells(df, fields, keep=[POSITION])
        .where(raw("value").isNotNull() & number("value").isNull())
        .groupBy("field_name", "value")
        .agg(count("*").alias("row_count"), F.min(POSITION).alias(POSITION))
        .groupBy(
            "field_name", regexp_replace("value", "[0-9]+", "9").alias("text_shape")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("distinct_values"),
            min_by("value", POSITION).alias("example"),
        )
    )


def audit_date_ambiguity(
    df: DataFrame, fields: Sequence[str] = DATE_FIELDS
) -> DataFrame:
    """Count how often the load's month-first parsing differs from the documented day-first parsing."""
    month_first_date = col("month_first")
    day_first_date = col("day_first")
    outcome = (
        when(raw("value").isNull(), "missing")
        .when(month_first_date.isNull(), "unreadable")
        .when(day_first_date.isNull(), "month_first_only")
        .when(month_first_date == day_first_date, "same")
        .otherwise("different")
    )
    parsed_df = select_once(
        value_counts(df, fields), "*", month_first("value").alias("month_first")
    )
    return (
        select_once(parsed_df, "*", day_first("value").alias("day_first"))
        .groupBy("field_name", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_if(
                trunc(month_first_date, "quarter") != trunc(day_first_date, "quarter")
            ).alias("other_quarter_rows"),
        )
    )


def compute_distribution_drift(
    old_df: DataFrame, new_df: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Compare two tables' cleaned values per field: total variation distance and new or absent value counts."""
    old_total, new_total = run_concurrently(
        old_df.sparkSession, old_df.count, new_df.count
    )
    is_new = col("is_new")
    old_count = col("old")
    new_count = col("new")
    per_value_df = (
        cells(old_df, fields)
        .withColumn("is_new", lit(False))
        .union(cells(new_df, fields).withColumn("is_new", lit(True)))
        .groupBy("field_name", "value")
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
        .groupBy("field_name", cleaned("value"))
        .agg(F.sum(old_count).alias("old"), F.sum(new_count).alias("new"))
    )
    frequency_diff = F.abs(
        try_divide(old_count, lit(old_total)) - try_divide(new_count, lit(new_total))
    )
    distance = F.sum(frequency_diff) / 2
    stats_df = per_value_df.groupBy("field_name").agg(
        when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        count_if(old_count == 0).alias("new_values"),
        sum_if(old_count == 0, "new").alias("new_value_rows"),
        count_if(new_count == 0).alias("absent_values"),
    )
    return _fill_missing_fields(stats_df, fields).fillna(
        0, ["new_values", "new_value_rows", "absent_values"]
    )
