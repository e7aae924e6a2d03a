"""Consistency checks: duplicate records, conflicting subcategories and appraisal outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct, when

from rodante.functions.text import fingerprint
from rodante.operators.dimension import FIRST_POSITION, POSITION, first_occurrences
from rodante.operators.lookup import lookup
from rodante.operators.percentiles import exact_percentiles
from rodante.registry.fields import RECORD_CONTENT_FIELDS, VEHICLE_FIELDS
from rodante.registry.readings import raw, parse_fields


def duplicate_records(df: DataFrame) -> DataFrame:
    """Find duplicate record codes. Those with differing content are conflicts; the rest are resends."""
    versioned_df = parse_fields(
        df,
        POSITION,
        "record_code",
        version=fingerprint(*map(raw, RECORD_CONTENT_FIELDS)),
    )
    return (
        versioned_df.where(col("record_code").isNotNull())
        .groupBy("record_code")
        .agg(
            count("*").alias("row_count"),
            count_distinct("version").alias("version_count"),
            (count_distinct("version") > 1).alias("is_conflict"),
            F.min(POSITION).alias("first_row_ord"),
            F.max(POSITION).alias("last_row_ord"),
        )
        .where(col("row_count") > 1)
    )


def category_conflicts(df: DataFrame) -> DataFrame:
    """Find subcategories that map to multiple vehicles, with the most frequent vehicle for each."""
    vehicles_df = parse_fields(df, POSITION, "categoria", *VEHICLE_FIELDS).where(
        col("categoria").isNotNull()
    )
    top_vehicle = min_by(struct(*VEHICLE_FIELDS), struct(-col("rows"), FIRST_POSITION))
    return (
        first_occurrences(
            vehicles_df, ["categoria", *VEHICLE_FIELDS], count("*").alias("rows")
        )
        .groupBy("categoria")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("vehicle_count"),
            top_vehicle.alias("prevailing"),
            F.max("rows").alias("prevailing_rows"),
        )
        .where(col("vehicle_count") > 1)
        .select(
            "categoria", "row_count", "vehicle_count", "prevailing.*", "prevailing_rows"
        )
    )


def outlying_appraisals(
    df: DataFrame, factor: float = 3, min_rows: int = 5
) -> DataFrame:
    """Find appraisals more than `factor` times above or below their subcategory's exact median."""
    avaluo = col("avaluo")
    median = col("median_avaluo")
    valid_df = parse_fields(df, POSITION, "categoria", "avaluo").where(
        col("categoria").isNotNull() & (avaluo > 0)
    )
    histogram_df = valid_df.groupBy("categoria", "avaluo").count()
    medians_df = exact_percentiles(
        histogram_df,
        ["categoria"],
        "avaluo",
        col("count"),
        {"median_avaluo": 0.5},
        F.sum("count").alias("rows"),
    )
    joined_df = lookup(
        valid_df,
        medians_df.where(col("rows") >= min_rows).drop("rows"),
        ["categoria"],
        "inner",
    )
    direction = when(avaluo > factor * median, "high").when(
        avaluo * factor < median, "low"
    )
    return joined_df.withColumn("direction", direction).where(
        col("direction").isNotNull()
    )
