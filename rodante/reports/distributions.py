"""Distributions of appraisals, registration lag and transfers between provinces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    struct,
    try_divide,
    unix_micros,
    when,
)

from rodante.functions.dates import MICROS_PER_DAY
from rodante.operators.dimension import POSITION
from rodante.operators.ordered import OrderedGroups, previous_non_null
from rodante.operators.percentiles import exact_percentiles
from rodante.operators.rows import sum_if
from rodante.registry.fields import UNKNOWN_PROVINCE
from rodante.registry.readings import cleaned, day_first, size_band, parse_fields

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_appraisal_percentiles(df: DataFrame) -> DataFrame:
    """Compute exact percentiles of positive appraisals by cleaned class and engine-size band."""
    group_cols = ["clase", "categoria_cilindraje"]
    histogram_df = (
        parse_fields(df, "avaluo", "cilindraje", clase=cleaned("clase"))
        .where(col("avaluo") > 0)
        .withColumn("categoria_cilindraje", size_band())
        .groupBy(*group_cols, "avaluo")
        .count()
    )
    row_count = F.sum("count").alias("row_count")
    return exact_percentiles(
        histogram_df, group_cols, "avaluo", col("count"), PERCENTILES, row_count
    )


def compute_registration_lag(df: DataFrame) -> DataFrame:
    """Summarize days from purchase to registration by province, transaction type and owner type.

    Negative lags (registration before purchase) are counted but excluded from the mean and median.
    """
    group_cols = ["provincia_nombre", "tipo_transaccion", "tipo_persona"]
    lag = col("lag")
    lags_df = parse_fields(
        df,
        *group_cols,
        lag=datediff(day_first("fecha_proceso"), day_first("fecha_compra"))
    )
    valid_count = when(lag >= 0, col("count")).otherwise(0)
    return exact_percentiles(
        lags_df.where(lag.isNotNull()).groupBy(*group_cols, "lag").count(),
        group_cols,
        "lag",
        valid_count,
        {"median_days": 0.5},
        F.sum("count").alias("row_count"),
        sum_if(lag < 0, "count").alias("negative_count"),
        sum_if(lag > 30, "count").alias("over_30_count"),
        try_divide(F.sum(lag * valid_count), F.sum(valid_count)).alias("mean_days"),
    )


def count_transfer_flows(df: DataFrame) -> DataFrame:
    """Count province changes between consecutive registrations of a record, by origin and destination."""
    valid_df = parse_fields(
        df, POSITION, "received_at", "record_code", "provincia_nombre"
    ).where(
        col("record_code").isNotNull() & (col("provincia_nombre") != UNKNOWN_PROVINCE)
    )
    origin = col("before.provincia_nombre")
    destination = col("provincia_nombre")
    elapsed_days = (
        unix_micros("received_at") - unix_micros("before.received_at")
    ) / MICROS_PER_DAY
    return (
        OrderedGroups.of(valid_df, ["record_code"], ["received_at", POSITION])
        .with_columns(
            before=previous_non_null(struct("provincia_nombre", "received_at"))
        )
        .frame.where(origin != destination)
        .groupBy(origin.alias("from_province"), destination.alias("to_province"))
        .agg(
            count("*").alias("transfer_count"),
            count_distinct("record_code").alias("record_count"),
            avg(elapsed_days).alias("mean_days"),
        )
    )
