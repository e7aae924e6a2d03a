"""Registration counts and appraised value by geography, time, brand and technology."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    get,
    grouping_id,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from rodante.functions.dates import is_weekend, utc_day
from rodante.operators.lookup import null_safe_join
from rodante.operators.ordered import OrderedGroups, next_non_null, running_total
from rodante.operators.sizing import materialize
from rodante.registry.fields import SIZE_BANDS, UNKNOWN_SIZE, VEHICLE_FIELDS
from rodante.registry.readings import day_first, province, size_band, parse_fields

BAND_COLUMNS = dict(
    zip(
        ("no_especificado", "pequeno", "mediano", "grande", "extra_grande"),
        (UNKNOWN_SIZE, *[label for _, label in SIZE_BANDS]),
    )
)


def parse_dated_rows(df: DataFrame, *names: str, **extra_columns: Column) -> DataFrame:
    """Parse fields and drop rows with a null registration date (`fecha`), matching the conformed star schema."""
    return parse_fields(df, "fecha", *names, **extra_columns).where(
        col("fecha").isNotNull()
    )


def _quarter_start() -> Column:
    return trunc("fecha", "quarter").alias("quarter_start")


def cube(df: DataFrame) -> DataFrame:
    """Aggregate row counts and appraisals over all 16 grouping sets of brand, province, fuel and quarter.

    `grouping_mask` sets a bit for each rolled-up dimension, with brand as the most significant bit.
    Rows are pre-aggregated to the finest grain so that only the aggregates are expanded 16 times.
    """
    group_cols = ["marca", "provincia_nombre", "tipo_combustible"]
    pre_aggregated_df = (
        parse_dated_rows(df, *group_cols, "avaluo")
        .groupBy(*group_cols, _quarter_start())
        .agg(
            count("*").alias("rows"),
            count("avaluo").alias("valued"),
            F.sum("avaluo").alias("value"),
        )
    )
    cube_df = pre_aggregated_df.cube(*group_cols, "quarter_start").agg(
        grouping_id().cast("int").alias("grouping_mask"),
        F.sum("rows").alias("row_count"),
        F.sum("value").alias("avaluo_sum"),
        try_divide(F.sum("value"), F.sum("valued")).alias("avaluo_mean"),
    )
    return cube_df.select(
        "grouping_mask",
        *group_cols,
        "quarter_start",
        "row_count",
        "avaluo_sum",
        "avaluo_mean"
    )


def rollup_by_geography(df: DataFrame) -> DataFrame:
    """Roll up row counts, distinct vehicles and appraised value by canton, province and grand total.

    `parent_share` is each group's share of the row count at its parent level.
    """
    vehicle_totals_df = (
        parse_dated_rows(df, "canton", *VEHICLE_FIELDS, "avaluo")
        .groupBy("canton", *VEHICLE_FIELDS)
        .agg(count("*").alias("rows"), F.sum("avaluo").alias("value"))
        .withColumn("provincia_nombre", province())
    )
    rollup_df = vehicle_totals_df.rollup("provincia_nombre", "canton").agg(
        bit_count(grouping_id()).alias("height"),
        F.sum("rows").alias("row_count"),
        count_distinct(struct(*VEHICLE_FIELDS)).alias("vehicle_count"),
        F.sum("value").alias("avaluo_sum"),
    )
    rollup_df = materialize(rollup_df).frame

    # The parents (provinces and the grand total) are at most 26 rows, so they are safe to broadcast.
    rollup_level = col("height")
    parents_df = rollup_df.where(rollup_level > 0).select(
        col("provincia_nombre").alias("parent"), col("row_count").alias("parent_rows")
    )
    children_df = rollup_df.withColumn(
        "parent", when(rollup_level == 0, col("provincia_nombre"))
    )
    return null_safe_join(
        children_df, broadcast(parents_df), ["parent"], "inner"
    ).select(
        get(lit(["canton", "province", "total"]), rollup_level).alias("geo_level"),
        "provincia_nombre",
        "canton",
        "row_count",
        "vehicle_count",
        "avaluo_sum",
        (col("row_count") / col("parent_rows")).alias("parent_share"),
    )


def pivot_fuel_by_engine_size(df: DataFrame) -> DataFrame:
    """Count rows by fuel and quarter, with one column per engine-size band."""
    band_counts = [
        count_if(col("band") == label).alias(name)
        for name, label in BAND_COLUMNS.items()
    ]
    return (
        parse_dated_rows(df, "tipo_combustible", "cilindraje")
        .withColumn("band", size_band())
        .groupBy("tipo_combustible", _quarter_start())
        .agg(*band_counts, count("*").alias("row_count"))
    )


def _fill_missing_days(daily_counts_df: DataFrame) -> DataFrame:
    """Expand a `count` per epoch `day` into a gap-free series with `day_no`, `row_count` and `running_count`.

    The running total is computed over the observed days only, then forward-filled across the
    missing days.
    """
    day, offset = col("day"), col("offset")
    span_days = coalesce(col("next_day") - day, lit(1))
    return (
        OrderedGroups.of(daily_counts_df, [], ["day"])
        .with_columns(
            running_count=running_total(col("count")), next_day=next_non_null(day)
        )
        .with_columns(days_through_span=running_total(span_days))
        .frame.withColumn("offset", explode(sequence(lit(0), span_days - 1)))
        .select(
            (day + offset).alias("day"),
            (col("days_through_span") - span_days + offset + 1).alias("day_no"),
            when(offset == 0, col("count")).otherwise(0).alias("row_count"),
            "running_count",
        )
    )


def unusual_intake_days(df: DataFrame, factor: float = 2, weeks: int = 4) -> DataFrame:
    """Return days whose intake is more than `factor` times above or below the baseline, including zero-count days.

    The baseline is the median for the same weekday over `weeks` weeks on either side. Each window
    partition holds one row per week, regardless of input volume.
    """
    day = col("day")
    row_count = col("row_count")
    baseline = col("usual_count")
    daily_counts_df = (
        parse_fields(df, day=unix_date(utc_day(col("received_at"))))
        .groupBy("day")
        .count()
    )
    weekday_window = (
        Window.partitionBy(pmod(day, lit(7))).orderBy(day).rowsBetween(-weeks, weeks)
    )
    anomaly_type = when(row_count > factor * baseline, "rush").when(
        row_count * factor < baseline, when(row_count == 0, "closed").otherwise("slow")
    )
    return (
        _fill_missing_days(daily_counts_df)
        .withColumn("usual_count", percentile(row_count, 0.5).over(weekday_window))
        .select(
            date_from_unix_date(day).alias("fecha"),
            "row_count",
            "usual_count",
            anomaly_type.alias("kind"),
        )
        .where(col("kind").isNotNull())
    )


def compute_daily_trend(df: DataFrame) -> DataFrame:
    """Compute a gap-free daily series with a 7-day moving average and a running total.

    Dates are parsed day-first. The 7-day count is the difference between running totals a week apart.
    """
    day = col("day")
    daily_df = _fill_missing_days(
        parse_fields(
            df.groupBy("fecha_proceso").count(),
            "count",
            day=unix_date(day_first("fecha_proceso")),
        )
        .where(day.isNotNull())
        .groupBy("day")
        .agg(F.sum("count").alias("count"))
    )
    previous_week_df = daily_df.select(
        (day + 7).alias("day"), col("running_count").alias("count_before")
    )
    rolling_count = col("running_count") - coalesce("count_before", lit(0))
    return daily_df.join(previous_week_df, "day", "left").select(
        date_from_unix_date(day).alias("fecha"),
        is_weekend(date_from_unix_date(day)).alias("es_fin_semana"),
        "row_count",
        (rolling_count / least("day_no", lit(7))).alias("mean_7_days"),
        "running_count",
    )
