"""Daily intake forecast per province, backtested on the last weeks of the data."""

from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    get,
    lit,
    percentile,
    pmod,
    sequence,
    unix_date,
)

from rodante.functions.dates import utc_day
from rodante.operators.sizing import materialize, create_local_dataframe
from rodante.registry.readings import parse_fields

# Weights are integers, so the scale must be large enough for them to decay smoothly.
_NEWEST_WEIGHT = 1_000_000
_SCHEMA = (
    "provincia_nombre string, fecha date, actual_count bigint, predicted_count double"
)


def _weekly_seasonality(
    daily_df: DataFrame, first_day: int, end_day: int, half_life_days: float
) -> list[float]:
    """Return the national weighted median intake per epoch day modulo 7. Medians are robust to closures and spikes."""
    calendar_df = daily_df.sparkSession.range(
        first_day, end_day, numPartitions=1
    ).select("id", lit(0))
    totals_df = (
        daily_df.select("day", "count")
        .union(calendar_df)
        .groupBy("day")
        .agg(F.sum("count").alias("rows"))
    )
    weight = 1 + floor(
        _NEWEST_WEIGHT * F.pow(0.5, (end_day - col("day")) / half_life_days)
    )
    medians = dict(
        totals_df.groupBy(pmod("day", lit(7)))
        .agg(percentile("rows", 0.5, weight))
        .collect()
    )
    return [medians.get(weekday, mean(medians.values())) for weekday in range(7)]


def backtest_intake(
    rows: DataFrame, horizon_days: int = 28, half_life_days: float = 28
) -> DataFrame:
    """Return predicted and actual row counts per province for each of the last `horizon_days` days of receipt.

    The forecast is the national median intake for that weekday multiplied by the province's share.
    Pooling the weekly seasonality reduces noise from small provinces. Training uses all days before
    the horizon and none within it. A day's weight in the seasonality halves every `half_life_days`.
    """
    spark, day = rows.sparkSession, col("day")
    intake_df = parse_fields(
        rows, "provincia_nombre", day=unix_date(utc_day(col("received_at")))
    )
    daily_df = materialize(intake_df.groupBy("provincia_nombre", "day").count()).frame
    first_day, last_day = daily_df.agg(F.min(day), F.max(day)).first()
    if first_day is None or last_day - first_day < horizon_days:
        return create_local_dataframe(spark, [], _SCHEMA)

    forecast_start = last_day - horizon_days + 1
    train_df = daily_df.where(day < forecast_start)
    seasonality = _weekly_seasonality(
        train_df, first_day, forecast_start, half_life_days
    )
    train_total = train_df.agg(F.sum("count")).first()[0]
    return (
        train_df.groupBy("provincia_nombre")
        .agg((F.sum("count") / train_total).alias("share"))
        .withColumn("day", explode(sequence(lit(forecast_start), lit(last_day))))
        .join(
            daily_df.where(day >= forecast_start), ["provincia_nombre", "day"], "left"
        )
        .select(
            "provincia_nombre",
            date_from_unix_date(day).alias("fecha"),
            coalesce("count", lit(0)).alias("actual_count"),
            (col("share") * get(lit(seasonality), pmod(day, lit(7)))).alias(
                "predicted_count"
            ),
        )
    )
