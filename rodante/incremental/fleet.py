"""Periodic snapshot fact table of the registered fleet at each month end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from rodante.functions.dates import utc_day
from rodante.incremental.current_records import VERSION_ORDER
from rodante.operators.dimension import POSITION
from rodante.operators.rows import last_per_key, sum_if, union_all
from rodante.operators.sizing import materialize
from rodante.registry.readings import parse_fields

SNAPSHOT_TABLE = "FACT_FLEET_MONTH_END"
GROUP = ("provincia_nombre", "tipo_combustible")


def _aggregate_state_intervals(states: DataFrame) -> DataFrame:
    """Count records and sum appraisals by group, validity interval (`since`, `until`) and transition flags."""
    window = Window.partitionBy("record_code").orderBy("since")
    group = struct(*GROUP)
    previous_group = lag(group).over(window)
    next_group = lead(group).over(window)
    transition_columns = {
        "until": lead("since").over(window),
        "is_new": previous_group.isNull(),
        "came": previous_group.isNotNull() & ~previous_group.eqNullSafe(group),
        "leaves": ~next_group.eqNullSafe(group),
    }
    aggregates = count("*").alias("row_count"), F.sum("avaluo").alias("avaluo")
    return (
        states.withColumns(transition_columns)
        .groupBy(*GROUP, "since", *transition_columns)
        .agg(*aggregates)
    )


def build_month_end_snapshot(deliveries: Sequence[DataFrame]) -> DataFrame:
    """Compute opening, new, moved and closing counts and the closing value per UTC month, province and fuel type.

    A record's state in a month is its latest row received by month end, carried forward indefinitely.
    Rows are deduplicated per code and month before any window function, so hot keys cause no skew.
    Only aggregates are exploded across months, never individual records.
    """
    month = trunc(utc_day(col("received_at")), "month")
    records = union_all(
        parse_fields(
            df,
            "record_code",
            "received_at",
            POSITION,
            *GROUP,
            "avaluo",
            delivery=lit(delivery),
            since=month
        )
        for delivery, df in enumerate(deliveries, start=1)
    ).where(col("record_code").isNotNull())
    intervals = materialize(
        _aggregate_state_intervals(
            last_per_key(records, ["record_code", "since"], VERSION_ORDER)
        )
    ).frame

    last_month = lit(intervals.agg(F.max("since")).first()[0]).cast("date")
    months = sequence("since", coalesce("until", last_month), expr("INTERVAL 1 MONTH"))
    is_start = col("month_start") == col("since")
    is_end = col("month_start").eqNullSafe(col("until"))
    return (
        intervals.withColumn("month_start", explode(months))
        .groupBy("month_start", *GROUP)
        .agg(
            sum_if(~is_start).alias("opening_count"),
            sum_if(is_start & col("is_new")).alias("new_count"),
            sum_if(is_start & col("came")).alias("moved_in"),
            sum_if(is_end & col("leaves")).alias("moved_out"),
            sum_if(~is_end).alias("closing_count"),
            F.sum(when(~is_end, col("avaluo"))).alias("avaluo_sum"),
        )
    )
