"""Brand and model rankings, market share and trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    month,
    months_between,
    trunc,
    when,
    year,
)

from rodante.functions.dates import utc_month
from rodante.functions.text import all_non_empty
from rodante.operators.lookup import lookup
from rodante.operators.ordered import (
    OrderedGroups,
    group_total,
    row_number,
    running_total,
)
from rodante.operators.rows import commonest
from rodante.operators.sizing import materialize
from rodante.registry.fields import MODEL_FIELDS
from rodante.registry.readings import cleaned, day_first, parse_fields
from rodante.reports.volumes import parse_dated_rows

# A model gets the first class whose threshold exceeds the cumulative percentage of higher-ranked models.
VOLUME_CLASSES = (("A", 80), ("B", 95), ("C", 100))


def _count_by(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))


def get_top_models(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most registered models in each province, with their share of the province total.

    Spark applies the top-N limit within each task before shuffling for the ranking, so no single
    task receives all the rows of a skewed province.
    """
    valid_df = parse_dated_rows(df, "provincia_nombre", *MODEL_FIELDS).where(
        all_non_empty(*MODEL_FIELDS)
    )
    counts_df = _count_by(valid_df, "provincia_nombre", *MODEL_FIELDS)
    province_totals_df = counts_df.groupBy("provincia_nombre").agg(
        F.sum("row_count").alias("province_rows")
    )
    rank_window = Window.partitionBy("provincia_nombre").orderBy(
        desc("row_count"), *MODEL_FIELDS
    )
    top_models_df = counts_df.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).where(col("rank_no") <= limit)
    share = (col("row_count") / col("province_rows")).alias("province_share")
    # Safe to broadcast: there are at most 25 provinces.
    return top_models_df.join(broadcast(province_totals_df), "provincia_nombre").select(
        "provincia_nombre", "rank_no", *MODEL_FIELDS, "row_count", share
    )


def compute_monthly_brand_shares(df: DataFrame) -> DataFrame:
    """Compute each brand's monthly count, market share, rank, previous-month count and year-to-date total.

    Dates are parsed day-first. Ranks are computed over a month's distinct counts rather than all
    its brands, since n rows produce at most sqrt(2n) distinct counts.
    """
    parsed_df = parse_fields(
        df, "marca", month_start=trunc(day_first("fecha_proceso"), "month")
    )
    parsed_df = parsed_df.where(col("month_start").isNotNull() & all_non_empty("marca"))
    counts_df = materialize(_count_by(parsed_df, "marca", "month_start")).frame

    row_count = col("row_count")
    brand_count = col("count")
    month_window = Window.partitionBy("month_start")
    ranks_df = (
        counts_df.groupBy("month_start", "row_count")
        .count()
        .select(
            "month_start",
            "row_count",
            (row_count / F.sum(row_count * brand_count).over(month_window)).alias(
                "market_share"
            ),
            (
                F.sum(brand_count).over(month_window.orderBy(row_count.desc()))
                - brand_count
                + 1
            )
            .cast("int")
            .alias("rank_no"),
        )
    )

    month_index = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("marca").orderBy(month_index).rangeBetween(-1, -1)
    )
    ytd_window = Window.partitionBy("marca", year("month_start")).orderBy("month_start")
    return (
        lookup(counts_df, ranks_df, ["month_start", "row_count"], "inner")
        .withColumn(
            "previous_count",
            coalesce(F.sum(row_count).over(previous_month_window), lit(0)),
        )
        .withColumn("year_to_date", F.sum(row_count).over(ytd_window))
    )


def compute_brand_concentration(df: DataFrame) -> DataFrame:
    """Compute the Herfindahl index of brand shares and the top brand for each canton and class."""
    valid_df = parse_dated_rows(df, "canton", "marca", clase=cleaned("clase")).where(
        all_non_empty("marca")
    )
    market_total = F.sum("row_count")
    return (
        _count_by(valid_df, "canton", "clase", "marca")
        .groupBy("canton", "clase")
        .agg(
            market_total.alias("row_count"),
            count("*").alias("brand_count"),
            (F.sum(F.pow("row_count", 2)) / F.pow(market_total, 2)).alias(
                "concentration"
            ),
            commonest("marca").alias("top_marca"),
            (F.max("row_count") / market_total).alias("top_share"),
        )
    )


def rank_models(df: DataFrame) -> DataFrame:
    """Rank all models by volume, with their cumulative share and ABC classification."""
    row_count = col("row_count")
    running_count = col("rows_through")
    total = col("all_rows")
    counts_df = _count_by(
        parse_dated_rows(df, *MODEL_FIELDS).where(all_non_empty(*MODEL_FIELDS)),
        *MODEL_FIELDS,
    ).withColumn("scarcity", -row_count)
    ranked = OrderedGroups.of(counts_df, [], ["scarcity", *MODEL_FIELDS]).with_columns(
        rank_no=row_number(),
        rows_through=running_total(row_count),
        all_rows=group_total(row_count),
    )
    class_exprs = [
        when((running_count - row_count) * 100 < total * percent, name)
        for name, percent in VOLUME_CLASSES
    ]
    return ranked.frame.select(
        *MODEL_FIELDS,
        "row_count",
        "rank_no",
        (running_count / total).alias("cumulative_share"),
        coalesce(*class_exprs).alias("volume_class"),
    )


def build_launch_cohorts(df: DataFrame) -> DataFrame:
    """Group models into cohorts by the month first received, and track each cohort's monthly activity."""
    valid_df = parse_fields(
        df, *MODEL_FIELDS, month=utc_month(col("received_at"))
    ).where(all_non_empty(*MODEL_FIELDS))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every model is active in its first month, so the maximum active count equals the cohort size.
    cohort_size = (
        F.max("active_models")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_models")
    )
    return (
        _count_by(valid_df, *MODEL_FIELDS, "month")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*MODEL_FIELDS))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_models"), F.sum("row_count").alias("row_count"))
        .select(
            "cohort_month", "months_since", cohort_size, "active_models", "row_count"
        )
    )
