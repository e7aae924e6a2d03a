"""Approximate aggregations using mergeable sketches. Tasks shuffle fixed-size sketches regardless of skew.

With only a few groups, a single task would have to merge a sketch from every input split.
Those aggregations use a two-level merge instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from rodante.functions.dates import utc_day, utc_month
from rodante.functions.text import all_non_empty
from rodante.registry.fields import MODEL_FIELDS, TECHNOLOGY_FIELDS, VEHICLE_FIELDS
from rodante.registry.readings import cleaned, parse_fields

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# The error in frequent-value counts is below 4 * row count / MAX_TRACKED_VALUES.
MAX_TRACKED_VALUES = 4096
SPLITS_PER_MERGE = 512

PERCENTILE_NUMBERS = (10, 25, 50, 75, 90, 99)
FREQUENT_FIELDS = ("categoria", "marca", "modelo", "canton")


def _merge_group() -> Column:
    return floor(spark_partition_id() / SPLITS_PER_MERGE).alias("merge_group")


def _member_hash(*columns: str) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *[col(name).isNull() for name in columns])


def _distinct_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, REGISTER_BITS)


def _estimate_distinct_over(window: WindowSpec) -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch").over(window))


def estimate_dimension_growth(df: DataFrame) -> DataFrame:
    """Estimate each dimension's monthly and cumulative cardinality, by month received."""
    dimension_keys = {
        "vehiculo": _member_hash(*VEHICLE_FIELDS),
        "tecnologia": _member_hash(*TECHNOLOGY_FIELDS),
        "ubicacion": _member_hash("canton_raw"),
        "registro": col("record_code"),
    }
    cumulative_window = Window.partitionBy("dimension_name").orderBy("month_start")
    return (
        parse_fields(
            df,
            *VEHICLE_FIELDS,
            *TECHNOLOGY_FIELDS,
            "canton_raw",
            "record_code",
            month_start=utc_month(col("received_at")),
        )
        .select("*", _merge_group())
        .groupBy("month_start", "merge_group")
        .agg(
            *[_distinct_sketch(key).alias(name) for name, key in dimension_keys.items()]
        )
        .unpivot("month_start", list(dimension_keys), "dimension_name", "sketch")
        .groupBy("dimension_name", "month_start")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "dimension_name",
            "month_start",
            hll_sketch_estimate("sketch").alias("month_members"),
            _estimate_distinct_over(cumulative_window).alias("members_to_date"),
        )
    )


def estimate_rolling_active_models(df: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct model count over the last `days` days, for each province and day with data."""
    rolling_window = (
        Window.partitionBy("provincia_nombre")
        .orderBy(unix_date("fecha"))
        .rangeBetween(1 - days, 0)
    )
    return (
        parse_fields(
            df, "provincia_nombre", *MODEL_FIELDS, fecha=utc_day(col("received_at"))
        )
        .where(all_non_empty(*MODEL_FIELDS))
        .groupBy("provincia_nombre", "fecha")
        .agg(_distinct_sketch(xxhash64(*MODEL_FIELDS)).alias("sketch"))
        .select(
            "provincia_nombre",
            "fecha",
            _estimate_distinct_over(rolling_window).alias("active_models"),
        )
    )


def estimate_appraisal_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILE_NUMBERS
) -> DataFrame:
    """Estimate percentiles of positive appraisals, per province and overall (`TOTAL`)."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = kll_sketch_get_quantile_double("sketch", lit(fractions))
    exploded_quantiles = inline(arrays_zip(lit(list(percentiles)), quantiles)).alias(
        "percentile_no", "avaluo"
    )
    return (
        parse_fields(df, "provincia_nombre", "avaluo")
        .where(col("avaluo") > 0)
        .select("*", _merge_group())
        .groupBy("provincia_nombre", "merge_group")
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_double("avaluo", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .rollup("provincia_nombre")
        .agg(
            F.sum("rows").alias("row_count"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
        .select("provincia_nombre", "row_count", exploded_quantiles)
        .select("provincia_nombre", "percentile_no", "row_count", "avaluo")
        .fillna({"provincia_nombre": "TOTAL"})
    )


def estimate_frequent_values(
    df: DataFrame, fields: Sequence[str] = FREQUENT_FIELDS, support: float = 0.01
) -> DataFrame:
    """Return cleaned values with a relative frequency of at least `support`, with estimated counts.

    The threshold is 75% of `support`, so sketch error can neither exclude a qualifying value
    nor include one whose frequency is below half of `support`.
    """
    top_k = int(2 / support)
    max_tracked = max(MAX_TRACKED_VALUES, 10 * top_k)
    sketches = [
        expr(f"approx_top_k_accumulate({name}, {max_tracked})").alias(name)
        for name in fields
    ]
    top_values = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        parse_fields(df, **{name: coalesce(cleaned(name), lit("")) for name in fields})
        .select("*", _merge_group())
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("rows").alias("all_rows"), top_values.alias("leaders"))
        .select(
            "all_rows",
            "field_name",
            inline("leaders").alias("field_value", "estimated_rows"),
        )
        .where(
            all_non_empty("field_value")
            & (col("estimated_rows") >= 0.75 * support * col("all_rows"))
        )
        .drop("all_rows")
    )
