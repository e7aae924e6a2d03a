"""Integrity, comparison and key drift checks for stored star schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from rodante.operators.dimension import (
    POSITION,
    Dimension,
    assign_surrogate_keys,
    first_occurrences,
)
from rodante.operators.lookup import null_safe_join
from rodante.operators.rows import sum_if, union_all
from rodante.operators.sizing import repartition_by_size
from rodante.operators.skew import preaggregate_hot_keys
from rodante.plans.refresh import read_published_star
from rodante.plans.star import FACT, Mode, StoredTables, with_dimension_attributes
from rodante.registry.fields import TECHNOLOGY_FIELDS, VEHICLE_FIELDS
from rodante.registry.readings import parse_fields
from rodante.session import map_concurrently

FACT_CONTENT_COLUMNS = (
    "categoria",
    *VEHICLE_FIELDS,
    *TECHNOLOGY_FIELDS,
    "canton",
    "fecha",
    "avaluo",
)


def _compute_dimension_stats(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    attributes = struct(*dim_df.drop(dimension.key).columns)
    return dim_df.agg(
        lit(dimension.name).alias("table_name"),
        count("*").alias("member_count"),
        coalesce(F.max(dimension.key), lit(0)).alias("max_key"),
        (count("*") - count_distinct(attributes)).alias("repeated_members"),
    )


def check_integrity(star: StoredTables) -> DataFrame:
    """Check each dimension for surrogate key gaps, duplicate or unused members, and orphan facts.

    The fact table is scanned once and aggregated to a count per key before any comparison.
    """
    dimensions = Mode.CONFORMED.dimensions
    fact_keys_df = star[FACT].frame.select(
        *[col(dim.key).alias(dim.name) for dim in dimensions]
    )
    references_df = fact_keys_df.unpivot([], None, "table_name", "key").withColumn(
        "is_fact", lit(True)
    )
    dim_key_dfs = [
        star[dim.name].frame.select(
            lit(dim.name).alias("table_name"),
            col(dim.key).alias("key"),
            lit(False).alias("is_fact"),
        )
        for dim in dimensions
    ]
    usage_df = (
        union_all([references_df, *dim_key_dfs])
        .groupBy("table_name", "key")
        .agg(
            count_if("is_fact").alias("facts"),
            count_if(~col("is_fact")).alias("members"),
        )
        .groupBy("table_name")
        .agg(
            count_if(col("facts") == 0).alias("unused_members"),
            sum_if(col("members") == 0, "facts").alias("orphan_facts"),
        )
    )
    stats_df = union_all(
        _compute_dimension_stats(star[dim.name].frame, dim) for dim in dimensions
    )
    return stats_df.join(usage_df, "table_name", "left").fillna(0)


def _denormalize_facts(star: StoredTables) -> DataFrame:
    """Join facts to their dimension attributes. `facts` is the number of fact rows each output row represents."""
    fact_df = star[FACT].frame
    counts_df = preaggregate_hot_keys(
        fact_df.withColumn("facts", lit(1)),
        fact_df.columns,
        lambda hot_df: hot_df.groupBy(*fact_df.columns).agg(
            F.sum("facts").alias("facts")
        ),
    )
    return with_dimension_attributes(counts_df, star, FACT_CONTENT_COLUMNS).select(
        *FACT_CONTENT_COLUMNS, "facts"
    )


def _estimate_denormalized_bytes(star: StoredTables) -> int:
    """Estimate the size of the denormalized fact table from each table's average row size."""
    return star[FACT].row_count * sum(
        table.total_bytes // max(table.row_count, 1) for table in star.values()
    )


def compare_stars(spark: SparkSession, old_target: str, new_target: str) -> DataFrame:
    """Return the denormalized facts whose counts (`old_rows`, `new_rows`) differ between two published star schemas.

    Facts are compared by dimension attributes, so surrogate keys and row order do not affect the result.
    """
    old_star = read_published_star(spark, old_target)
    new_star = read_published_star(spark, new_target)
    combined_df = (
        _denormalize_facts(old_star)
        .withColumn("is_new", lit(False))
        .union(_denormalize_facts(new_star).withColumn("is_new", lit(True)))
    )
    combined_df = repartition_by_size(
        combined_df,
        FACT_CONTENT_COLUMNS,
        _estimate_denormalized_bytes(old_star) + _estimate_denormalized_bytes(new_star),
    )
    is_new = col("is_new")
    counts = sum_if(~is_new, "facts").alias("old_rows"), sum_if(is_new, "facts").alias(
        "new_rows"
    )
    return (
        combined_df.groupBy(*FACT_CONTENT_COLUMNS)
        .agg(*counts)
        .where("old_rows <> new_rows")
    )


def compute_key_drift(
    old_df: DataFrame, new_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Report how a full refresh from `new_df` changes the surrogate keys of the dimension built from `old_df`.

    Return one row per member of the new dimension, with its old key for remapping saved extracts
    and its old row count for assessing the impact.
    """

    def build_members(df: DataFrame) -> DataFrame:
        parsed_df = parse_fields(df, POSITION, *dimension.identity)
        members_df = first_occurrences(
            parsed_df, dimension.identity, count("*").alias("rows")
        )
        return assign_surrogate_keys(members_df, dimension.key)

    old_dim_df, new_dim_df = map_concurrently(
        old_df.sparkSession, build_members, [old_df, new_df]
    )
    old_dim_df = old_dim_df.select(
        *dimension.identity, col(dimension.key).alias("old_key"), "rows"
    )
    new_dim_df = new_dim_df.select(
        *dimension.identity, col(dimension.key).alias("new_key")
    )
    drift = (
        when(col("old_key").isNull(), "added")
        .when(col("old_key") == col("new_key"), "same")
        .otherwise("moved")
    )
    return null_safe_join(new_dim_df, old_dim_df, dimension.identity, "left").select(
        "new_key",
        "old_key",
        drift.alias("drift"),
        coalesce("rows", lit(0)).alias("old_rows"),
    )
