"""Audit the rows that the fact load drops or duplicates when it joins on raw values (`Mode.RAW`).

The dimensions are built from the same rows as the fact table, and cleaning is idempotent.
Lookup failures can therefore be detected from the row alone, so none of these audits needs a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from rodante.operators.rows import select_once, sum_if
from rodante.registry.readings import (
    cleaned,
    month_first,
    province,
    raw,
    stripped,
    parse_fields,
)

REJECTS_TABLE = "FACT_REJECTS"


def lookup_failure_flags() -> dict[str, Column]:
    """Return a failure flag for each dimension lookup that can fail on a source row. Flags are never null."""
    return {
        "no_vehicle": ~raw("pais").eqNullSafe(cleaned("pais")),
        "no_location": ~raw("canton").eqNullSafe(stripped("canton")),
        "no_date": month_first("fecha_proceso").isNull(),
    }


def is_rejected() -> Column:
    """Return a predicate that is true for source rows dropped by the fact load."""
    no_vehicle, no_location, no_date = lookup_failure_flags().values()
    return no_vehicle | no_location | no_date


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the unmodified source rows that the fact load drops, with a flag per failed lookup."""
    failure_flags = lookup_failure_flags()
    return select_once(df.withColumns(failure_flags), "*").where(
        " OR ".join(failure_flags)
    )


def reconcile_row_counts(df: DataFrame) -> DataFrame:
    """Reconcile counts per province: source rows - rejects (by first failed lookup) + fan-out = fact rows."""
    no_vehicle, no_location, no_date = map(col, lookup_failure_flags())
    count_conditions = {
        "source_rows": lit(True),
        "lost_vehicle": no_vehicle,
        "lost_location": ~no_vehicle & no_location,
        "lost_date": ~no_vehicle & ~no_location & no_date,
    }
    per_spelling_df = (
        parse_fields(df, "canton", "canton_raw", **lookup_failure_flags())
        .groupBy("canton", "canton_raw")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    totals = [F.sum(name).alias(name) for name in count_conditions]
    per_canton_df = per_spelling_df.groupBy("canton").agg(
        count("*").alias("spellings"), *totals
    )
    matched_count = (
        col("source_rows")
        - col("lost_vehicle")
        - col("lost_location")
        - col("lost_date")
    )
    return per_canton_df.groupBy(province().alias("provincia_nombre")).agg(
        *totals,
        F.sum(matched_count * (col("spellings") - 1)).alias("gained_rows"),
        F.sum(matched_count * col("spellings")).alias("fact_rows"),
    )


def padded_cantons(df: DataFrame) -> DataFrame:
    """Find cantons with whitespace-padded variants and count the rows their lookups would drop or add."""
    is_exact = col("canton_raw") == col("canton")
    return (
        parse_fields(
            df.groupBy("canton").agg(count("*").alias("row_count")),
            "canton",
            "canton_raw",
            "row_count",
        )
        .groupBy("canton")
        .agg(
            count("*").alias("spellings"),
            sum_if(is_exact).alias("exact_rows"),
            sum_if(~is_exact).alias("padded_rows"),
        )
        .where(col("padded_rows") > 0)
        .withColumn("surplus_rows", col("exact_rows") * (col("spellings") - 1))
    )
