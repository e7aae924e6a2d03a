"""A monthly appraisal index adjusted for changes in the subcategory mix.

Log appraisals are modelled with subcategory and month fixed effects. Any number of subcategory
effects can be absorbed by demeaning within each subcategory (the Frisch-Waugh-Lovell theorem).
Spark aggregates the remaining normal equations, one per month, and only those are solved on the driver.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from rodante.functions.dates import utc_month
from rodante.operators.sizing import materialize, create_local_dataframe
from rodante.registry.readings import parse_fields

_SCHEMA = "month_start date, row_count bigint, price_index double"


def _normal_equations(monthly_df: DataFrame, months: list) -> DataFrame:
    """Return each month's row count, sum of demeaned log appraisals, and `overlap` with every month."""
    # Each subcategory partition has at most one row per month.
    category_window = Window.partitionBy("categoria")
    row_count = col("rows")
    category_count = col("category_rows")
    stats_df = monthly_df.withColumns(
        {
            "category_rows": F.sum(row_count).over(category_window),
            "category_logs": F.sum("logs").over(category_window),
            "rows_by_month": map_from_entries(
                collect_list(struct("month_start", row_count)).over(category_window)
            ),
        }
    )
    month_shares = transform(
        lit(months),
        lambda month: coalesce(try_element_at("rows_by_month", month), lit(0))
        / category_count,
    )
    return stats_df.groupBy("month_start").agg(
        F.sum(row_count).alias("rows"),
        F.sum(col("logs") - row_count * col("category_logs") / category_count).alias(
            "centred"
        ),
        Summarizer.sum(array_to_vector(month_shares), row_count.cast("double")).alias(
            "overlap"
        ),
    )


def _connected_to_first_month(overlap: np.ndarray) -> np.ndarray:
    """Return a mask of the months transitively connected to the first month through shared subcategories."""
    connected = np.arange(len(overlap)) == 0
    while ((reachable := (overlap[connected] > 0).any(axis=0)) != connected).any():
        connected = reachable
    return connected


def price_index(rows: DataFrame) -> DataFrame:
    """Return the index per month of receipt (first month = 100), or null for months not connected to the first."""
    monthly_df = materialize(
        parse_fields(
            rows, "categoria", "avaluo", month_start=utc_month(col("received_at"))
        )
        .where(col("categoria").isNotNull() & (col("avaluo") > 0))
        .groupBy("categoria", "month_start")
        .agg(count("*").alias("rows"), F.sum(log("avaluo")).alias("logs"))
    ).frame
    months = sorted(
        row.month_start for row in monthly_df.select("month_start").distinct().collect()
    )
    if not months:
        return create_local_dataframe(rows.sparkSession, [], _SCHEMA)

    equations = sorted(
        _normal_equations(monthly_df, months).collect(), key=lambda row: row.month_start
    )
    counts = [row.rows for row in equations]
    overlap = np.array([row.overlap.toArray() for row in equations])
    connected = _connected_to_first_month(overlap)
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(months))
    effects[free_indices] = np.linalg.solve(
        (np.diag(counts) - overlap)[np.ix_(free_indices, free_indices)],
        [equations[i].centred for i in free_indices],
    )
    index = [
        float(100 * np.exp(effect)) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]
    return create_local_dataframe(
        rows.sparkSession, list(zip(months, counts, index)), _SCHEMA
    )
