"""Impute missing appraisals and classes from similar vehicles.

Both models use hierarchical backoff: they predict from the most specific matching group of training
rows and fall back to broader groups for rarer vehicles. Each model is a set of aggregate tables,
which scales to codes with millions of distinct values and is independent of data partitioning.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    nullif,
    percentile,
    when,
)

from rodante.functions.dates import utc_minute
from rodante.operators.dimension import POSITION
from rodante.operators.lookup import lookup
from rodante.operators.rows import commonest
from rodante.operators.sizing import Measured, materialize
from rodante.registry.readings import cleaned, parse_fields
from rodante.session import map_concurrently


class Level(NamedTuple):
    """A backoff level: the grouping columns and the minimum number of training rows per group."""

    inputs: tuple[str, ...]
    least_rows: int


APPRAISAL_LEVELS = (
    Level(("categoria", "marca"), 1),
    Level(("marca", "modelo", "anio_modelo"), 1),
    Level(("marca", "clase", "engine", "anio_modelo"), 2),
    Level(("clase", "engine", "anio_modelo"), 3),
    Level(("clase",), 3),
)
CLASS_LEVELS = (
    Level(
        (
            "marca",
            "pais",
            "anio_modelo",
            "tipo",
            "tipo_combustible",
            "cilindraje",
            "price",
        ),
        1,
    ),
    Level(("marca", "pais", "tipo", "tipo_combustible", "cilindraje"), 1),
    Level(("marca", "tipo", "engine", "price"), 2),
    Level(("tipo", "engine", "price"), 3),
    Level(("tipo", "engine"), 3),
    Level(("marca",), 3),
)

# Appraisals are quantized into log-scale buckets 0.5% apart. The range of a double spans fewer
# than 300,000 buckets, which bounds the memory an exact median needs per group.
LOG_STEP = 0.005
_MAX_LOG = 700.0

# Log-scale bucket widths for grouping similar engine sizes and prices.
ENGINE_STEP = 0.4
PRICE_STEP = 0.25


def _log_bucket(amount: Column, bucket_width: float) -> Column:
    return floor(log(amount) / bucket_width + 0.5)


def _with_holdout_split(rows: DataFrame) -> DataFrame:
    """Add `row_role`, assigning a fifth of the labelled rows to the holdout set by minute of receipt."""
    is_holdout = utc_minute(col("received_at")) % 5 == 0
    role = (
        when(col("label").isNull(), "imputed")
        .when(is_holdout, "holdout")
        .otherwise("train")
    )
    return rows.withColumn("row_role", role)


def _predict(rows: DataFrame, levels: Sequence[Level], label_agg: Column) -> DataFrame:
    """Return a `prediction` per row: `label_agg` over the training labels at the first matching level."""
    feature_cols = list(
        dict.fromkeys(name for level in levels for name in level.inputs)
    )
    training_label = when(col("row_role") == "train", col("label")).alias("label")
    counts_df = materialize(
        rows.groupBy(*feature_cols, training_label).agg(count("*").alias("row_count"))
    ).frame

    def aggregate_labels(group_cols: Sequence[str]) -> DataFrame:
        # A shared null feature doesn't imply similarity, so these rows back off instead of forming a group.
        non_null_df = counts_df.dropna(subset=[*group_cols, "label"])
        labels_df = non_null_df.groupBy(*group_cols, "label").agg(
            F.sum("row_count").alias("row_count")
        )
        return labels_df.groupBy(*group_cols).agg(
            label_agg.alias("estimate"), F.sum("row_count").alias("support")
        )

    def fit(level: Level) -> Measured:
        return materialize(
            aggregate_labels(level.inputs)
            .where(col("support") >= level.least_rows)
            .drop("support")
        )

    *level_tables, global_table = map_concurrently(
        rows.sparkSession, fit, [*levels, Level((), 1)]
    )
    prediction_type = global_table.frame.schema["estimate"].dataType
    predictions_df = (
        counts_df.select(*feature_cols)
        .distinct()
        .withColumn("prediction", lit(None).cast(prediction_type))
    )
    for level, table in zip(levels, level_tables):
        predictions_df = lookup(
            predictions_df, table, level.inputs, keys_from=counts_df
        )
        predictions_df = predictions_df.withColumn(
            "prediction", coalesce("prediction", "estimate")
        ).drop("estimate")
    if global_table.row_count:
        predictions_df = predictions_df.fillna(
            {"prediction": global_table.frame.first().estimate}
        )
    return lookup(
        rows.select(POSITION, "row_role", *feature_cols), predictions_df, feature_cols
    )


def _build_features(rows: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Return the cleaned `text_cols` along with the numeric features and their log-scale buckets."""
    parsed_df = parse_fields(
        rows,
        POSITION,
        "received_at",
        "avaluo",
        "cilindraje",
        **{name: cleaned(name) for name in text_cols}
    )
    return parsed_df.withColumns(
        {
            "price": _log_bucket(col("avaluo"), PRICE_STEP),
            "engine": _log_bucket(col("cilindraje") + 1, ENGINE_STEP),
        }
    )


def impute_appraisals(rows: DataFrame) -> DataFrame:
    """Return a positive `predicted_avaluo` for every row, using the median appraisal of similar vehicles."""
    features_df = _build_features(
        rows, ["categoria", "marca", "modelo", "anio_modelo", "clase"]
    )
    labelled_df = _with_holdout_split(
        features_df.withColumn("label", _log_bucket(col("avaluo"), LOG_STEP))
    )
    predictions_df = _predict(
        labelled_df, APPRAISAL_LEVELS, percentile("label", 0.5, col("row_count"))
    )
    log_value = coalesce("prediction", lit(0.0)) * LOG_STEP
    clipped_log_value = greatest(least(log_value, lit(_MAX_LOG)), lit(-_MAX_LOG))
    return predictions_df.select(
        POSITION, "row_role", exp(clipped_log_value).alias("predicted_avaluo")
    )


def impute_classes(rows: DataFrame) -> DataFrame:
    """Return a `predicted_clase` for every row: the most frequent class among similar brands, engines and prices."""
    features_df = _build_features(
        rows, ["marca", "pais", "anio_modelo", "tipo", "tipo_combustible", "clase"]
    )
    labelled_df = _with_holdout_split(
        features_df.withColumn("label", nullif("clase", lit("")))
    )
    predictions_df = _predict(labelled_df, CLASS_LEVELS, commonest("label"))
    return predictions_df.select(
        POSITION, "row_role", col("prediction").alias("predicted_clase")
    )
