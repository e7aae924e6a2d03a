"""Estimation jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rodante.estimates import sampling, sketches
from rodante.registry.tables import registrations, require_received_at


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each dimension grows from month to month, without building it."""
    return sketches.estimate_dimension_growth(
        require_received_at(registrations(spark, data_dir))
    )


def approx_rolling_active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct models registered per province over a rolling 30-day window."""
    return sketches.estimate_rolling_active_models(
        require_received_at(registrations(spark, data_dir))
    )


def approx_appraisal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate appraisal quantiles for each province and the country."""
    return sketches.estimate_appraisal_quantiles(registrations(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the subcategories, brands, models and cantons that occur in at least 1% of rows."""
    return sketches.estimate_frequent_values(registrations(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of each province's rows for manual audit."""
    return sampling.draw_audit_sample(registrations(spark, data_dir))
