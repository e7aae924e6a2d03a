"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rodante.registry.tables import registrations, require_received_at
from rodante.reports import distributions, market, volumes


def registration_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registrations and appraisals for every combination of brand, province, fuel and quarter."""
    return volumes.cube(registrations(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up registrations, distinct vehicles and appraised value from canton to province to country."""
    return volumes.rollup_by_geography(registrations(spark, data_dir))


def fuel_band_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate fuel and quarter against engine size."""
    return volumes.pivot_fuel_by_engine_size(registrations(spark, data_dir))


def daily_registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations for every calendar day, with a 7-day moving average and a running total."""
    return volumes.compute_daily_trend(registrations(spark, data_dir))


def unusual_intake_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume anomalies (`closed`, `slow`, `rush`), which may indicate a missing or duplicate delivery."""
    return volumes.unusual_intake_days(
        require_received_at(registrations(spark, data_dir))
    )


def top_models_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each province's ten most registered models."""
    return market.get_top_models(registrations(spark, data_dir))


def brand_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each brand's market share and rank by month."""
    return market.compute_monthly_brand_shares(registrations(spark, data_dir))


def canton_brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure brand concentration for each canton and vehicle class."""
    return market.compute_brand_concentration(registrations(spark, data_dir))


def model_volume_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by registration volume and assign ABC classes."""
    return market.rank_models(registrations(spark, data_dir))


def model_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active models by launch cohort and months since launch."""
    return market.build_launch_cohorts(
        require_received_at(registrations(spark, data_dir))
    )


def appraisal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact appraisal percentiles by class and engine size."""
    return distributions.compute_appraisal_percentiles(registrations(spark, data_dir))


def purchase_to_registration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in days between purchase and registration."""
    return distributions.compute_registration_lag(registrations(spark, data_dir))


def province_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle transfers between provinces."""
    return distributions.count_transfer_flows(
        require_received_at(registrations(spark, data_dir))
    )
