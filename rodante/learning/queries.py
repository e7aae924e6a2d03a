"""Jobs that train and apply the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rodante.learning.forecast import backtest_intake
from rodante.learning.imputation import impute_appraisals, impute_classes
from rodante.learning.price_index import price_index
from rodante.learning.segments import market_segments
from rodante.registry.tables import registrations, require_received_at


def appraisal_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every row's appraisal, reserving a labelled holdout set for evaluation."""
    return impute_appraisals(require_received_at(registrations(spark, data_dir)))


def vehicle_class_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every row's class, reserving a labelled holdout set for evaluation."""
    return impute_classes(require_received_at(registrations(spark, data_dir)))


def vehicle_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the subcategories into eight segments by appraisal and engine size."""
    return market_segments(registrations(spark, data_dir))


def appraisal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly appraisal index, holding the vehicle mix constant."""
    return price_index(require_received_at(registrations(spark, data_dir)))


def daily_intake_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily intake forecast per province against the last four weeks of actual counts."""
    return backtest_intake(require_received_at(registrations(spark, data_dir)))
