"""Entry points that run the matching jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rodante.ingest.code_lists import read_brand_list
from rodante.matching import spellings
from rodante.matching.vehicle_master import store_vehicle_master
from rodante.plans.star import FACT, VEHICULO, Mode, load_star
from rodante.registry import tables
from rodante.session import new_scratch_path


def brand_spelling_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest reference brand for each brand spelling missing from the reference list."""
    brands = tables.read(spark, data_dir, "brand_sheet")
    return spellings.suggest_brands(tables.registrations(spark, data_dir), brands)


def model_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the misspellings of each model name and pick its canonical spelling."""
    return spellings.cluster_model_spellings(tables.registrations(spark, data_dir))


def category_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subcategories that share models into product families."""
    return spellings.category_families(tables.registrations(spark, data_dir))


def vehicle_master_resolution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the conformed star schema, merge duplicate vehicle members, and remap the fact table's foreign keys.

    Returns each dimension member with its master record. `target` defaults to a new scratch directory.
    """
    target = target or new_scratch_path(spark, "warehouse")
    star = load_star(tables.registrations(spark, data_dir), target, Mode.CONFORMED)
    brands = read_brand_list(spark, tables.table_path(data_dir, "brand_sheet"))
    return store_vehicle_master(star[VEHICULO.name], star[FACT].frame, brands, target)
