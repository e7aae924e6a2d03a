"""Match misspelled brands and models, and group subcategories into families by shared models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rodante.functions.text import all_non_empty
from rodante.ingest.code_lists import deduplicate_sheet
from rodante.operators.components import connected_components, relabel
from rodante.operators.dimension import FIRST_POSITION, POSITION, first_occurrences
from rodante.operators.lookup import lookup
from rodante.operators.rows import commonest, first_per_key
from rodante.operators.sizing import materialize
from rodante.operators.spelling import edit_distance_join, single_edit_edges
from rodante.registry.fields import MODEL_FIELDS
from rodante.registry.readings import parse_fields


def suggest_brands(
    registrations: DataFrame, brand_sheet: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each brand missing from `brand_sheet` with the closest reference brand within `max_distance` edits, if any."""
    reference = materialize(
        deduplicate_sheet(brand_sheet, "marca", "marca").select("marca")
    )
    brand_counts = (
        parse_fields(registrations.groupBy("marca").count(), "marca", "count")
        .where(all_non_empty("marca"))
        .groupBy("marca")
        .agg(F.sum("count").alias("row_count"))
    )
    unmatched = materialize(
        lookup(brand_counts, reference, ["marca"], "left_anti")
    ).frame
    candidates = edit_distance_join(
        unmatched.select("marca"),
        "marca",
        reference.frame.toDF("suggestion"),
        "suggestion",
        max_distance,
    )
    return unmatched.join(
        first_per_key(candidates, ["marca"], ["edit_distance", "suggestion"]),
        "marca",
        "left",
    )


def _with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each node's connected component, using `FIRST_POSITION` as the node id."""
    labelled = relabel(
        nodes.withColumn("component", col(FIRST_POSITION)),
        "component",
        connected_components(edges),
    )
    return lookup(
        labelled, labelled.groupBy("component").agg(*aggregates), ["component"], "inner"
    )


def cluster_model_spellings(registrations: DataFrame) -> DataFrame:
    """Cluster each brand's model names transitively by single-character edits that leave digits unchanged.

    Digits must match because `1.6` and `1.8` are different engines, not a typo. A cluster's
    canonical spelling is the one with the most rows.
    """
    with_model = parse_fields(registrations, POSITION, *MODEL_FIELDS).where(
        all_non_empty(*MODEL_FIELDS)
    )
    models = materialize(
        first_occurrences(with_model, MODEL_FIELDS, count("*").alias("row_count"))
    ).frame
    return _with_component_aggregates(
        models,
        single_edit_edges(models, FIRST_POSITION, "modelo", within=["marca"]),
        commonest("modelo").alias("standard_modelo"),
        count("*").alias("cluster_size"),
    ).select(*MODEL_FIELDS, "row_count", "standard_modelo", "cluster_size")


def category_families(registrations: DataFrame) -> DataFrame:
    """Assign each subcategory to a family: the connected component of subcategories linked by shared models.

    The graph is bipartite, with models as nodes too, so a model in a million subcategories adds a
    million edges rather than one per pair of subcategories.
    """
    categorized = parse_fields(
        registrations, POSITION, "categoria", *MODEL_FIELDS
    ).where(col("categoria").isNotNull())
    usage = materialize(
        first_occurrences(
            categorized, ["categoria", *MODEL_FIELDS], count("*").alias("rows")
        )
    ).frame
    categories = materialize(
        usage.groupBy("categoria").agg(
            F.min(FIRST_POSITION).alias(FIRST_POSITION), F.sum("rows").alias("rows")
        )
    )
    # A node's id is its first row position. If a model id and a subcategory id collide, the two are linked anyway.
    with_model = usage.where(all_non_empty(*MODEL_FIELDS))
    models = with_model.groupBy(*MODEL_FIELDS).agg(F.min(FIRST_POSITION).alias("b"))
    with_category_node = lookup(
        with_model, categories.select("categoria", a=FIRST_POSITION), ["categoria"]
    )
    return _with_component_aggregates(
        categories.frame,
        lookup(with_category_node, models, MODEL_FIELDS),
        F.min("categoria").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("rows").alias("family_rows"),
    ).select("categoria", "family_id", "family_size", "family_rows")
