"""Cluster subcategories into market segments using k-means on appraisal and engine size."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    hypot,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from rodante.operators.sizing import materialize
from rodante.registry.readings import parse_fields

FEATURES = ("log_avaluo", "log_cilindraje")

# Means of equal values can differ by rounding error. Treat standard deviations and distances below this as zero.
_EPSILON = 1e-9

Centres = Sequence[Sequence[float]]


def _standardise_features(df: DataFrame) -> Column:
    moments = df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    return array(
        *[
            (col(name) - mean) / stddev if stddev > _EPSILON else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        ]
    )


def _nearest_centre(centres: Centres) -> Column:
    def distance(centre: Sequence[float]) -> Column:
        return hypot(
            *[col("features")[axis] - value for axis, value in enumerate(centre)]
        )

    return array_min(
        array(
            *[
                struct(distance(centre).alias("distance"), lit(index).alias("centre"))
                for index, centre in enumerate(centres)
            ]
        )
    )


def _reseed_empty_clusters(
    features_df: DataFrame, centres: Centres, num_clusters: int
) -> Centres:
    """Reseed each cluster that k-means left empty with the point farthest from its nearest centre."""
    while True:
        farthest_per_cluster = (
            features_df.select("features", _nearest_centre(centres).alias("nearest"))
            .groupBy("nearest.centre")
            .agg(F.max(struct("nearest.distance", "features")).alias("worst"))
            .collect()
        )
        centres = [centres[cluster.centre] for cluster in farthest_per_cluster]
        farthest = max(cluster.worst for cluster in farthest_per_cluster)
        if len(centres) == num_clusters or farthest.distance <= _EPSILON:
            return centres
        centres.append(farthest.features)


def market_segments(rows: DataFrame, segments: int = 8, seed: int = 0) -> DataFrame:
    """Return each subcategory's mean log appraisal, mean log displacement and segment, numbered by appraisal."""
    is_valid = (
        col("categoria").isNotNull() & (col("avaluo") > 0) & (col("cilindraje") >= 0)
    )
    categories = materialize(
        parse_fields(rows, "categoria", "avaluo", "cilindraje")
        .where(is_valid)
        .groupBy("categoria")
        .agg(
            avg(log("avaluo")).alias("log_avaluo"),
            avg(log1p("cilindraje")).alias("log_cilindraje"),
        )
    )
    if not categories.row_count:
        return categories.frame.withColumn("segment_no", lit(1))

    features_df = categories.frame.withColumn(
        "features", _standardise_features(categories.frame)
    )
    vectors_df = features_df.select(array_to_vector(col("features")).alias("features"))
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=2e-3).fit(vectors_df)
    centres = _reseed_empty_clusters(
        features_df, [centre.tolist() for centre in model.clusterCenters()], segments
    )
    return features_df.select(
        "categoria",
        *FEATURES,
        (_nearest_centre(sorted(centres))["centre"] + 1).alias("segment_no")
    )
