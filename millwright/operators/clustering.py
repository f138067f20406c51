"""K-means clustering of asset labels. The clusters describe historical data and are not predictive."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations

import pandas as pd
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    isnotnull,
    lit,
)

from millwright.functions.money import order_totals, sum_or_zero
from millwright.model import QUANTITY_TYPE
from millwright.operators.frames import create_literal_df
from millwright.operators.kmeans import TrainingData, training_points
from millwright.operators.labels import unrounded_mean, with_z_scores
from millwright.session import run_in_parallel
from millwright.sources.scratch import write_scratch

PROFILE_FEATURES = (
    "order_count",
    "quantity_sum",
    "total_value",
    "mean_value",
    "active_months",
)

# A fit has converged when no centroid moves further than this many standard deviations.
_TOLERANCE = 1e-3
_COMPARISON_SCHEMA = (
    "cluster_count int, within_sum_of_squares double, silhouette double, stability double, "
    "smallest_cluster bigint, largest_cluster bigint, converged boolean, recommended boolean"
)
# Minimum mean adjusted Rand index between initializations for a cluster count to be considered stable.
_STABILITY_THRESHOLD = 0.8


def build_asset_profiles(orders: DataFrame) -> DataFrame:
    """Compute five metrics per label and assemble their z-scores into the `features` vector."""
    profiles = (
        orders.where(isnotnull("asset_label"))
        .groupBy("asset_label")
        .agg(
            *order_totals(),
            sum_or_zero("quantity").cast(QUANTITY_TYPE).alias("quantity_sum"),
            count_distinct("order_year", "order_month")
            .cast("int")
            .alias("active_months"),
        )
        .withColumn("mean_value", unrounded_mean())
    )
    feature_columns = {f"z_{name}": col(name) for name in PROFILE_FEATURES}
    # Round off floating-point noise, which depends on the order in which partitions were summed.
    features = array_to_vector(
        array(*(F.round(name, 9) for name in feature_columns))
    ).alias("features")
    return with_z_scores(profiles, **feature_columns).select(
        "asset_label", *PROFILE_FEATURES, features
    )


def cluster_assets(
    orders: DataFrame, clusters: int = 3, seed: int = 42, starts: int = 10
) -> DataFrame:
    """Return each label's profile with its `cluster_id` from the lowest-cost of `starts` k-means fits.

    Clusters are numbered in ascending order of their centroid's total value.
    """
    profiles = write_scratch(build_asset_profiles(orders))
    with training_points(profiles, "asset_label", clusters) as points:
        best_fit = points.fit(clusters, range(seed, seed + starts), _TOLERANCE)[0]
    assignments = best_fit.assign(profiles.rows, "cluster_id").drop("features")
    if best_fit.model is None:
        return assignments
    values = [
        centroid[PROFILE_FEATURES.index("total_value")]
        for centroid in best_fit.model.clusterCenters()
    ]
    ids_by_value = lit(sorted(range(len(values)), key=values.__getitem__))
    return assignments.withColumn(
        "cluster_id", (array_position(ids_by_value, col("cluster_id")) - 1).cast("int")
    )


def compare_cluster_counts(
    orders: DataFrame,
    counts: Sequence[int] = (2, 3, 4, 5, 6),
    seeds: Sequence[int] = (42, 43, 44),
) -> DataFrame:
    """Evaluate k-means on the asset profiles and return one row of metrics per cluster count.

    Reports the best fit's within-cluster sum of squares and silhouette (squared Euclidean distance), and
    stability as the mean adjusted Rand index between initializations. The count with the highest silhouette
    is `recommended`, with stable counts taking precedence.
    """
    spark = orders.sparkSession
    profiles = write_scratch(build_asset_profiles(orders))
    with training_points(profiles, "asset_label", max(counts)) as points:
        feasible_counts = [count for count in counts if count <= points.variety]
        scores = run_in_parallel(
            spark,
            *(
                partial(_evaluate_cluster_count, points, count, seeds)
                for count in feasible_counts
            ),
        )
    candidates = [score for score in scores if score["silhouette"] is not None]
    best = max(
        candidates,
        key=lambda s: (s["stability"] >= _STABILITY_THRESHOLD, s["silhouette"]),
        default=None,
    )
    return create_literal_df(
        spark,
        [score | {"recommended": score is best} for score in scores],
        _COMPARISON_SCHEMA,
    )


def _evaluate_cluster_count(
    points: TrainingData, clusters: int, seeds: Sequence[int]
) -> dict:
    fits = points.fit(clusters, seeds, _TOLERANCE)
    prediction_cols = [f"start_{i}" for i in range(len(fits))]
    assignments = points.rows
    for prediction_col, fit in zip(prediction_cols, fits, strict=True):
        assignments = fit.assign(assignments, prediction_col)
    # Safe to collect: one row per combination of cluster ids, regardless of the number of points.
    contingency = assignments.groupBy(*prediction_cols).count().toPandas()
    sizes = contingency.groupby(prediction_cols[0])["count"].sum()
    ari_scores = [
        _adjusted_rand_index(contingency, *pair)
        for pair in combinations(prediction_cols, 2)
    ]
    return {
        "cluster_count": clusters,
        "within_sum_of_squares": fits[0].cost,
        "silhouette": (
            ClusteringEvaluator(predictionCol=prediction_cols[0]).evaluate(assignments)
            if len(sizes) > 1
            else None
        ),
        "stability": sum(ari_scores) / len(ari_scores) if ari_scores else 1.0,
        "smallest_cluster": int(sizes.min()),
        "largest_cluster": int(sizes.max()),
        "converged": all(fit.converged for fit in fits),
    }


def _adjusted_rand_index(contingency: pd.DataFrame, col_a: str, col_b: str) -> float:
    """Compute the adjusted Rand index of two clusterings: 1 for full agreement, near 0 for chance agreement."""

    def count_pairs(*starts: str) -> int:
        return sum(
            math.comb(int(size), 2)
            for size in contingency.groupby(list(starts))["count"].sum()
        )

    expected = (
        count_pairs(col_a)
        * count_pairs(col_b)
        / max(math.comb(int(contingency["count"].sum()), 2), 1)
    )
    maximum = (count_pairs(col_a) + count_pairs(col_b)) / 2
    return (
        1.0
        if maximum == expected
        else (count_pairs(col_a, col_b) - expected) / (maximum - expected)
    )
