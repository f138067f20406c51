"""Validate sketches against exact results, clustering against synthetic data and predictions against holdout labels."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, mode, when

from millwright.operators import clustering
from millwright.operators.kmeans import KMeansFit
from millwright.operators.maintenance import filter_maintenance_orders
from millwright.operators.profiles import estimate_quantiles
from millwright.operators.sectors import suggest_sectors
from millwright.operators.topics import cluster_texts
from millwright.queries import catalog
from millwright.sources.tables import read_orders
from tests.support.compare import assert_rows
from tests.support.tables import order, read_stored_rows


def test_approx_quantiles_are_observed_values_within_rank_error(dataset):
    groups = defaultdict(list)
    for row in sorted(
        read_stored_rows(dataset[1], "work_orders"), key=lambda row: row["total_value"]
    ):
        groups[row["order_year"], row["order_type"], row["sector"]].append(
            row["total_value"]
        )
    rows = catalog()["approx_value_quantiles"](*dataset).collect()
    assert_rows(
        [row[:5] for row in rows],
        [(*key, p, len(v)) for key, v in groups.items() for p in (50, 80, 95, 99)],
    )
    for row in rows:
        values = groups[row[:3]]
        rank = row.order_count * row.percentile / 100
        tolerance = row.order_count / 1000 + 1
        min_rank = bisect_left(values, row.approx_value) + 1
        max_rank = bisect_right(values, row.approx_value)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= rank <= max_rank + tolerance
        )


def test_approx_quantiles_stay_within_error_bound_when_group_exceeds_sketch_size(spark):
    size = 200_003
    values_df = spark.range(size).select(
        (col("id") * 7919 % size + 1).cast("decimal(18,2)").alias("total_value")
    )
    for row in estimate_quantiles(values_df, []).collect():
        assert (
            abs(float(row.approx_value) - size * row.percentile / 100)
            <= size / 1000 + 1
        )


def test_approx_distinct_counts_are_within_five_percent(dataset):
    groups = defaultdict(list)
    for row in read_stored_rows(dataset[1], "work_orders"):
        for period in (
            (row["order_year"], row["order_month"]),
            (row["order_year"], None),
            (None, None),
        ):
            for column in ("asset_label", "provider", "control_number"):
                groups[*period, column] += [] if row[column] is None else [row[column]]
    rows = catalog()["approx_distinct_profile"](*dataset).collect()
    assert_rows(
        [row[:4] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        exact_count = len(set(groups[row[:3]]))
        assert abs(row.approx_distinct - exact_count) <= exact_count * 0.05


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def converged_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    """Return the final within-cluster sum of squares of a single k-means++ run with k=3."""
    centroids = points[[rng.integers(len(points))]]
    for _ in range(2):
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
        )
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_asset_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    rows = catalog()["cluster_asset_profiles"](spark, sample_dir).collect()
    orders_df = filter_maintenance_orders(read_orders(spark, sample_dir))
    orders_by_asset = defaultdict(list)
    for row in orders_df.filter("asset_label IS NOT NULL").collect():
        orders_by_asset[row.asset_label].append(row)
    expected_profiles = [
        (
            label,
            len(group),
            sum(row.quantity or 0 for row in group),
            total,
            float(total / len(group)),
            len(months),
        )
        for label, group in orders_by_asset.items()
        for total, months in [
            (sum(row.total_value for row in group), {row.order_month for row in group})
        ]
    ]
    assert_rows([row[:-1] for row in rows], expected_profiles)

    features = np.array([row[1:-1] for row in rows], float)
    clusters = np.array([row.cluster_id for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = squared_distances(points, centroids)
    rng = np.random.default_rng(0)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    median_cost = np.median([converged_cost(points, rng) for _ in range(21)])
    assert np.choose(clusters, distances.T).sum() <= 1.05 * median_cost
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert_rows(clustering.cluster_assets(orders_df.repartition(5)), rows)


@pytest.mark.parametrize(
    "values", [[], ["1"], ["1", "1", "9"], ["1"] * 60 + ["2", "9"]]
)
def test_asset_cluster_count_is_capped_by_distinct_profiles(tables, values):
    orders_df = tables(
        "work_orders",
        [order(i, value, asset_label=str(i)) for i, value in enumerate(values)],
    )
    actual = {
        (row.total_value, row.cluster_id)
        for row in clustering.cluster_assets(orders_df, starts=2).collect()
    }
    assert actual == {
        (int(value), cluster) for cluster, value in enumerate(sorted(set(values)))
    }


def test_recommends_true_cluster_count_for_synthetic_data(tables):
    rng = Random(1)
    profiles = {"cheap": (1, 100), "dear": (1, 9000), "frequent": (9, 100)}
    rows = [
        order(0, value + rng.randrange(20), month, asset_label=f"{profile} {i}")
        for profile, (months, value) in profiles.items()
        for i in range(25)
        for month in range(1, months + 1)
    ]
    scores = sorted(
        clustering.compare_cluster_counts(
            tables("work_orders", rows), counts=(2, 3, 4)
        ).collect()
    )
    (best,) = [score for score in scores if score.recommended]
    assert (
        best.cluster_count,
        best.stability,
        best.smallest_cluster,
        best.largest_cluster,
    ) == (3, 1.0, 25, 25)
    assert (
        best.silhouette > 0.99
        and best.within_sum_of_squares < scores[0].within_sum_of_squares / 100
    )


def test_select_cluster_count_compares_each_count_and_recommends_one(spark, sample_dir):
    scores = catalog()["select_cluster_count"](spark, sample_dir).collect()
    assert sorted(score.cluster_count for score in scores) == [2, 3, 4, 5, 6]
    assert sum(score.recommended for score in scores) == 1 and all(
        -1 <= score.silhouette <= 1 for score in scores
    )


def test_text_clustering_recovers_synthetic_topics_without_truncating_text(tables):
    rng, filler = Random(2), "no local " * 3000
    topics = {
        "geral": ["solda", "trinca", "pé", "6205"],
        "empanados": ["motor", "queimado", "rebobinar", "cabo"],
    }
    rows = [
        order(
            f"{i}{len(topic)}",
            sector=topic,
            defect_text=filler,
            service_text=" ".join(rng.sample(words, 3)),
        )
        for topic, words in topics.items()
        for i in range(30)
    ]
    order_without_tokens = order(0, sector="none", service_text="- ?")
    clustered_df = cluster_texts(
        tables("work_orders", [*rows, order_without_tokens]), clusters=2
    )
    clusters = {
        row.sector: row for row in clustered_df.drop("order_id").distinct().collect()
    }
    assert clustered_df.count() == 61 and clusters.pop("none")[-3:] == (
        None,
        None,
        None,
    )
    for topic, cluster in clusters.items():
        assert cluster.cluster_size == 30 and set(
            cluster.cluster_terms.split(", ")[:4]
        ) == set(topics[topic])


def test_centroids_stay_within_size_limit_for_large_vocabulary(tables, monkeypatch):
    topics = {
        "geral": "solda trinca pé suporte chapa",
        "empanados": "motor queimado rebobinar cabo fase",
    }
    rows = [
        order(
            f"{i}{len(topic)}",
            sector=topic,
            defect_text=words,
            service_text=f"{words} {topic}{i}",
        )
        for topic, words in topics.items()
        for i in range(300)
    ]
    centroid_sizes = []
    original_assign = KMeansFit.assign

    def assign_spy(fit, *args):
        centroid_sizes.append(
            sum(centroid.nbytes for centroid in fit.model.clusterCenters())
        )
        return original_assign(fit, *args)

    monkeypatch.setattr(KMeansFit, "assign", assign_spy)
    clustered_df = cluster_texts(
        tables("work_orders", rows), clusters=2, centre_bytes=8192
    )
    assert centroid_sizes == [8192]
    cluster_sizes_df = clustered_df.dropDuplicates(["sector", "cluster_id"]).select(
        "sector", "cluster_size"
    )
    assert_rows(cluster_sizes_df, [(topic, 300) for topic in topics])


def test_text_clustering_returns_one_row_per_maintenance_order(spark, sample_dir):
    rows = catalog()["cluster_service_texts"](spark, sample_dir).collect()
    assert_rows(
        [row[:1] for row in rows],
        filter_maintenance_orders(read_orders(spark, sample_dir)).select("order_id"),
    )
    sizes = Counter(row.cluster_id for row in rows if row.cluster_id is not None)
    assert len(sizes) == 32 and all(
        row.cluster_size == sizes.get(row.cluster_id) for row in rows
    )


def test_sector_suggestions_beat_majority_baseline_without_label_leakage(
    spark, sample_dir
):
    orders_df = read_orders(spark, sample_dir)
    rows = catalog()["suggest_sector"](spark, sample_dir).collect()
    is_holdout = col("order_year") == orders_df.agg(F.max("order_year")).first()[0]
    assert_rows(
        [row[:2] for row in rows],
        orders_df.filter(is_holdout).select("order_id", "sector"),
    )
    majority_sector = orders_df.filter(~is_holdout).agg(mode("sector")).first()[0]
    accuracy = np.mean([row.sector == row.suggested_sector for row in rows])
    assert accuracy > np.mean([row.sector == majority_sector for row in rows]) + 0.25
    assert abs(float(np.mean([row.confidence for row in rows])) - accuracy) < 0.05

    masked_df = orders_df.withColumn(
        "sector", when(is_holdout, "unknown").otherwise(col("sector"))
    ).repartition(3)
    assert_rows(
        suggest_sectors(masked_df).drop("sector"),
        [(row.order_id, *row[2:]) for row in rows],
    )


def test_sector_suggestion_uses_asset_type_for_unseen_assets_and_is_null_without_history(
    tables,
):
    history = [
        order(i, order_year=2021, asset_label=f"FORNO N{i}", sector="empanados")
        for i in range(3)
    ]
    history += [order(i, order_year=2020, asset_label="PÁTIO") for i in range(3, 9)]
    new_orders = [order(10, asset_label="forno  novo n77"), order(11, asset_label=None)]
    suggestions_df = suggest_sectors(
        tables("work_orders", history + new_orders)
    ).orderBy("order_id")
    assert [row.suggested_sector for row in suggestions_df.collect()] == [
        "empanados",
        "geral",
    ]
    assert_rows(
        suggest_sectors(tables("work_orders", new_orders)).drop("order_id"),
        [("geral", None, None)] * 2,
    )


def test_sector_suggestions_support_high_cardinality_labels(tables):
    rows = [
        order(
            f"{year}{i}", order_year=year, sector=f"setor {i}", asset_label=f"FORNO {i}"
        )
        for year in (2020, 2021, 2022)
        for i in range(700)
    ]
    suggestions = suggest_sectors(tables("work_orders", rows)).collect()
    assert len(suggestions) == 700 and all(
        row.suggested_sector == row.sector for row in suggestions
    )
