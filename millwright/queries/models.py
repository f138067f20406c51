"""Queries for clustering and classification models trained on the orders."""

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import clustering, sectors, topics
from millwright.operators.maintenance import filter_maintenance_orders
from millwright.sources.tables import read_orders


def cluster_asset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign asset labels to three clusters by maintenance profile."""
    return clustering.cluster_assets(
        filter_maintenance_orders(read_orders(spark, data_dir))
    )


def select_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asset profile clusterings with two to six clusters by compactness, separation and stability."""
    return clustering.compare_cluster_counts(
        filter_maintenance_orders(read_orders(spark, data_dir))
    )


def cluster_service_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster maintenance orders by description text and report each cluster's keywords."""
    return topics.cluster_texts(filter_maintenance_orders(read_orders(spark, data_dir)))


def suggest_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for each order in the latest year using a model trained on earlier years."""
    return sectors.suggest_sectors(read_orders(spark, data_dir))
