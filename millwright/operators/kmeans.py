"""Reproducible k-means with multiple restarts, built on MLlib's single-run KMeans."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millwright.session import run_in_parallel
from millwright.sources.scratch import WriteResult

logger = logging.getLogger(__name__)

# Every iteration is a Spark job, so small tables use few partitions: one per this many points, up to eight.
_MIN_POINTS_PER_TASK = 10_000
_MAX_POINTS_PER_TASK = 500_000
_INIT_STEPS = 3
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class KMeansFit:
    """The result of one k-means run. If `model` is None, all points are identical and belong to cluster 0."""

    model: KMeansModel | None = None
    cost: float = 0.0
    converged: bool = True

    def assign(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add the index of each point's nearest centroid as `output_col`."""
        if self.model is None:
            return points.withColumn(output_col, lit(0))
        return self.model.transform(points).withColumnRenamed("prediction", output_col)


@dataclass(frozen=True)
class TrainingData:
    """Cached training vectors and their distinct count (`variety`), capped at the maximum number of clusters."""

    rows: DataFrame
    variety: int

    def fit(
        self, num_clusters: int, seeds: Sequence[int], tolerance: float
    ) -> list[KMeansFit]:
        """Return one fit per seed, lowest cost first. `num_clusters` is capped at the distinct point count."""
        if self.variety < 2:
            return [KMeansFit() for _ in seeds]
        params = {
            "k": min(num_clusters, self.variety),
            "initSteps": _INIT_STEPS,
            "maxIter": _MAX_ITERATIONS,
        }
        fit_jobs = [
            partial(KMeans(seed=seed, tol=tolerance, **params).fit, self.rows)
            for seed in seeds
        ]
        models = run_in_parallel(self.rows.sparkSession, *fit_jobs)
        # Round away floating-point noise from summation order, so that ties go to the earlier seed.
        models.sort(key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
        fits = [
            KMeansFit(
                model,
                model.summary.trainingCost,
                model.summary.numIter < _MAX_ITERATIONS,
            )
            for model in models
        ]
        if not fits[0].converged:
            logger.warning(
                "the best fit of %d clusters had not converged after %d steps",
                num_clusters,
                _MAX_ITERATIONS,
            )
        return fits


@contextmanager
def training_points(
    table: WriteResult, key: str, most_clusters: int
) -> Iterator[TrainingData]:
    """Cache a table's `features` with deterministic partitioning and ordering, so seeded runs are reproducible."""
    num_partitions = max(
        math.ceil(table.count / _MAX_POINTS_PER_TASK),
        min(table.count // _MIN_POINTS_PER_TASK + 1, 8),
    )
    features = (
        table.rows.repartition(num_partitions, key)
        .sortWithinPartitions(key)
        .select("features")
        .persist()
    )
    try:
        yield TrainingData(features, features.distinct().limit(most_clusters).count())
    finally:
        features.unpersist()
