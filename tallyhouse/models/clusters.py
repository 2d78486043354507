"""Customer clustering on recency, frequency and monetary value (RFM)."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import aggregate_weighted_rows

_FEATURE_COLUMNS = {
    "recency_z": "recency_days",
    "frequency_z": "frequency",
    "monetary_z": "monetary",
}
# Grid resolutions, tried from coarse to fine until one yields enough cells for training.
_CELLS_PER_STDDEV = (1 << 5, 1 << 10, 1 << 20)
_MIN_GRID_CELLS = 100


def rfm_clusters(
    customers: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster RFM-scored ``customers`` with k-means on their standardised, log-scaled features.

    The model is fitted on a fine grid weighted by customer count, whose size does not depend on the
    number of customers. Clusters are numbered in ascending order of their centre's spend.
    """
    points = _standardise_features(customers)
    grid = _build_grid(points)
    num_clusters = min(num_clusters, grid.count())
    if num_clusters < 2:
        return points.withColumn("cluster", F.lit(0))

    # An extreme outlier can consume a whole initialisation step, so run one step per cluster.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=num_clusters,
        weightCol="weight",
        maxIter=100,
        tol=1e-3,
    )
    model = kmeans.fit(
        grid.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    )
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()),
        key=lambda centre: centre[::-1],
    )
    distances = F.array(*map(_squared_distance, centres))
    return points.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _build_grid(points: DataFrame) -> DataFrame:
    """Quantise the points to the coarsest grid with enough occupied cells, falling back to the distinct points.

    An extreme outlier inflates the standard deviation, which can put all other points in a few coarse cells.
    """
    for resolution in _CELLS_PER_STDDEV:
        quantised = {
            name: F.rint(F.col(name) * resolution) / resolution
            for name in _FEATURE_COLUMNS
        }
        grid = aggregate_weighted_rows(
            points.withColumns(quantised), list(_FEATURE_COLUMNS)
        )
        if grid.count() >= _MIN_GRID_CELLS:
            return grid
    return aggregate_weighted_rows(points, list(_FEATURE_COLUMNS))


def _standardise_features(customers: DataFrame) -> DataFrame:
    log_cols = {
        name: F.log1p(_clip_to_finite_non_negative(column))
        for name, column in _FEATURE_COLUMNS.items()
    }
    stats = customers.agg(
        *[
            F.struct(F.avg(x), F.stddev_pop(x), F.max(x) > F.min(x))
            for x in log_cols.values()
        ]
    ).first()
    z_scores = [
        ((value - mean) / stddev if has_variance else F.lit(0.0)).alias(name)
        for (name, value), (mean, stddev, has_variance) in zip(log_cols.items(), stats)
    ]
    return customers.select("user_id", "segment", *z_scores)


def _clip_to_finite_non_negative(column: str) -> Column:
    return F.least(F.greatest(column, F.lit(0)), F.lit(sys.float_info.max))


def _squared_distance(centre: list[float]) -> Column:
    deltas = [
        F.col(name) - coordinate for name, coordinate in zip(_FEATURE_COLUMNS, centre)
    ]
    return sum(delta * delta for delta in deltas)
