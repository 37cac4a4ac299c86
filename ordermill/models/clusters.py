"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
)

from ordermill.analyses import segmentation
from ordermill.operators.counting import ROW_COUNT_COL, deduplicate_with_counts
from ordermill.operators.materialize import materialize_with_metrics, release
from ordermill.warehouse.tables import Warehouse

NUM_CLUSTERS = 5
FEATURE_COLUMNS = ("recency_days", "frequency", "monetary")

POINTS_PER_TASK = 500_000
MIN_TASKS = 4
MAX_FIT_ATTEMPTS = 5


def cluster_customers(
    warehouse: Warehouse, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign a ``cluster_no`` to every buyer with all three RFM features. Cluster 1 has the highest mean spend.

    Features are log-transformed and standardized. The result does not depend on the input partitioning.
    """
    rfm_df = segmentation.rfm_base(warehouse).dropna(subset=list(FEATURE_COLUMNS))
    clipped_cols = [expr(f"greatest({name}, 0) AS {name}") for name in FEATURE_COLUMNS]
    log_cols = {name: expr(f"log1p(greatest({name}, 0))") for name in FEATURE_COLUMNS}
    buyers, feature_stats = materialize_with_metrics(
        rfm_df,
        **{
            name: array(avg(log_col), stddev_pop(log_col))
            for name, log_col in log_cols.items()
        },
    )
    # Round for determinism: the last digits of a floating-point sum depend on summation order.
    rounded_stats = {
        name: [float(f"{value or 0:.9g}") for value in stats]
        for name, stats in feature_stats.items()
    }
    scaled_cols = [
        (log_cols[name] - mean) / std if std else lit(0.0)
        for name, (mean, std) in rounded_stats.items()
    ]
    features = array_to_vector(array(*scaled_cols)).alias("features")

    points, metrics = materialize_with_metrics(
        deduplicate_with_counts(buyers.select(*clipped_cols)), count=count("*")
    )
    if min(num_clusters, metrics["count"]) < 2:
        return buyers.withColumn("cluster_no", lit(1))

    # Deterministic partitioning and sort order make the random initialization reproducible.
    num_partitions = max(metrics["count"] // POINTS_PER_TASK, MIN_TASKS)
    training_df = (
        points.repartition(num_partitions, *FEATURE_COLUMNS)
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .select(features, ROW_COUNT_COL)
    )
    predictions = _fit_kmeans(
        training_df, min(num_clusters, metrics["count"])
    ).transform(buyers.select("*", features))
    release(points)
    mean_spend = (
        predictions.groupBy("prediction")
        .agg(expr("avg(CAST(monetary AS decimal(30,2))) AS mean"))
        .collect()
    )
    ids_by_spend = [
        row.prediction
        for row in sorted(mean_spend, key=lambda row: (-row.mean, row.prediction))
    ]
    return predictions.select(
        *buyers.columns,
        array_position(lit(ids_by_spend), col("prediction"))
        .cast("int")
        .alias("cluster_no"),
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means on weighted points, retrying with a new seed if any cluster is empty."""
    for seed in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            weightCol=ROW_COUNT_COL,
            seed=seed,
            initSteps=num_clusters,
            maxIter=200,
            tol=4e-3,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model
