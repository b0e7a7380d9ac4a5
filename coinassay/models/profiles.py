"""K-means clustering of coins by trend, volatility and turnover."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    ln,
    stddev_pop,
    stddev_samp,
)

from coinassay.models.movement import get_valid_closes
from coinassay.session import materialize, new_scratch_path
from coinassay.sources.inputs import market_records

FEATURE_COLUMNS = ("mean_change", "change_stddev", "log_turnover")
COINS_PER_TASK = 500_000
MIN_TASKS = 4
SEED = 7


def coin_traits(markets: DataFrame, min_days: int = 7) -> DataFrame:
    """Compute the mean and stddev of daily change, and mean log turnover, for coins with at least ``min_days`` valid closes."""
    return (
        get_valid_closes(markets)
        .groupBy("coin_id")
        .agg(
            count("*").alias("days"),
            avg("change_24h").alias("mean_change"),
            stddev_samp("change_24h").alias("change_stddev"),
            avg(ln("total_volume") - ln("market_cap")).alias("log_turnover"),
        )
        .filter(col("days") >= min_days)
        .drop("days")
    )


def cluster_coins(
    features_df: DataFrame, centroids_path: str, num_clusters: int = 5
) -> DataFrame:
    """Assign each coin a k-means ``cluster`` using standardised features, and write the centroids in the original units."""
    features_df, stats = materialize(
        features_df,
        **{f"mean_{name}": avg(name) for name in FEATURE_COLUMNS},
        **{f"spread_{name}": stddev_pop(name) for name in FEATURE_COLUMNS},
    )
    if not stats["rows"]:
        return features_df.withColumn("cluster", lit(0))
    means = [stats[f"mean_{name}"] for name in FEATURE_COLUMNS]
    stddevs = [stats[f"spread_{name}"] or 1.0 for name in FEATURE_COLUMNS]
    standardised = array(
        *[
            (col(name) - mean) / stddev
            for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
        ]
    )
    points = features_df.withColumn("features", array_to_vector(standardised))

    # Initial centroids are sampled by row position, so reproducibility requires deterministic partitioning and order.
    num_partitions = max(MIN_TASKS, stats["rows"] // COINS_PER_TASK)
    sorted_points = points.repartition(num_partitions, "coin_id").sortWithinPartitions(
        "coin_id"
    )
    model = KMeans(
        k=num_clusters, seed=SEED, maxIter=40, tol=0.01, predictionCol="cluster"
    ).fit(sorted_points)

    centroids = [
        {"cluster": cluster, **dict(zip(FEATURE_COLUMNS, centroid * stddevs + means))}
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    features_df.sparkSession.createDataFrame(pa.Table.from_pylist(centroids)).coalesce(
        1
    ).write.parquet(centroids_path)
    return model.transform(points).drop("features")


def coin_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins with at least a week of closes into five behaviour profiles."""
    return cluster_coins(
        coin_traits(market_records(spark, data_dir)),
        new_scratch_path(spark, "cluster-centres"),
    )
