"""Unsupervised models for order anomaly detection and account clustering."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwarden.behaviour.profiles import ABUSE_RATES, build_order_profiles
from cartwarden.functions.expressions import alias_columns
from cartwarden.plans.fact import fact_from_parquet
from cartwarden.session import run_concurrently
from cartwarden.sources.scratch import materialize
from cartwarden.sources.shop import Shop

ANOMALY_MEASURES = (
    "net_amount",
    "discount_amount",
    "total_qty",
    "payment_fail_count_before_success",
    "device_reuse_count",
)

# Principal components of the standardised measures with variance below this are floating-point noise.
_FLAT_VARIANCE = 1e-12


def zscore_expressions(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL z-score expression per column, using the sample standard deviation; 0 for a constant column."""
    stats = df.selectExpr(
        *(f"(avg({c}), stddev_samp({c}), min({c}) < max({c}))" for c in columns)
    ).first()
    return {
        column: f"(({column} - {mean!r}D) / {stddev!r}D)" if has_variance else "0D"
        for column, (mean, stddev, has_variance) in zip(columns, stats, strict=True)
    }


def mahalanobis_scores(
    orders_df: DataFrame, measures: Sequence[str] = ANOMALY_MEASURES
) -> DataFrame:
    """Return each order's squared Mahalanobis distance from the mean.

    The measures are skewed, so each is transformed to ``ln(1 + x)``, treating null and negative values as 0.
    Zero-variance components are dropped, which is equivalent to using the pseudo-inverse of the covariance matrix.
    """
    log_exprs = {
        measure: f"log1p(greatest(double({measure}), 0))" for measure in measures
    }
    features_df = materialize(
        orders_df.select("order_id", *alias_columns(**log_exprs)), "points"
    )
    zscores = list(zscore_expressions(features_df, measures).values())

    pairs = list(combinations_with_replacement(range(len(zscores)), 2))
    covariances = features_df.selectExpr(
        *(f"coalesce(covar_samp({zscores[i]}, {zscores[j]}), 0)" for i, j in pairs)
    ).first()
    correlation = np.zeros((len(zscores), len(zscores)))
    correlation[tuple(zip(*pairs, strict=True))] = covariances
    eigenvalues, eigenvectors = np.linalg.eigh(correlation, UPLO="U")

    def project_onto(axis: list[float]) -> str:
        return " + ".join(
            f"{weight!r}D * {zscore}"
            for weight, zscore in zip(axis, zscores, strict=True)
        )

    components = zip(eigenvalues.tolist(), eigenvectors.T.tolist(), strict=True)
    squared_terms = [
        f"pow({project_onto(axis)}, 2) / {variance!r}D"
        for variance, axis in components
        if variance > _FLAT_VARIANCE
    ]
    return features_df.select(
        "order_id", *alias_columns(anomaly_score=" + ".join(squared_terms) or "0D")
    )


def cluster_accounts(
    profiles_df: DataFrame, num_clusters: int = 5, num_restarts: int = 2
) -> DataFrame:
    """Cluster accounts with at least one order by running k-means on their standardised abuse rates.

    Rates are ratios of small counts, so many accounts share a feature vector. K-means is fitted on the distinct
    vectors, weighted by frequency. ``distance`` is the Euclidean distance from the account to its cluster centroid.
    """
    rates = list(ABUSE_RATES)
    buyers_df = materialize(
        profiles_df.filter("orders > 0").select("user_id", "orders", *rates), "buyers"
    )
    scaled_df = buyers_df.select(
        "user_id", "orders", *alias_columns(**zscore_expressions(buyers_df, rates))
    )
    features = array_to_vector(F.array(*rates)).alias("features")
    weighted_df = materialize(scaled_df.groupBy(*rates).count(), "points").select(
        features, "count"
    )
    num_clusters = min(num_clusters, weighted_df.count())
    if num_clusters < 2:
        return scaled_df.selectExpr(
            "user_id", "orders", "0 AS cluster", "0D AS distance"
        )

    clustered_df = _fit_best_kmeans(weighted_df, num_clusters, num_restarts).transform(
        scaled_df.select("*", features)
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        *alias_columns(**{f"mean_{rate}": f"avg({rate})" for rate in rates})
    )
    distance_expr = (
        f"sqrt({' + '.join(f'pow({rate} - mean_{rate}, 2)' for rate in rates)})"
    )
    # There is one centroid per cluster, so the broadcast has at most ``num_clusters`` rows.
    with_centroids_df = clustered_df.join(F.broadcast(centroids_df), "cluster")
    return with_centroids_df.select(
        "user_id", "orders", "cluster", *alias_columns(distance=distance_expr)
    )


def _fit_best_kmeans(
    weighted_df: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Return the model with the most non-empty clusters, then the lowest cost. Random init picks distinct points."""

    def fit(seed: int) -> KMeansModel:
        init_mode = "random" if seed % 2 else "k-means||"
        params = {
            "weightCol": "count",
            "predictionCol": "cluster",
            "initSteps": num_clusters,
            "maxIter": 100,
        }
        return KMeans(k=num_clusters, seed=seed, initMode=init_mode, **params).fit(
            weighted_df
        )

    models = run_concurrently(weighted_df.sparkSession, fit, range(num_restarts))
    return min(
        models,
        key=lambda model: (
            -np.count_nonzero(model.summary.clusterSizes),
            model.summary.trainingCost,
        ),
    )


def order_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's anomaly score from amount, discount, quantity, payment failures and device reuse."""
    return mahalanobis_scores(
        fact_from_parquet(spark, data_dir, "order_id", *ANOMALY_MEASURES)
    )


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five behaviour groups, such as coupon abuse, card testing, delivery refusal and refunds."""
    return cluster_accounts(build_order_profiles(Shop.from_parquet(spark, data_dir)))
