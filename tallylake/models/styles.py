"""Cluster accounts into trading styles using k-means on their trade type mix and win rate."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions import totals
from tallylake.functions.classes import SCALP, SWING
from tallylake.plans.silver import filter_has_timestamps
from tallylake.session import run_concurrently
from tallylake.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_TRADES = 10
FEATURE_COLUMNS = ["scalp_share", "swing_share", "win_rate"]
# K-means can converge to a poor local optimum, so run several initializations and keep the best fit.
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.001


def cluster_account_styles(silver: DataFrame, styles: int = 4) -> DataFrame:
    """Return each account's style cluster and its distance from the cluster centroid."""
    features = materialize(_build_account_features(silver))
    clustered = _assign_clusters(features, styles)
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in FEATURE_COLUMNS)
    )
    distance = F.sqrt(
        sum((F.col(c) - F.col(f"mean_{c}")) ** 2 for c in FEATURE_COLUMNS)
    )
    # Safe to broadcast: there is only one centroid per style.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "account_id", *FEATURE_COLUMNS, "cluster", distance.alias("distance")
    )


def _build_account_features(silver: DataFrame) -> DataFrame:
    trade_type = F.col("trade_type")
    trade_count = F.count("*")
    return (
        filter_has_timestamps(silver)
        .groupBy("account_id")
        .agg(
            totals.total_trades(),
            (F.count_if(trade_type == SCALP) / trade_count).alias("scalp_share"),
            (F.count_if(trade_type == SWING) / trade_count).alias("swing_share"),
            totals.win_rate().alias("win_rate"),
        )
        .filter(F.col("total_trades") >= MIN_TRADES)
    )


def _assign_clusters(features: DataFrame, styles: int) -> DataFrame:
    """Add a ``cluster`` column, fitting on deduplicated points weighted by their counts."""
    distinct = materialize(features.groupBy(FEATURE_COLUMNS).count())
    sample_points = sorted(
        list(row) for row in distinct.select(FEATURE_COLUMNS).take(styles + 1)
    )
    if len(sample_points) <= styles:
        position = F.array_position(
            F.lit(sample_points).cast("array<array<double>>"), F.array(*FEATURE_COLUMNS)
        )
        return features.withColumn("cluster", (position - 1).cast("int"))

    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    fit_jobs = (
        partial(_fit_kmeans, assembler.transform(distinct), styles, seed)
        for seed in range(_NUM_INITIALIZATIONS)
    )
    best_model = min(
        run_concurrently(features.sparkSession, *fit_jobs), key=_model_selection_key
    )
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("The styles had not settled after %d passes.", _MAX_ITERATIONS)
    return best_model.transform(assembler.transform(features))


def _fit_kmeans(distinct: DataFrame, styles: int, seed: int) -> KMeansModel:
    # One initialization step per cluster yields enough initial centroids even with very few points.
    kmeans = KMeans(
        k=styles,
        initSteps=styles,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        seed=seed,
    )
    return kmeans.setWeightCol("count").setPredictionCol("cluster").fit(distinct)


def _model_selection_key(fit: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest sum of squared distances."""
    summary = fit.summary
    return -sum(size > 0 for size in summary.clusterSizes), summary.trainingCost
