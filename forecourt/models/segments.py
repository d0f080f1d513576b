"""Segment customers by purchases, spending and service visits."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import materialize, run_concurrently


def segment_customers(
    activity: DataFrame, segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a ``segment`` to each customer's purchases, spending and services; 0 is the least active.

    The segments come from the lowest-cost of several k-means runs on the three log-transformed, standardized features.
    """
    customers = materialize(
        activity.select("customer_id", "purchases", "spent", "services")
    )
    features = [
        F.log1p("purchases"),
        F.log1p(F.col("spent").cast("double") / 1e6),
        F.log1p("services"),
    ]
    stats = customers.agg(
        *(F.struct(F.mean(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))

    scaled = F.array(
        *(
            (feature - mean) / stddev
            for feature, (mean, stddev) in zip(features, stats)
            if stddev
        )
    )
    features_df = customers.withColumn("features", array_to_vector(scaled))
    estimators = (
        KMeans(k=segments, seed=seed, maxIter=50, tol=0.02) for seed in range(num_runs)
    )
    runs = {
        estimator.uid: partial(estimator.fit, features_df) for estimator in estimators
    }
    best_model = min(
        run_concurrently(activity.sparkSession, runs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    cluster_ranks = (
        np.sum(best_model.clusterCenters(), axis=1).argsort().argsort().tolist()
    )
    segment = F.get(F.lit(cluster_ranks), "prediction")
    return best_model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
