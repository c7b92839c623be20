"""Models that complement the per-target classifiers: pooled models, speed regression and monitor clustering."""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
)

from flowcast.functions import clock
from flowcast.functions.speed import is_congested, clamp_speed, speed_class
from flowcast.inputs import Inputs
from flowcast.operators.features import (
    EXAMPLE_KEYS,
    NEXT_MINUTE,
    Timing,
    build_examples,
)
from flowcast.operators.ridge import fit_ridge, ridge_prediction
from flowcast.settings import NUM_CLASSES, SPLIT_SEED
from flowcast.sources.folders import materialize, resolve_output_dir, write_table

# Declare the number of classes to spark.ml, since some may be absent from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASSES}}

_CLUSTERING_ATTEMPTS = 20


def train_pooled_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_every_minutes: int = 5,
    penalty: float = 1e-4,
) -> DataFrame:
    """Train one speed classifier across all targets, as a fallback for targets without their own model.

    By default, every fifth minute is held out for testing. Saves the model to ``pooled_model`` and returns
    the test examples scored by the reloaded model.
    """
    examples = build_examples(_build_clipped_blocks(Inputs(spark, data_dir)))
    estimator = LogisticRegression(family="multinomial", regParam=penalty, tol=1e-4)
    is_test = clock.is_period_start("label_minute", test_every_minutes * clock.MINUTE)
    path = f"{resolve_output_dir(spark, output_dir)}/pooled_model"
    train_df = examples.filter(~is_test)
    test_df = examples.filter(is_test)
    if train_df.isEmpty():
        return test_df.selectExpr(
            *EXAMPLE_KEYS,
            "label",
            "int(NULL) forecast_class",
            "double(NULL) label_probability",
        )
    return _fit_save_and_apply(
        estimator, train_df.withMetadata("label", _LABEL_METADATA), test_df, path
    ).select(
        *EXAMPLE_KEYS,
        "label",
        col("prediction").cast("int").alias("forecast_class"),
        get(vector_to_array("probability"), "label").alias("label_probability"),
    )


def congestion_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = datetime(2024, 5, 15, 21, 0),
    horizon_minutes: int = 5,
) -> DataFrame:
    """Train a pooled model of congestion probability ``horizon_minutes`` ahead, and score the later examples.

    The model is an unregularized logistic regression, saved to ``congestion_model``. Iteratively reweighted least
    squares (IRLS) converges in under ten passes over the data, a fifth of what a gradient-based solver needs.
    """
    timing = Timing(horizon_minutes=horizon_minutes)
    examples = build_examples(
        _build_clipped_blocks(Inputs(spark, data_dir), timing), timing
    )
    congested = is_congested(col("label_speed"))
    labelled = examples.withColumns(
        {"congested": congested, "label": congested.cast("int")}
    )
    is_train = col("label_minute") < clock.timestamp_literal(train_before)
    train_df = labelled.filter(is_train)
    test_df = labelled.filter(~is_train)
    if train_df.isEmpty():
        return test_df.selectExpr(
            *EXAMPLE_KEYS, "congested", "double(NULL) AS probability"
        )
    path = f"{resolve_output_dir(spark, output_dir)}/congestion_model"
    scored = _fit_save_and_apply(
        GeneralizedLinearRegression(family="binomial"), train_df, test_df, path
    )
    return scored.selectExpr(*EXAMPLE_KEYS, "congested", "prediction AS probability")


def speed_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: datetime = datetime(2024, 5, 15, 21, 0),
    penalty: float = 100.0,
) -> DataFrame:
    """Forecast each target's next-minute speed in km/h with a ridge regression trained on its earlier examples.

    The fitted coefficients are saved to ``speed_coefficients``.
    """
    blocks = _build_clipped_blocks(Inputs(spark, data_dir))
    is_train = col("label_minute") < clock.timestamp_literal(train_before)
    train_df = (
        build_examples(blocks)
        .filter(is_train)
        .withColumnRenamed("label_speed", "outcome")
    )
    models = write_table(
        fit_ridge(train_df, penalty),
        f"{resolve_output_dir(spark, output_dir)}/speed_coefficients",
    )
    return (
        build_examples(blocks.join(models, "target_id"))
        .filter(~is_train)
        .select(
            *EXAMPLE_KEYS,
            col("label_speed").alias("actual_speed"),
            ridge_prediction().alias("forecast_speed"),
        )
    )


def cluster_monitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    min_cells: int = 30,
) -> DataFrame:
    """Cluster monitors by speed class distribution using k-means, so that similar monitors can share models.

    ``distance`` is a monitor's Euclidean distance from its centroid. Centroids are written to ``cluster_means``.
    """
    class_shares = [
        count_if(col("class") == class_id) / count("*")
        for class_id in range(NUM_CLASSES)
    ]
    profiles = materialize(
        Inputs(spark, data_dir)
        .cells()
        .withColumn("class", speed_class(col("speed")))
        .groupBy("monitor_id")
        .agg(count("*").alias("cells"), array(*class_shares).alias("profile"))
        .filter(col("cells") >= min_cells)
    ).withColumn("features", array_to_vector("profile"))
    num_clusters = min(clusters, profiles.select("profile").distinct().count())
    if num_clusters > 1:
        members = _fit_clusters(profiles, num_clusters).transform(profiles)
    else:
        members = profiles.withColumn("cluster_no", lit(0))

    centroid = array(
        *[avg(col("profile")[class_id]) for class_id in range(NUM_CLASSES)]
    ).alias("mean_profile")
    centroids = write_table(
        members.groupBy("cluster_no").agg(centroid),
        f"{resolve_output_dir(spark, output_dir)}/cluster_means",
    )
    distance = sqrt(
        sum(
            (col("profile")[n] - col("mean_profile")[n]) ** 2
            for n in range(NUM_CLASSES)
        )
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of monitors.
    with_centroids = members.join(broadcast(centroids), "cluster_no")
    return with_centroids.select(
        "monitor_id", "cells", "cluster_no", distance.alias("distance")
    )


def _build_clipped_blocks(inputs: Inputs, timing: Timing = NEXT_MINUTE) -> DataFrame:
    """Build blocks of speeds clamped to a plausible range, materialized for reuse by training and scoring."""
    return materialize(
        inputs.blocks(timing=timing, value=clamp_speed(col("speed")).cast("float"))
    )


def _fit_save_and_apply(
    estimator: Estimator, train_df: DataFrame, test_df: DataFrame, path: str
) -> DataFrame:
    """Fit and save a model, then reload it and score the test set."""
    vector = array_to_vector("features")
    model = estimator.fit(train_df.withColumn("features", vector))
    model.save(path)
    return type(model).load(path).transform(test_df.withColumn("features", vector))


def _fit_clusters(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed whenever an initialization produces an empty cluster."""
    for attempt in range(_CLUSTERING_ATTEMPTS):
        estimator = KMeans(
            k=num_clusters,
            seed=SPLIT_SEED + attempt,
            initSteps=2 + attempt,
            maxIter=100,
            tol=1e-6,
        )
        model = estimator.setPredictionCol("cluster_no").fit(profiles)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"found no {num_clusters} non-empty clusters in {_CLUSTERING_ATTEMPTS} attempts"
    )
